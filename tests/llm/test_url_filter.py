import itertools
import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from docketlake.llm.prefix_sweep import find_matching_prefixes
from docketlake.llm.queries import URL_RULES
from docketlake.llm.url_filter import RULE_FIELDS, apply_url_rules
from docketlake.operators.frames import constant_table
from docketlake.session import settings_in_force
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset


@pytest.fixture
def many_ranges(spark):
    with settings_in_force(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def run_url_filter(spark, pages, rules, **options):
    pages = with_conflicting_columns(
        constant_table(spark, pages, "page_id long, url string"),
        "host",
        "row",
        "verdict",
    )
    verdicts_df = apply_url_rules(
        pages, constant_table(spark, rules, RULE_FIELDS), **options
    )
    assert sorted(verdicts_df.columns) == [
        "host",
        "page_id",
        "path",
        "row",
        "rule",
        "url",
        "verdict",
    ]
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def test_finds_all_prefixes_and_splits_hot_key_across_partitions(spark, many_ranges):
    rng = random.Random(9)
    strings = [
        "".join(letters)
        for length in range(6)
        for letters in itertools.product("aé\U0010ffff", repeat=length)
    ]
    prefixes = sorted({"", "a", "aé", *rng.sample(strings, 90)})
    keys = [*strings, *["aéa"] * 1500, None]
    prefixes_df = constant_table(
        spark, zip(prefixes, prefixes), "prefix string, value string"
    )
    matches_df = find_matching_prefixes(
        constant_table(spark, enumerate(keys), "id long, key string"),
        col("key"),
        prefixes_df,
    )
    matches = matches_df.withColumn("task", spark_partition_id()).collect()
    assert {entry.row.id: entry.stack for entry in matches} == {
        row_id: [
            prefix for prefix in prefixes if key is not None and key.startswith(prefix)
        ]
        for row_id, key in enumerate(keys)
    }
    assert len({entry.task for entry in matches if entry.row.key == "aéa"}) >= 3


def test_applies_longest_matching_rule(spark):
    expected = {
        "http://a.com/": ("a.com", "/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "https://M.Example.COM/en/1?x=/#y": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://www.example.com/EN/": ("www.example.com", "/EN/", "com/", "allow"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "x://net/fr/a://b\nc": ("net", "/fr/a://b\nc", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://a.net?/es/": ("a.net", "", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        "http://a.net/es/"
        + "x" * 500_000: ("a.net", "/es/" + "x" * 500_000, "net/es/", "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = list(enumerate(expected))
    assert to_multiset(run_url_filter(spark, pages * 2, URL_RULES)) == {
        (page_id, *expected[url]): 2 for page_id, url in pages
    }


def test_tie_breaking_and_edge_case_rules(spark, many_ranges):
    rules = [
        ("block", "org", "/a/long/path"),
        ("allow", "B.org", None),
        ("block", "org", "/x"),
        ("allow", "c.org", "/"),
        ("block", "c.org", "/"),
        ("block", None, "/"),
        (None, "d.org", "/"),
    ]
    urls = ["s://b.org/a/long/path", "s://b.org/x", "s://c.org/", "s://d.org/"]
    verdicts_df = run_url_filter(
        spark, [(None, url) for url in urls], rules, default="hold"
    )
    assert to_multiset(verdicts_df, "rule", "verdict") == {
        ("org/a/long/path", "block"): 1,
        ("b.org", "allow"): 1,
        ("c.org/", "block"): 1,
        (None, "hold"): 1,
    }


def test_nested_rules_match_brute_force_with_broadcast_disabled(spark, many_ranges):
    rng = random.Random(10)
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in itertools.product(["a", "ab", "b"], repeat=depth)
    ]
    paths = [
        "/" + "".join(chars)
        for length in range(4)
        for chars in itertools.product("x/", repeat=length)
    ]
    host_paths = list(itertools.product(hosts, paths))
    rules = [
        (rng.choice(["allow", "block"]), *host_path)
        for host_path in rng.sample(host_paths, 120)
    ]
    host_paths += host_paths[-1:] * 300
    expected = {}
    for page_id, (host, path) in enumerate(host_paths):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1])),
            default=None,
        )
        expected[
            page_id,
            host,
            path,
            *(
                (best_rule[1] + best_rule[2], best_rule[0])
                if best_rule
                else (None, "allow")
            ),
        ] = 1
    with settings_in_force(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            to_multiset(
                run_url_filter(
                    spark,
                    enumerate(f"s://{host}{path}" for host, path in host_paths),
                    rules,
                )
            )
            == expected
        )


def test_empty_tables(spark):
    assert run_url_filter(spark, [], URL_RULES).collect() == []
    assert to_multiset(run_url_filter(spark, [(1, "s://a/")], [])) == {
        (1, "a", "/", None, "allow"): 1
    }
