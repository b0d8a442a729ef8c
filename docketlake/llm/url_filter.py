"""URL filtering with any number of allow and block rules on host and path."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    length,
    lit,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    translate,
)

from docketlake.llm.prefix_sweep import find_matching_prefixes
from docketlake.operators.frames import (
    join_null_safe,
    materialize,
    materialize_with_cleanup,
)

RULE_FIELDS = "verdict string, host string, path string"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and the ``verdict``.

    A rule (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain whose path starts with
    the rule's path. The longest rule wins; ties go to the longer host, then to ``block``.
    Hosts are compared ASCII case-insensitively and include any port. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Duplicate rows are each evaluated.
    A rule with a null path matches every path; one without a host or a verdict is ignored. URLs are never
    truncated, existing columns with the output names are overwritten, and empty input produces empty output.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    url_parts = {
        "host": _lower_ascii(regexp_extract(url, _URL_PATTERN, 1)),
        "path": regexp_extract(url, _URL_PATTERN, 2),
    }
    parsed = pages.withColumns(url_parts).drop("rule", "verdict")
    rules = (
        rules.filter((col("host") != "") & col("verdict").isNotNull())
        .groupBy(
            _lower_ascii(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    matches = materialize_with_cleanup(
        pages.sparkSession,
        lambda: _match_longest_rules(parsed.select(*url_parts), rules),
    )
    joined = join_null_safe(parsed, matches, list(url_parts), "left")
    return joined.withColumn("verdict", coalesce("verdict", lit(default)))


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct matched ``host`` and ``path`` with its longest matching ``rule`` and ``verdict``.

    The first prefix sweep matches each host to the rule hosts that equal it or are its parent domains. Only URLs
    with a host match enter the second sweep, which finds the longest matching path prefix for each rule host.
    """
    urls = materialize(urls.distinct())
    host_prefixes = rules.select(
        _host_key("host").alias("prefix"), col("host").alias("value")
    ).distinct()
    host_matches = find_matching_prefixes(
        urls.select("host").distinct(), _host_key("host"), host_prefixes
    )
    candidates = urls.join(
        materialize(host_matches.select("row.host", explode("stack").alias("ruled"))),
        "host",
    )

    rule_name = concat("host", "path")
    ranked_rule = struct(
        length(rule_name), length("host"), rule_name.alias("rule"), "verdict"
    )
    path_prefixes = rules.select(
        _path_key("host").alias("prefix"), ranked_rule.alias("value")
    )
    path_matches = find_matching_prefixes(
        candidates, _path_key("ruled"), path_prefixes
    ).filter(size("stack") > 0)
    best_matches = path_matches.groupBy("row.host", "row.path").agg(
        F.max(element_at("stack", -1)).alias("best")
    )
    return best_matches.select("host", "path", "best.rule", "best.verdict")


def _host_key(host_col: str) -> Column:
    """``com.example.www.`` for ``www.example.com``, so that a host's key is a prefix of its subdomains' keys."""
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit("."))


def _path_key(host_col: str) -> Column:
    """Concatenate the host key and the path, separated by a character that cannot occur in a URL's host."""
    return concat(_host_key(host_col), lit("#"), "path")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
