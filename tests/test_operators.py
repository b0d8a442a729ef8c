"""Test merge, ranking and sampling operators against row-by-row Python reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, lower

from docketlake.operators.frames import (
    constant_table,
    skew_safe_left_join,
    materialize_salted,
    with_group_aggregates,
)
from docketlake.operators.merge import (
    insert_ignore,
    insert_missing,
    upsert,
    with_defaults,
)
from docketlake.operators.ranking import exact_quantiles, with_position, with_rank
from docketlake.operators.sampling import example_rows, sample_percent
from docketlake.session import settings_in_force
from tests.support import to_multiset, pairs, values

hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
name_value_pairs = st.lists(
    st.tuples(
        st.sampled_from(["a", "A", "é", "É", "a ", "", None]),
        st.sampled_from([1, 2, None]),
    ),
    max_size=12,
)


@pytest.fixture
def many_partitions(spark):
    with settings_in_force(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def create_table_with_ids(spark, records, start_id):
    rows = [(row_id, *record) for row_id, record in enumerate(records, start_id)]
    return rows, constant_table(spark, rows, "id int, name string, value int")


def names_match_ignore_case(left, right):
    return left is not None and right is not None and left.lower() == right.lower()


@hypothesis_settings
@given(existing=name_value_pairs, incoming=name_value_pairs)
def test_upsert_matches_row_by_row_reference(spark, existing, incoming):
    (target_rows, target_df), (source_rows, source_df) = create_table_with_ids(
        spark, existing[:4], 0
    ), create_table_with_ids(spark, incoming, 100)
    expected = {}
    for row_id, name, value in source_rows:
        matches = [row for row in target_rows if names_match_ignore_case(row[1], name)]
        if not matches:
            target_rows.append((row_id, name, value))
        for match in matches or target_rows[-1:]:
            expected[match[0]] = (
                *match[:2],
                value,
                "updated" if match[0] < 100 else "inserted",
            )
    merged_df = upsert(
        target_df, source_df.union(source_df), [lower("name")], "id", ["value"]
    )
    assert to_multiset(merged_df) == Counter(expected.values())


@hypothesis_settings
@given(existing=name_value_pairs, incoming=name_value_pairs)
def test_insert_ignore_matches_row_by_row_reference(spark, existing, incoming):
    (target_rows, target_df), (source_rows, source_df) = create_table_with_ids(
        spark, existing[:3], 0
    ), create_table_with_ids(spark, incoming, 100)
    expected = []
    for source_row in source_rows:
        if not any(
            names_match_ignore_case(row[1], source_row[1])
            for row in target_rows + expected
        ):
            expected.append(source_row)
    assert to_multiset(
        insert_ignore(target_df, source_df, [lower("name")], "id")
    ) == Counter(expected)


@hypothesis_settings
@given(existing=name_value_pairs, incoming=name_value_pairs)
def test_insert_missing_matches_batch_by_batch_reference(spark, existing, incoming):
    (target_rows, target_df), (source_rows, source_df) = create_table_with_ids(
        spark, existing[:3], 0
    ), create_table_with_ids(spark, incoming * 2, 100)
    expected = [
        source_row
        for source_row in source_rows
        if None in source_row
        or not any(
            row[1:] == source_row[1:] and row[0] // 5 < source_row[0] // 5
            for row in target_rows + source_rows
        )
    ]
    batched_df = source_df.withColumn("batch", expr("id div 5"))
    inserted_df = insert_missing(target_df, batched_df, ["name", "value"], "batch")
    assert to_multiset(inserted_df, "id", "name", "value") == Counter(expected)


def test_defaults_fill_missing_columns_and_preserve_nulls(spark):
    df = constant_table(spark, [(None,)], "given string")
    assert to_multiset(with_defaults(df, {"given": lit("x"), "absent": lit("y")})) == {
        (None, "y"): 1
    }


def test_positions_and_ranks_are_global_across_partitions(spark, many_partitions):
    rng = random.Random(3)
    scores = {row_id: rng.choice([1, 1, 1, rng.randrange(40)]) for row_id in range(300)}
    df = constant_table(spark, scores.items(), "id int, score int")
    sorted_ids = sorted(scores, key=lambda row_id: (-scores[row_id], row_id))
    assert pairs(with_position(df, [desc("score"), "id"]), "position", "id") == dict(
        enumerate(sorted_ids, 1)
    )
    expected_ranks = {
        row_id: 1 + sum(other > score for other in scores.values())
        for row_id, score in scores.items()
    }
    assert pairs(with_rank(df, "score", "rank"), "id", "rank") == expected_ranks
    assert with_position(df.limit(0), ["id"]).isEmpty()


def test_exact_quantiles_match_numpy(spark, many_partitions):
    rng = random.Random(4)
    groups = {
        "large": [rng.randrange(-50, 200) for _ in range(501)],
        None: [1, 2],
        "one": [7],
        "flat": [3] * 9,
    }
    records = [
        (group, value)
        for group, group_values in groups.items()
        for value in [*group_values, None]
    ]
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}
    quantiles_df = exact_quantiles(
        constant_table(spark, records, "name string, value int"),
        ["name"],
        "value",
        probabilities,
    )
    assert {row[0]: list(row[1:]) for row in quantiles_df.collect()} == {
        group: pytest.approx(
            list(np.quantile(group_values, list(probabilities.values())))
        )
        for group, group_values in groups.items()
    }


def test_joins_treat_null_keys_as_documented(spark):
    left_df = constant_table(
        spark, [("a", 1), ("b", 2), (None, 3), (None, 4)], "key string, x int"
    )
    right_df = constant_table(
        spark, [("a", 5), ("a", 5), (None, 6)], "key string, y int"
    )
    assert to_multiset(skew_safe_left_join(left_df, right_df, "key")) == to_multiset(
        left_df.join(right_df, "key", "left")
    )
    assert pairs(
        with_group_aggregates(left_df, ["key"], F.sum("x").alias("sum")), "x", "sum"
    ) == {1: 1, 2: 2, 3: 7, 4: 7}


def test_samples_are_nested_and_independent_of_partitioning(spark):
    df = spark.range(2000)
    half_sample, default_sample = (
        set(values(sample_percent(df, "id", *percent_args), "id"))
        for percent_args in ([50], [])
    )
    assert (
        half_sample < default_sample
        and 900 < len(half_sample) < 1100
        and 1600 < len(default_sample) < 1800
    )
    assert to_multiset(example_rows(df, "id")) == to_multiset(
        example_rows(df.repartition(5), "id")
    )
    assert values(example_rows(df.limit(3), "id"), "position") == [1, 2, 3]


def test_salts_are_distinct_for_duplicate_rows_and_stable_across_reads(spark):
    salted_df = materialize_salted(
        spark.range(0, 300, 1, 3).select(lit("same").alias("name")), "salt"
    )
    assert len(set(values(salted_df, "salt"))) == 300
    assert values(salted_df.repartition(5), "salt") == values(salted_df, "salt")
