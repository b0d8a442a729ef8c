"""Test the physical plan properties that determine job scalability."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import (
    col,
    count,
    expr,
    input_file_name,
    lit,
    spark_partition_id,
)

from docketlake.operators import frames, pairing
from docketlake.operators.frames import (
    skew_safe_left_join,
    materialize,
    with_group_aggregates,
)
from docketlake.operators.json_columns import with_json_objects
from docketlake.operators.merge import upsert
from docketlake.operators.ranking import with_running_total
from docketlake.operators.reach import approx_reach_summary
from docketlake.plans.catalog.lineage import column_origins
from docketlake.plans.court.incremental import read_load_rows
from docketlake.registry import QUERIES
from docketlake.session import settings_in_force
from docketlake.sources.warehouse import Append, Warehouse
from tests.support import to_multiset, table, values

# Simulate large tables: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan(spark, data_root, capsys):
    def get_physical_plan(query):
        with settings_in_force(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            (
                QUERIES[query](spark, str(data_root / "sf0.001"))
                if isinstance(query, str)
                else query
            ).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame of 60,000 rows, a third of which have key 0."""
    with settings_in_force(spark, LARGE_TABLE_CONF):
        yield spark.range(60_000, numPartitions=12).withColumn(
            "key", expr("if(id % 3 = 0, 0, id)")
        )


@pytest.fixture
def stored_plans(monkeypatch, plan):
    """Record the final adaptive query execution (AQE) plan of each DataFrame that a job materializes."""
    plans, write_parquet = [], frames.write_parquet

    def write_parquet_spy(df, path, /, **metrics):
        df.toArrow()
        plans.append(plan(df).partition("== Initial Plan ==")[0])
        return write_parquet(df, path, **metrics)

    monkeypatch.setattr(frames, "write_parquet", write_parquet_spy)
    return plans


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.mark.parametrize(
    "name",
    [
        "label_and_route_rows",
        "unpack_parties",
        "parse_case_dates",
        "sample_source_percent",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search(
        "Exchange (hash|range|Single)|Python|Cartesian|NestedLoop", plan(name)
    )


def test_case_curation_scans_once_and_prunes_party_columns(plan):
    (read_schema,) = re.findall(
        r"source_data\.parquet.*ReadSchema: struct<(.*)>", plan("category_share")
    )
    assert "caption" in read_schema and not re.search(
        "defendant|plaintiff|misc", read_schema
    )


def test_party_parsing_is_not_repeated_in_the_plan(plan):
    physical_plan = plan("unpack_parties")
    assert (
        physical_plan.count("from_json(") <= 4
        and physical_plan.count("regexp_replace(") <= 3
    )


def test_filter_on_parsed_json_does_not_duplicate_parsing(spark, plan):
    parsed_df = with_json_objects(
        spark.range(1).selectExpr("string(id) AS text"), "objects", "text", ["key"]
    )
    assert (
        plan(parsed_df.filter("objects IS NULL").select("text")).count("from_json(")
        <= 4
    )


def test_time_range_filter_is_pushed_down(plan):
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(executed_at",
        plan("lineage_from_query_log"),
    )


def test_top_n_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit.*Partial", plan("busiest_courts"))


def test_upsert_partially_aggregates_source_before_shuffle(plan, skewed):
    source_df = skewed.withColumn("value", col("id"))
    physical_plan = plan(
        upsert(source_df.limit(5), source_df, ["key"], "id", ["value"])
    )
    assert "partial_max_by" in physical_plan and "Window" not in physical_plan


def test_group_aggregate_join_splits_skewed_group(skewed):
    assert (
        get_max_partition_fraction(
            with_group_aggregates(skewed, ["key"], count("*").alias("copies"))
        )
        < 0.1
    )


def test_left_join_splits_skewed_key_on_right_side(spark, skewed):
    assert (
        get_max_partition_fraction(
            skew_safe_left_join(spark.range(60_000).toDF("key"), skewed, "key")
        )
        < 0.1
    )


def test_running_total_splits_skewed_group(skewed):
    assert (
        get_max_partition_fraction(with_running_total(skewed, ["id"], lit(1), ["key"]))
        < 0.2
    )


@pytest.mark.parametrize(("left_rows", "right_rows"), [(400, 400), (5, 32_000)])
def test_grid_join_splits_key_with_small_inputs_and_high_fan_out(
    spark, monkeypatch, left_rows, right_rows
):
    monkeypatch.setattr(pairing, "PAIRS_PER_TASK", 5000)
    left_df, right_df = (
        spark.range(num_rows + 50).selectExpr(
            f"id AS {id_col}", f"nullif(greatest(id - {num_rows - 1}, 0), 7) AS key"
        )
        for id_col, num_rows in (("a", left_rows), ("b", right_rows))
    )
    joined_df = pairing.grid_left_join(left_df, right_df, "key")
    assert get_max_partition_fraction(joined_df) < 0.2
    actual, expected = (
        df.sort("a", "b").toArrow().to_pydict()
        for df in (joined_df, left_df.join(right_df, "key", "left"))
    )
    assert actual == expected


def test_sketches_propagate_over_many_edges_without_broadcast(spark, stored_plans):
    edges_df = spark.range(12_000).selectExpr(
        "stack(2, 'a' || id, 'b' || id, 'b' || id, 'c' || id) AS (source, target)"
    )
    summary_df = approx_reach_summary(edges_df).drop("node")
    assert to_multiset(summary_df) == {
        (0, 2, 2): 12_000,
        (1, 1, 1): 12_000,
        (2, 0, 0): 12_000,
    }
    assert stored_plans and not any(
        "BroadcastExchange" in physical_plan for physical_plan in stored_plans
    )


def test_large_sketches_are_not_broadcast_despite_low_row_count(spark, stored_plans):
    edges_df = spark.range(3000).selectExpr(
        "stack(2, 'in' || id, 'hub', 'hub', 'out' || id) AS (source, target)"
    )
    upstream_df = approx_reach_summary(edges_df).filter("node LIKE 'in%'")
    assert values(upstream_df, "downstream") == pytest.approx([3001] * 3000, rel=0.05)
    broadcasts_many, broadcasts_few_small, broadcasts_few_large = [
        "BroadcastExchange" in physical_plan
        for physical_plan in stored_plans
        if "Join" in physical_plan
    ]
    assert broadcasts_few_small and not broadcasts_many and not broadcasts_few_large


def test_lineage_for_many_columns_avoids_broadcast(spark, stored_plans):
    crawl_df = spark.range(12_000).selectExpr(
        "stack(3, 'raw', NULL, 'view', 'raw', 'top', 'view') AS (asset, reads)",
        "'column' || id AS column_name",
    )
    crawl_df = crawl_df.withColumn(
        "derived_from", expr("array((reads AS asset, column_name))")
    )
    origins = to_multiset(
        materialize(column_origins(crawl_df)),
        "asset",
        "origin_asset",
        "depth",
        "origin_exists",
    )
    assert origins == {
        ("view", "raw", 1, True): 12_000,
        ("top", "raw", 2, True): 12_000,
    }
    assert stored_plans and not any(
        "BroadcastExchange" in physical_plan for physical_plan in stored_plans
    )


def test_reading_oldest_and_newest_loads_skips_intermediate_files(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    load_ids = [1, 200, 400, 600, 800]
    for batch in (load_ids[:3], load_ids[3:]):
        warehouse.write(
            source_data=Append(
                table(spark, "source_data", [{"load_id": load_id} for load_id in batch])
            )
        )
    intermediate_files = (
        warehouse["source_data"]
        .filter("load_id NOT IN (1, 800)")
        .select(input_file_name())
        .collect()
    )
    for (uri,) in intermediate_files:
        Path(urlparse(uri).path).write_text(
            "Spoiled for the test: opening this file would fail."
        )
    loads_df = table(spark, "file_load_metadata", [{"load_id": 1}, {"load_id": 800}])
    assert len(intermediate_files) == 3 and values(
        read_load_rows(warehouse, loads_df), "load_id"
    ) == [1, 800]
