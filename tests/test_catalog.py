"""Tests for catalog merges, classification, profiling and the daily jobs. Sample values are synthetic."""

from datetime import date, datetime

import pytest

from docketlake.operators import profiling
from docketlake.operators.frames import constant_table
from docketlake.plans.catalog import inventory, queries, refresh, sensitivity, usage
from docketlake.plans.court import curation
from docketlake.sources.schemas import RECORD_COLUMNS
from docketlake.sources.tables import TableFolder
from docketlake.sources.warehouse import Warehouse
from tests.support import to_multiset, pairs, table, values

NOW = datetime(2024, 2, 1)


def make_crawl(spark, day, *columns, **overrides):
    defaults = {
        "crawled_on": date(2024, 1, day),
        "database_name": "d",
        "schema_name": "s",
        "table_kind": "table",
    }
    rows = [
        defaults
        | overrides
        | dict(zip(["table_name", "column_name", "data_type", "sample_values"], c))
        for c in columns
    ]
    return inventory.latest_crawl(table(spark, "catalog_inventory", rows))


def test_sync_crawls_merges_schema_changes(spark):
    warehouse = Warehouse.scratch(spark)
    first_crawl_df = make_crawl(
        spark,
        1,
        *[("t", name, "int") for name in ("kept", "retyped", "dropped")],
        ("gone", "lost", "int"),
    )
    second_crawl_df = make_crawl(
        spark, 2, ("t", "kept", "int"), ("t", "retyped", "text"), ("t", "new", "int")
    )
    assert set(values(inventory.sync_crawls(warehouse, first_crawl_df), "change")) == {
        "added"
    }
    merged_df = inventory.sync_crawls(warehouse, second_crawl_df, mark_deleted=True)
    assert set(to_multiset(merged_df, "column_name", "change", "marked_deleted")) == {
        ("kept", "unchanged", False),
        ("retyped", "changed", False),
        ("new", "added", False),
        ("dropped", "missing", False),
        ("lost", "missing", True),
    }
    snapshot = to_multiset(warehouse["crawled_catalog"])
    inventory.sync_crawls(warehouse, second_crawl_df, mark_deleted=True)
    assert to_multiset(warehouse["crawled_catalog"]) == snapshot
    assert (
        pairs(
            inventory.sync_crawls(warehouse, first_crawl_df), "column_name", "data_type"
        )["retyped"]
        == "text"
    )


def test_asset_filters_are_configurable(spark):
    crawl_df = make_crawl(
        spark, 1, ("orders", "a", "int"), ("old_orders", "a", "int"), table_kind="view"
    )
    filters = {
        "anchored": inventory.AssetFilter(["s"], ["^orders"]),
        "tables": inventory.AssetFilter(["s"], views=False),
    }
    assert to_multiset(inventory.select_assets(crawl_df, filters)) == {
        ("anchored", "d.s.orders", "view", 1): 1
    }


def test_classification_thresholds(spark):
    cases = {
        "four_of_five": (["12345"] * 4 + ["x", "NA", "", None], "zip", 0.8),
        "three_of_four": (["12345"] * 3 + ["x"], "none", None),
        "Home_ZIP": (["12345", "x"], "zip", 0.5),
        "zipcode": (["12345", "x"], "none", None),
        "zip_or_email": (None, "email", None),
        "email": (["192.0.2.1"], "ip", 1.0),
        "trailing": (["12345\n"], "none", None),
    }
    tagged_df = sensitivity.classify_columns(
        make_crawl(
            spark, 1, *[("t", name, "text", case[0]) for name, case in cases.items()]
        )
    )
    assert to_multiset(tagged_df, "column_name", "tag", "match_rate") == {
        (name, *case[1:]): 1 for name, case in cases.items()
    }


def test_profiles_of_empty_and_all_null_columns(spark):
    all_null_df = constant_table(spark, [(None,)], "c int")
    for df, count in ((all_null_df, 1), (all_null_df.limit(0), 0)):
        assert to_multiset(profiling.text_profile(df)) == {
            ("c", count, count, 0, 0, 0, *[None] * 5): 1
        }
        assert to_multiset(profiling.integer_profile({"t": df})) == {
            ("t", "c", count, count, 0, *[None] * 7): 1
        }
        assert to_multiset(profiling.approx_text_profile(df)) == {
            ("c", 0, 0, None, None, None): 1
        }


def assert_is_quantile(estimate, numbers, quantile):
    if not numbers:
        assert estimate is None
        return
    assert estimate in numbers
    assert sum(number < estimate for number in numbers) <= (quantile + 0.01) * len(
        numbers
    )
    assert sum(number <= estimate for number in numbers) >= (quantile - 0.01) * len(
        numbers
    )


@pytest.mark.parametrize("size", ["odd rows", "sf0.1"])
def test_approximate_profile_is_within_tolerance(spark, data_root, size):
    if size == "odd rows":
        df = constant_table(
            spark,
            [("",), ("",), ("NA",), ("na",), (None,), ("\U0001f600é",)],
            "c string",
        )
    else:
        df = TableFolder(spark, data_root / size)["source_data"].select(*RECORD_COLUMNS)
    arrow_table = df.toArrow()
    profiles = profiling.approx_text_profile(df).collect()
    assert [profile.column_name for profile in profiles] == df.columns
    for profile in profiles:
        texts = arrow_table[profile.column_name].drop_null().to_pylist()
        assert profile.value_count == len(texts)
        assert profile.approx_distinct == pytest.approx(len(set(texts)), rel=0.03)
        for name, quantile in profiling.QUARTILES.items():
            assert_is_quantile(
                profile[f"length_{name}"], [len(text) for text in texts], quantile
            )


def test_approximate_usage_is_within_tolerance(spark, data_root):
    edge_case_rows = [{"query_id": -1, "tables_read": ["odd", "odd", None]}] * 2 + [
        {"query_id": -2}
    ]
    query_log_df = TableFolder(spark, data_root / "sf0.1")["query_log"].unionByName(
        table(spark, "query_log", edge_case_rows)
    )
    reads_by_asset = {}
    for entry in query_log_df.collect():
        for asset in set(entry.tables_read or []) - {None}:
            reads_by_asset.setdefault(asset, {})[entry.query_id] = entry
    estimates = usage.estimate_usage(query_log_df).collect()
    assert {estimate.asset: estimate.queries for estimate in estimates} == {
        asset: len(reads) for asset, reads in reads_by_asset.items()
    }
    for estimate in estimates:
        entries = reads_by_asset[estimate.asset].values()
        assert estimate.approx_users == pytest.approx(
            len({entry.user_name for entry in entries} - {None}), rel=0.03
        )
        durations = [
            entry.duration_ms for entry in entries if entry.duration_ms is not None
        ]
        assert_is_quantile(estimate.duration_p50, durations, 0.5)
        assert_is_quantile(estimate.duration_p95, durations, 0.95)
    assert (
        queries.approx_table_usage(spark, str(data_root / "sf0.1")).count()
        == len(reads_by_asset) - 1
    )


def test_daily_jobs_share_one_catalog_and_are_idempotent(spark, data_root):
    warehouse = Warehouse.scratch(spark, data_root / "sf0.001")
    inventory.sync_crawls(
        warehouse, make_crawl(spark, 1, ("vanished", "c", "int")), "warehouse_catalog"
    )
    curation.replace_final_tables(warehouse)
    refresh.refresh_court(warehouse, NOW)
    refresh.refresh_governance_views(warehouse, NOW)
    refresh.refresh_governance_tables(warehouse, NOW)
    table_names = [
        "warehouse_catalog",
        "column_profiles",
        "column_tags",
        "stage_lineage",
        "examples_final_defendants",
    ]
    snapshots = {name: to_multiset(warehouse[name]) for name in table_names}
    refresh.refresh_court(warehouse, NOW)
    inventory.sync_crawls(
        warehouse, make_crawl(spark, 2, ("elsewhere", "c", "int")), mark_deleted=True
    )
    assert {name: to_multiset(warehouse[name]) for name in table_names} == snapshots

    catalog_entries = set(
        to_multiset(
            warehouse["warehouse_catalog"], "asset", "table_kind", "marked_deleted"
        )
    )
    assert {
        ("d.s.vanished", "table", False),
        ("vw_label_cases", "view", False),
        ("dataset", "table", False),
    } < catalog_entries
    assert len(set(values(warehouse["column_profiles"], "asset"))) == 6 + 4 + 6
    assert (
        pairs(
            warehouse["column_tags"].filter("asset = 'final_defendants'"),
            "column_name",
            "tag",
        )["zip"]
        == "zip"
    )
    examples = to_multiset(warehouse["examples_source_data"].drop("position"))
    assert examples.total() == 50 and examples <= to_multiset(warehouse["source_data"])
    assert spark.table("vw_catalog_dataset").count() == warehouse["dataset"].count()
    assert queries.refresh_governance_view_catalog(spark, warehouse.root).count() == 48
