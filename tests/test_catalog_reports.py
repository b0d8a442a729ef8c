"""Test usage and lineage reports on a small synthetic catalog against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from docketlake.plans.catalog.inventory import AssetFilter
from docketlake.plans.catalog.lineage_refresh import refresh_lineage
from docketlake.registry import QUERIES
from docketlake.sources.warehouse import Replace, Warehouse
from tests.support import assert_rows, to_multiset, make_records, write_all_tables

NOW = datetime(2024, 2, 1)
WEEK_AGO = datetime(2024, 1, 25)
MONTH_AGO = datetime(2024, 1, 2)
ONE_MICROSECOND = timedelta(microseconds=1)
BEFORE = date(2024, 1, 30)
LATEST = date(2024, 1, 31)
RAW = "central.court.source_data"
VIEW = "central.court.final_cases"
TOP = "east.court.top"
OTHER = "west.Court.case_types"
GONE = "central.court.case_types"


def column(asset, name, *sources, day=LATEST):
    asset_fields = dict(
        zip(["database_name", "schema_name", "table_name"], asset.split("."))
    )
    source_columns = [dict(zip(["asset", "column_name"], source)) for source in sources]
    return asset_fields | {
        "crawled_on": day,
        "column_name": name,
        "table_kind": "foreign",
        "derived_from": source_columns,
    }


INVENTORY = [
    column(GONE, "c", day=BEFORE),
    column(VIEW, "v", (RAW, "email"), (OTHER, "c"), day=BEFORE),
    column(RAW, "email"),
    column(RAW, "zip"),
    column(VIEW, "v", (RAW, "email"), (RAW, "email"), (RAW, None)),
    column(VIEW, "loop", (VIEW, "loop")),
    column(TOP, "t", (VIEW, "v"), (GONE, "c")),
    column(OTHER, "c"),
]
QUERY_LOG = make_records(
    "query_id executed_at user_name statement_kind tables_read table_written",
    *[(1, WEEK_AGO, "ann", "call", [RAW, RAW, None], TOP)] * 2,
    (2, NOW - ONE_MICROSECOND, None, None, [RAW, OTHER], OTHER),
    (3, WEEK_AGO - ONE_MICROSECOND, "ann", "insert", [RAW], TOP),
    (4, MONTH_AGO, "bob", "insert", [RAW], TOP),
    (5, MONTH_AGO - ONE_MICROSECOND, "cy", "insert", [RAW, VIEW], TOP),
    (6, NOW, "cy", "insert", [RAW], VIEW),
    (7, None, "cy", "insert", [TOP], RAW),
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_all_tables(
        tmp_path_factory.mktemp("catalog"),
        catalog_inventory=INVENTORY,
        query_log=QUERY_LOG,
    )


@pytest.fixture
def run(spark, data_dir):
    return lambda name: QUERIES[name](spark, data_dir)


def test_check_required_tables(run):
    required_tables = [
        "case_types",
        "final_cases",
        "final_defendants",
        "final_plaintiffs",
        "source_data",
    ]
    assert_rows(
        run("check_required_tables"),
        ("central", 2, ["case_types", "final_defendants", "final_plaintiffs"], "fail"),
        ("east", 0, required_tables, "fail"),
        ("west", 0, required_tables, "fail"),
    )


def test_table_usage(run):
    assert_rows(
        run("table_usage"),
        (RAW, 2, 2, 0, 1, 1),
        (TOP, 1, 0, 1, 1, 2),
        (OTHER, 1, 1, 1, 0, 2),
    )


def test_sensitive_table_readers(run):
    tags = ["email", "zip"]
    assert_rows(
        run("sensitive_table_readers"),
        ("ann", RAW, 2, WEEK_AGO, tags),
        ("bob", RAW, 1, MONTH_AGO, tags),
        (None, RAW, 1, NOW - ONE_MICROSECOND, tags),
    )


def test_unused_assets(run):
    assert_rows(
        run("unused_assets"),
        (VIEW, 0, MONTH_AGO - ONE_MICROSECOND, 1),
        (TOP, 3, None, 0),
    )


def test_lineage_from_query_log(run):
    assert_rows(
        run("lineage_from_query_log"),
        (RAW, TOP, 3, MONTH_AGO, WEEK_AGO),
        (RAW, OTHER, 1, *[NOW - ONE_MICROSECOND] * 2),
    )


def test_trace_column_origins(run):
    assert_rows(
        run("trace_column_origins"),
        (VIEW, "v", RAW, "email", 1, True),
        (TOP, "t", RAW, "email", 2, True),
        (TOP, "t", GONE, "c", 1, False),
    )


@pytest.mark.parametrize("name", ["asset_impact_analysis", "approx_asset_impact"])
def test_asset_impact(run, name):
    assert_rows(
        run(name),
        (RAW, True, 0, 3, 1),
        (VIEW, True, 1, 1, 1),
        (TOP, True, 3, 0, 0),
        (OTHER, True, 1, 0, 0),
        (GONE, False, 0, 1, 1),
    )


def test_refresh_catalog_lineage(run):
    assert_rows(
        run("refresh_catalog_lineage"),
        *[
            (job, *edge)
            for job, direction_to_top in [
                ("court", "internal"),
                ("central", "outbound"),
            ]
            for edge in [
                (RAW, VIEW, "view", "internal", BEFORE, LATEST),
                (OTHER, VIEW, "view", "inbound", BEFORE, BEFORE),
                (VIEW, TOP, "view", direction_to_top, LATEST, LATEST),
                (GONE, TOP, "view", direction_to_top, LATEST, LATEST),
                (
                    RAW,
                    TOP,
                    "procedure",
                    direction_to_top,
                    date(2024, 1, 25),
                    date(2024, 1, 25),
                ),
                (
                    RAW,
                    TOP,
                    "query",
                    direction_to_top,
                    date(2024, 1, 2),
                    date(2024, 1, 24),
                ),
                (RAW, OTHER, "query", "outbound", LATEST, LATEST),
            ]
        ],
    )


def test_refresh_preserves_stored_lineage_unless_replace_views_is_set(spark, data_dir):
    warehouse = Warehouse.scratch(spark, data_dir)
    east_filters = {"east": AssetFilter(["court"], databases=["east"])}
    assert to_multiset(
        refresh_lineage(warehouse, NOW, east_filters, origins=["procedure"]), "origin"
    ) == {("procedure",): 1}
    all_edges = to_multiset(refresh_lineage(warehouse, NOW))
    assert to_multiset(refresh_lineage(warehouse, NOW)) == all_edges

    latest_inventory_df = warehouse["catalog_inventory"].filter(
        f"crawled_on = '{LATEST}' OR table_name = 'case_types'"
    )
    warehouse.write(
        catalog_inventory=Replace(latest_inventory_df),
        query_log=Replace(warehouse["query_log"].limit(0)),
    )
    assert to_multiset(refresh_lineage(warehouse, NOW)) == all_edges
    refreshed_df = refresh_lineage(warehouse, NOW, replace_views=True)
    assert {edge[1:3] for edge in all_edges - to_multiset(refreshed_df)} == {
        (OTHER, VIEW),
        (RAW, VIEW),
    }
    assert refreshed_df.count() == all_edges.total() - 2
