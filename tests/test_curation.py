"""Tests for routing, final tables and incremental processing, with hand-computed expected results."""

from datetime import datetime

import pytest
from pyspark.sql.functions import localtimestamp

from docketlake.plans.court import (
    curation,
    incremental,
    reports,
    stage_counts,
    stages,
    verification,
)
from docketlake.plans.court.incremental import RunReport
from docketlake.sources.warehouse import Replace, ReplaceKeys, Warehouse
from tests.support import to_multiset, pairs, table, values, write_tables

NOW = datetime(2024, 2, 1)
PARTY = '{"Name":"a"}'
LOOKUP = [
    ("Loan", "D"),
    ("Tenant", "E"),
    ("Lien", "PD"),
    ("Detainer", "PE"),
    ("Mixed", "PE, PD"),
    ("Tort", "X"),
    ("Appeal", ""),
    ("Dual", "D"),
    ("Dual", "X"),
]
# Columns: id, case_type, court_system, cjis, defendant. The truncated JSON is synthetic.
ROWS = [
    ("1", "Loan", "CIVIL", None, PARTY),
    ("1", "Loan", "CIVIL", "NA", PARTY),
    ("2", "Tenant", None, None, f"[{PARTY},{PARTY}]"),
    ("3", "Lien", "Civil", None, "[]"),
    ("4", "Detainer", "District", None, '{"Name":'),
    ("5", "Mixed", "CIVIL", None, "null"),
    ("6", "Loan", "Criminal", None, PARTY),
    ("7", "Loan", "CIVIL", "1-0001", PARTY),
    ("8", "Loan", "CIVIL", "", PARTY),
    ("9", "Tort", "CIVIL FAMILY", "1-0001", PARTY),
    ("10", "Appeal", "Civil System", None, PARTY),
    ("11", "Unlisted", "CIVIL", None, PARTY),
    ("12", "Tort", None, None, PARTY),
    ("13", "Dual", "CIVIL", None, PARTY),
    ("14.5", "Loan", "CIVIL", None, PARTY),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    columns = ["id", "case_type", "court_system", "cjis", "defendant"]
    data_dir = write_tables(
        tmp_path,
        case_types=[
            {"case_type": case_type, "subtype": subtype}
            for case_type, subtype in LOOKUP
        ],
        source_data=[
            {"source_id": n, "load_id": 1, **dict(zip(columns, row))}
            for n, row in enumerate(ROWS)
        ],
        file_load_metadata=[
            {"load_id": 1, "file_name": "a", "load_status": "completed"}
        ],
    )
    return Warehouse.scratch(spark, data_dir)


def test_final_tables_and_verification_checks(warehouse):
    with pytest.raises(LookupError, match="final_cases"):
        verification.verify(warehouse)
    curation.replace_final_tables(warehouse)
    assert sorted(
        to_multiset(warehouse["final_cases"], "row_id", "category").elements()
    ) == [
        (1, "DEBT"),
        (2, "EVICTION"),
        (3, "POSSIBLE DEBT"),
        (4, "POSSIBLE EVICTION"),
        (5, "UNDETERMINED"),
        (9, "OTHER CIVIL"),
        (10, "NO INFORMATION"),
        (11, "NO INFORMATION"),
        (13, "DEBT"),
        (13, "OTHER CIVIL"),
    ]
    assert values(warehouse["final_defendants"], "row_id") == [
        1,
        1,
        2,
        2,
        5,
        9,
        11,
        13,
        13,
    ]
    assert values(warehouse["curation_quarantine"], "id") == ["14.5"]
    funnel = reports.build_stage_funnel(
        warehouse["source_data"], warehouse["case_types"], warehouse["final_cases"]
    )
    assert pairs(funnel, "position", "row_count") == {1: 15, 2: 16, 3: 11, 4: 8, 5: 10}
    results = verification.verify(warehouse)
    assert {
        ("rows", "source_data", 15, None, "warn"),
        ("rows", "final_plaintiffs", 0, None, "fail"),
        ("null_row_id", "final_cases", 0, None, "pass"),
        ("duplicate_ids", "final_cases", 1, None, "warn"),
        ("with_defendants", "final_cases", 6, 60.0, None),
        ("with_both", "final_cases", 0, 0.0, None),
    } < set(to_multiset(results["verification_checks"]))
    assert values(results["sample_cases"], "row_id") == [1, 2, 3, 4, 5]
    assert pairs(results["top_court_systems"], "position", "value")[1] == "CIVIL"


def test_stage_views_are_queryable_and_feed_final_tables(spark, warehouse):
    curation.rebuild(warehouse)
    assert len(stages.STAGES) == 26
    for final_table, stage in stages.FINAL_STAGES.items():
        assert to_multiset(spark.table(stage)) == to_multiset(warehouse[final_table])
    assert values(
        spark.sql("SELECT * FROM vw_defendant_json WHERE parties IS NULL"), "row_id"
    ) == [4]
    sources, targets = (
        set(values(warehouse["stage_lineage"], column))
        for column in ("source", "target")
    )
    assert (sources - targets, targets - sources) == (
        {"source_data", "case_types"},
        set(curation.FINAL_TABLES),
    )


@pytest.mark.parametrize("rows", ["by hand", "supplied"])
def test_lineage_row_counts_match_stage_views(spark, data_root, warehouse, rows):
    warehouse = (
        warehouse
        if rows == "by hand"
        else Warehouse.scratch(spark, data_root / "sf0.01")
    )
    stage_counts.record_lineage(warehouse)
    edges = stage_counts.record_lineage(warehouse).collect()
    assert len(edges) == len({(edge.source, edge.target) for edge in edges}) == 34
    row_counts = {edge.target: edge.target_rows for edge in edges}
    assert row_counts == {
        name: spark.table(stages.FINAL_STAGES.get(name, name)).count()
        for name in row_counts
    }


def test_rebuild_leaves_no_stale_rows(warehouse):
    curation.replace_final_tables(warehouse)
    warehouse.write(source_data=Replace(warehouse["source_data"].limit(0)))
    curation.replace_final_tables(warehouse)
    assert to_multiset(
        curation.summarize_final_tables(warehouse), "row_count", "unique_cases"
    ) == {(0, 0): 3}


def test_process_loads_with_and_without_targets_only(warehouse):
    assert incremental.process_loads(warehouse, NOW, targets_only=True) == RunReport(
        1, 7, 7, 0, 1
    )
    assert values(warehouse["cases"], "row_id") == [1, 2, 3, 4, 5, 8, 13]
    assert incremental.process_loads(warehouse, NOW) == RunReport(2, 0, 0, 0, 0)

    assert incremental.process_loads(
        warehouse, NOW, warehouse["file_load_metadata"]
    ) == RunReport(3, 3, 10, 0, 1)
    categories = pairs(warehouse["cases"], "row_id", "category")
    assert [categories[row_id] for row_id in (10, 11, 12, 13)] == [
        "UNKNOWN",
        "NO INFORMATION",
        "OTHER CIVIL",
        "DEBT",
    ]
    assert values(warehouse["defendants"], "row_id") == [
        1,
        1,
        2,
        2,
        5,
        8,
        10,
        11,
        12,
        13,
    ]
    assert values(warehouse["processing_quarantine"], "id") == ["14.5"]

    assert incremental.reprocess_loads(warehouse, NOW, targets_only=True) == RunReport(
        4, 7, 7, 0, 1
    )
    assert (warehouse["cases"].count(), warehouse["defendants"].count()) == (7, 7)


def test_process_loads_raises_without_lookup_table(spark):
    with pytest.raises(LookupError, match="case_types"):
        incremental.process_loads(Warehouse.scratch(spark), NOW)


def test_reloaded_file_is_reprocessed(spark, warehouse):
    incremental.process_loads(warehouse, NOW)
    rows = [
        {
            "source_id": 100 + row_id,
            "load_id": 1,
            "id": str(row_id),
            "case_type": "Tenant",
        }
        for row_id in (1, 99)
    ]
    reloaded_metadata = warehouse["file_load_metadata"].withColumn(
        "load_completed_at", localtimestamp()
    )
    source_update = ReplaceKeys(table(spark, "source_data", rows), ["load_id"])
    warehouse.write(
        source_data=source_update, file_load_metadata=Replace(reloaded_metadata)
    )
    assert incremental.process_loads(warehouse, NOW).cases == 1
    assert pairs(warehouse["cases"], "row_id", "category")[1] == "DEBT"
    assert warehouse["defendants"].isEmpty()
