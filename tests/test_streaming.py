"""Streaming results match batch results regardless of input order, micro-batch boundaries and restarts."""

import os
import random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from docketlake.plans import AS_OF
from docketlake.plans.court import cleaning
from docketlake.plans.governance import submissions
from docketlake.registry import QUERIES
from docketlake.sources.filesystem import Folder
from docketlake.sources.tables import TableFolder
from docketlake.sources.warehouse import Replace, Warehouse
from docketlake.streaming import catalog, court, governance
from tests.support import (
    SimulatedJobFailure,
    assert_matches_reference_sql,
    to_multiset,
    make_court_csv,
    pairs,
    stopping_at_publish,
    table,
)


@pytest.fixture
def replay(spark, data_root, tmp_path, monkeypatch):
    """Stream a table as three shuffled files, injecting one failure before a batch is published and one after."""
    data_dir = str(data_root / "sf0.01")

    def run(table_name, start_query, *, may_repeat=False):
        source_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(7).sample(
            range(len(source_table)), len(source_table)
        )
        input_dir = tmp_path / "arriving" / f"{table_name}.parquet"
        input_dir.mkdir(parents=True)

        def run_stream(part_index):
            if part_index is not None:
                row_indices = shuffled_indices[part_index::3] + (
                    shuffled_indices[:50] if may_repeat else []
                )
                pq.write_table(
                    source_table.take(row_indices), input_dir / f"{part_index}.parquet"
                )
            warehouse = Warehouse(spark, tmp_path / "warehouse", data_dir)
            start_query(
                warehouse,
                TableFolder(spark, input_dir.parent).stream(table_name, batch_bytes=1),
            ).awaitTermination()
            return warehouse

        def publish_then_fail(*args, publish=Folder.publish_text):
            publish(*args)
            raise SimulatedJobFailure

        run_stream(0)
        with stopping_at_publish(1):
            run_stream(1)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "publish_text", publish_then_fail)
            run_stream(None)
        return run_stream(2)

    return SimpleNamespace(run=run, data_dir=data_dir)


def test_case_counts(replay):
    warehouse = replay.run("source_data", court.count_cases)
    assert_matches_reference_sql(
        warehouse["case_counts"], "stream_case_counts", replay.data_dir
    )
    assert (
        to_multiset(warehouse["case_count_quarantine"])
        == to_multiset(cleaning.get_quarantined_rows(warehouse["source_data"]))
        != {}
    )


def test_daily_usage(replay):
    warehouse = replay.run("query_log", catalog.count_daily_usage, may_repeat=True)
    assert_matches_reference_sql(
        warehouse["daily_table_usage"], "stream_daily_table_usage", replay.data_dir
    )


def test_access_decisions(replay):
    warehouse = replay.run("access_audit", governance.match_decisions)
    assert_matches_reference_sql(
        warehouse["access_decisions"], "stream_access_decisions", replay.data_dir
    )


def test_dataset_upserts(spark, replay):
    def start_query(warehouse, stream_df):
        return governance.upsert_datasets(warehouse, stream_df, lambda: AS_OF)

    warehouse = replay.run("metadata_submission", start_query, may_repeat=True)
    result_df = governance.get_datasets_with_versions(
        warehouse, TableFolder(spark, replay.data_dir)["dataset"]
    )
    assert_matches_reference_sql(result_df, "stream_dataset_upserts", replay.data_dir)
    rejected_df = (
        warehouse["metadata_submission"]
        .filter(~submissions.is_accepted())
        .select("submission_id")
        .distinct()
    )
    assert to_multiset(
        warehouse["rejected_submissions"], "submission_id"
    ) == to_multiset(rejected_df)


def test_concurrent_streams_write_to_same_warehouse(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    tables = TableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark, data_dir)
    cases_query = court.count_cases(warehouse, tables.stream("source_data"))
    usage_query = catalog.count_daily_usage(warehouse, tables.stream("query_log"))
    cases_query.awaitTermination()
    usage_query.awaitTermination()
    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert reopened_warehouse.version == 2
    assert_matches_reference_sql(
        reopened_warehouse["case_counts"], "stream_case_counts", data_dir
    )
    assert_matches_reference_sql(
        reopened_warehouse["daily_table_usage"], "stream_daily_table_usage", data_dir
    )


def test_watch_folder_orders_same_mtime_files_by_name_and_records_single_empty_file(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for label in "cab":
        (input_dir / f"Court Data {label}.csv").write_text(make_court_csv({"id": "1"}))
        os.utime(input_dir / f"Court Data {label}.csv", (1e9, 1e9))
    warehouse.write(case_types=Replace(table(spark, "case_types", [])))
    court.watch_folder(
        warehouse, input_dir, lambda: AS_OF, files_per_batch=1
    ).awaitTermination()
    assert (
        len({path.rsplit("/", 2)[0] for path in warehouse["source_data"].inputFiles()})
        == 3
    )
    (input_dir / "Court Data d.csv").touch()
    court.watch_folder(warehouse, input_dir, lambda: AS_OF).awaitTermination()
    new_cases_by_file = pairs(
        court.summarize_intake(warehouse), "file_name", "new_cases"
    )
    assert new_cases_by_file == {
        f"Court Data {label}.csv": int(label == "a") for label in "abcd"
    }


def test_decision_salt_count_persists_across_restart(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    decision_rows = [{"record_id": "d", "kind": "decision"}]
    request_rows = [
        {"record_id": f"r{i}", "kind": "request", "linked_id": "d"} for i in range(50)
    ]
    for rows, num_salts in ((decision_rows, 2), (request_rows, 9)):
        table(spark, "access_audit", rows).write.mode("append").parquet(
            f"{tmp_path}/access_audit.parquet"
        )
        audit_stream = TableFolder(spark, tmp_path).stream("access_audit")
        governance.match_decisions(
            warehouse, audit_stream, salts=num_salts
        ).awaitTermination()
    assert warehouse["access_decisions"].count() == 50


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_streaming_queries_return_no_rows_for_empty_input(
    spark, data_root, tmp_path, name
):
    for table_name in TableFolder(spark, data_root / "sf0.001").names():
        (tmp_path / f"{table_name}.parquet").mkdir()
    assert QUERIES[name](spark, str(tmp_path)).collect() == []


def test_warehouse_can_be_used_as_streaming_source(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    warehouse = Warehouse.scratch(spark)
    warehouse.write(query_log=Replace(TableFolder(spark, data_dir)["query_log"]))
    usage_df = QUERIES["stream_daily_table_usage"](spark, warehouse.root)
    assert_matches_reference_sql(usage_df, "stream_daily_table_usage", data_dir)
