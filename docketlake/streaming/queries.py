"""Run the streaming jobs over a directory of tables until all available input is processed.

Warehouse-managed and missing tables are streamed from a scratch copy.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docketlake.operators.frames import write_parquet
from docketlake.plans import AS_OF
from docketlake.session import new_scratch_path
from docketlake.sources.tables import TableFolder
from docketlake.sources.warehouse import Replace, Warehouse
from docketlake.streaming import catalog, court, governance


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    folder = TableFolder(spark, data_dir)
    if name not in folder:
        folder = TableFolder(spark, new_scratch_path(spark, "arriving"))
        write_parquet(
            Warehouse.scratch(spark, data_dir)[name], f"{folder.path}/{name}.parquet"
        )
    return folder.stream(name)


def stream_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing table and return the case row count and latest filing per court and category."""
    warehouse = Warehouse.scratch(spark)
    warehouse.write(
        case_types=Replace(Warehouse.scratch(spark, data_dir)["case_types"])
    )
    court.count_cases(
        warehouse, _read_table_stream(spark, data_dir, "source_data")
    ).awaitTermination()
    return warehouse["case_counts"]


def stream_dataset_upserts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert streamed submissions into the stored datasets and return each dataset with its last submission."""
    warehouse = Warehouse.scratch(spark, data_dir)
    previous_df = warehouse["dataset"]
    submissions_df = _read_table_stream(spark, data_dir, "metadata_submission")
    governance.upsert_datasets(
        warehouse, submissions_df, lambda: now
    ).awaitTermination()
    return governance.get_datasets_with_versions(warehouse, previous_df)


def stream_access_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit trail and return each decided request, flagged if slow or backdated."""
    warehouse = Warehouse.scratch(spark)
    governance.match_decisions(
        warehouse, _read_table_stream(spark, data_dir, "access_audit")
    ).awaitTermination()
    return warehouse["access_decisions"]


def stream_daily_table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the query log and return the reads, writes and query time per day and table."""
    warehouse = Warehouse.scratch(spark)
    catalog.count_daily_usage(
        warehouse, _read_table_stream(spark, data_dir, "query_log")
    ).awaitTermination()
    return warehouse["daily_table_usage"]
