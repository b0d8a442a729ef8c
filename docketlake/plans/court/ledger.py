"""The load ledger: an audit table with one row per file name, recording its load timestamps and status."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    lit,
    min_by,
    struct,
    when,
)

from docketlake.functions.dates import seconds_between, timestamp_literal
from docketlake.functions.file_names import court_in_file_name, date_in_file_name
from docketlake.operators.frames import materialize, union_all, with_group_aggregates
from docketlake.operators.ranking import with_position

STARTED = "started"
COMPLETED = "completed"
FAILED = "failed"
BAD_FILE_MESSAGE = "Copy command failed"


def get_completed_loads(ledger: DataFrame) -> DataFrame:
    return ledger.filter(col("load_status") == COMPLETED)


def register_loads(
    ledger: DataFrame, file_listing: DataFrame, now: datetime
) -> DataFrame:
    """Return ledger rows for the listed files, marked as started.

    Files already in the ledger keep their id and metadata. New files get the next sequential ids,
    in byte order of file name.
    """
    max_load_id = ledger.select(coalesce(F.max("load_id"), lit(0))).scalar()
    new_files = file_listing.select("file_name", "file_path", "file_size_bytes").join(
        ledger, "file_name", "left_anti"
    )
    new_loads = with_position(new_files, ["file_name"]).withColumn(
        "load_id", max_load_id + col("position")
    )
    return union_all(
        [
            ledger.join(file_listing, "file_name", "left_semi"),
            new_loads.drop("position"),
        ]
    ).withColumns(
        {"load_status": lit(STARTED), "load_started_at": timestamp_literal(now)}
    )


def finish_loads(
    ledger: DataFrame, validation_results: DataFrame, now: datetime
) -> DataFrame:
    """Return ledger rows for the validated files, marked as completed or failed.

    For history, a failed load keeps its previous row count and a completed load keeps its previous error.
    """
    is_valid = col("is_good")
    updates = {
        "load_status": when(is_valid, COMPLETED).when(~is_valid, FAILED),
        "load_completed_at": when(is_valid, timestamp_literal(now)),
        "rows_loaded": when(is_valid, col("records")),
        "error_message": when(~is_valid, BAD_FILE_MESSAGE),
    }
    return (
        ledger.join(
            validation_results.select("file_name", "is_good", "records"), "file_name"
        )
        .withColumns(
            {name: value.otherwise(col(name)) for name, value in updates.items()}
        )
        .select(*ledger.columns)
    )


def describe_files(file_listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each incoming file's size, the court and date parsed from its name, and whether it is in the ledger."""
    return file_listing.join(
        ledger.select("file_name", "load_id"), "file_name", "left"
    ).select(
        "file_name",
        "file_size_bytes",
        court_in_file_name("file_name").alias("court_name"),
        date_in_file_name("file_name").alias("data_date"),
        col("load_id").isNotNull().alias("is_known"),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Flag duplicate files by ``file_hash``, treating the earliest file with each hash as the original."""
    file_hashes = materialize(files.select("file_name", "modified_at", "file_hash"))
    first_file = min_by("file_name", struct("modified_at", "file_name")).alias(
        "first_file"
    )
    return (
        with_group_aggregates(
            file_hashes, ["file_hash"], count("*").alias("copies"), first_file
        )
        .drop("modified_at")
        .withColumn("is_duplicate", col("file_name") != col("first_file"))
    )


def _rank_by_recency(loads: DataFrame) -> DataFrame:
    return with_position(loads, [desc_nulls_first("load_started_at"), desc("load_id")])


def build_status_report(ledger: DataFrame, status: str | None = None) -> DataFrame:
    """Return loads ranked newest first, with their duration and error, optionally filtered by ``status``."""
    loads = ledger if status is None else ledger.filter(col("load_status") == status)
    duration = (
        seconds_between("load_started_at", "load_completed_at")
        .cast("double")
        .alias("duration_seconds")
    )
    return _rank_by_recency(loads).select(
        "load_id",
        "position",
        "file_name",
        "rows_loaded",
        "load_status",
        duration,
        "error_message",
    )


def build_yield_report(ledger: DataFrame, cases: DataFrame) -> DataFrame:
    """Return completed loads ranked newest first, each with the total case count across all loads."""
    return _rank_by_recency(get_completed_loads(ledger)).select(
        "file_name",
        "position",
        "load_started_at",
        col("rows_loaded").alias("source_rows"),
        cases.select(count("*")).scalar().alias("processed_cases"),
    )


def count_rows_per_load(df: DataFrame, count_column: str) -> DataFrame:
    """Return the row count per ``load_id``, aliased as ``count_column``."""
    return df.groupBy("load_id").agg(count("*").alias(count_column))


def reconcile_row_counts(ledger: DataFrame, source: DataFrame) -> DataFrame:
    """Compare each load's recorded row count with its actual count in the landing table."""
    recorded_counts = ledger.select(
        "load_id", "load_status", "rows_loaded", "file_name"
    )
    is_incomplete = ~col("load_status").eqNullSafe(COMPLETED)
    reconciliation_status = (
        when(col("file_name").isNull(), "untracked")
        .when(is_incomplete & (col("landed_rows") > 0), "partial")
        .when(is_incomplete, "not_loaded")
        .when(col("rows_loaded") == col("landed_rows"), "ok")
        .otherwise("mismatch")
    )
    joined = recorded_counts.join(
        count_rows_per_load(source, "landed_rows"), "load_id", "full"
    ).fillna({"landed_rows": 0})
    return joined.withColumn("verdict", reconciliation_status).drop("file_name")
