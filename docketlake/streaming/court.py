"""Streaming ingestion of court files and aggregation of court records."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, substring_index
from pyspark.sql.streaming import StreamingQuery

from docketlake.functions.hashing import fingerprint
from docketlake.operators.frames import union_all
from docketlake.plans.court import cleaning, curation, incremental, ledger, loader
from docketlake.sources.court_files import COURT_FILE_PATTERN, court_files_in
from docketlake.sources.files import ARRIVAL_ORDER, FILES_PER_BATCH, listing_settings
from docketlake.sources.filesystem import escape_glob
from docketlake.sources.warehouse import Append, Replace, Warehouse
from docketlake.streaming.repeats import deduplicate_stream
from docketlake.streaming.sink import start_stream

_INTAKE_TABLES = (
    loader.LEDGER,
    "source_data",
    "source_id_ranges",
    "cases",
    "defendants",
    "plaintiffs",
    "processing_quarantine",
)


def _stream_file_notifications(
    spark: SparkSession, folder: str, pattern: str, files_per_batch: int
) -> DataFrame:
    """Stream the names of new files from a dedicated session, whose settings are read on every micro-batch."""
    stream_session = spark.newSession()
    for name, value in listing_settings(files_per_batch).items():
        stream_session.conf.set(name, value)
    return (
        stream_session.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            pathGlobFilter=pattern,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )
        .load(escape_glob(str(folder)))
        .select(substring_index("path", "/", -1).alias("file_name"))
    )


def watch_folder(
    warehouse: Warehouse,
    folder: str,
    clock: Callable[[], datetime],
    *,
    pattern: str = COURT_FILE_PATTERN,
    files_per_batch: int = FILES_PER_BATCH,
    arrivals: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Load, record and process each court file exactly once, in arrival order.

    The stream only signals that new files exist. Each micro-batch loads the next ``files_per_batch`` files
    not in the ledger, ordered by timestamp and then name. This breaks ties deterministically and also records
    empty files, which Spark does not report. If copying the files lost their original timestamps,
    ``arrivals`` can override ``modified_at`` for each ``file_name``.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame) -> None:
        listing = court_files_in(spark, folder, pattern).listing()
        if arrivals is not None:
            joined = listing.join(
                arrivals.selectExpr("file_name", "modified_at AS arrived_at"),
                "file_name",
                "left",
            )
            listing = joined.withColumn(
                "modified_at", coalesce("arrived_at", "modified_at")
            ).drop("arrived_at")
        pending_files = listing.join(warehouse[loader.LEDGER], "file_name", "left_anti")
        now = clock()
        loaded = loader.load_files(
            warehouse, pending_files.orderBy(*ARRIVAL_ORDER).limit(files_per_batch), now
        )
        incremental.process_loads(warehouse, now, loaded)

    notifications = _stream_file_notifications(spark, folder, pattern, files_per_batch)
    return start_stream(
        notifications,
        warehouse,
        "intake_files",
        process_batch,
        interval,
        compact=_INTAKE_TABLES,
    )


def summarize_intake(warehouse: Warehouse) -> DataFrame:
    """Return the counts of loaded rows, distinct candidate cases and new cases for each file in the ledger."""
    loads = warehouse[loader.LEDGER]
    candidates = incremental.build_candidate_cases(
        incremental.read_load_rows(warehouse, loads), warehouse["case_types"]
    )
    return (
        loads.select("load_id", "file_name", "load_status", "rows_loaded")
        .join(
            candidates.groupBy("load_id").agg(
                count_distinct("row_id").alias("offered_cases")
            ),
            "load_id",
            "left",
        )
        .join(
            ledger.count_rows_per_load(warehouse["cases"], "new_cases"),
            "load_id",
            "left",
        )
        .drop("load_id")
        .fillna(0)
    )


def count_cases(
    warehouse: Warehouse, source: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``case_counts`` per court and category from a stream of ingested rows.

    The state stores a fingerprint in place of each distinct case, so duplicates are detected however late they arrive.
    """
    group_columns = ["court", "category"]
    cases = curation.build_case_rows(source, warehouse["case_types"])
    deduplicated = deduplicate_stream(
        cases.select(
            *group_columns,
            "file_date",
            fingerprint(*cases.columns).alias("fingerprint"),
        )
    )
    increments = deduplicated.selectExpr(
        *group_columns, "bigint(1) AS case_rows", "file_date AS latest_filing"
    )
    quarantined = cleaning.get_quarantined_rows(source)

    def process_batch(batch_df: DataFrame) -> None:
        is_case = col("case_rows").isNotNull()
        batch_increments = batch_df.filter(is_case).select(*increments.columns)
        totals = (
            union_all([warehouse["case_counts"], batch_increments])
            .groupBy(*group_columns)
            .agg(
                F.sum("case_rows").alias("case_rows"),
                F.max("latest_filing").alias("latest_filing"),
            )
        )
        batch_quarantined = batch_df.filter(~is_case).select(*quarantined.columns)
        warehouse.write(
            case_counts=Replace(totals), case_count_quarantine=Append(batch_quarantined)
        )

    combined = union_all([increments, quarantined])
    return start_stream(
        combined,
        warehouse,
        "case_counts",
        process_batch,
        interval,
        compact=["case_count_quarantine"],
        mode="update",
    )
