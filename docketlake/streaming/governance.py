"""Streaming jobs for submissions, access requests and decisions, which may arrive out of order."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when
from pyspark.sql.streaming import StreamingQuery

from docketlake.functions.dates import seconds_between
from docketlake.plans.governance import submissions, views
from docketlake.plans.governance.compliance import DECISION_SLA_DAYS
from docketlake.plans.governance.merges import DATASET_DETAIL_COLUMNS
from docketlake.sources.tables import Tables
from docketlake.sources.warehouse import Append, ReplaceKeys, Warehouse
from docketlake.streaming.sink import start_stream

_SALTS_TABLE = "access_decision_salts"


def upsert_datasets(
    warehouse: Warehouse,
    stream_df: DataFrame,
    clock: Callable[[], datetime],
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of submissions into ``dataset``.

    ``dataset_versions`` tracks the last submission applied to each dataset, so a late or
    duplicate submission never overwrites a newer one.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        joined_df = batch_df.join(
            warehouse["dataset_versions"], "source_identifier", "left"
        )
        is_newer = col("applied").isNull() | (
            submissions.arrival_order() > col("applied")
        )
        pending_df = joined_df.filter(is_newer | ~submissions.is_accepted()).drop(
            "applied"
        )
        submissions.apply(warehouse, pending_df, clock(), ["dataset"])
        versions_df = (
            joined_df.filter(is_newer & submissions.is_accepted())
            .groupBy("source_identifier")
            .agg(F.max(submissions.arrival_order()).alias("applied"))
        )
        warehouse.write(
            dataset_versions=ReplaceKeys(versions_df, ["source_identifier"])
        )

    tables = [
        "dataset",
        "dataset_versions",
        "governance_entity",
        "rejected_submissions",
    ]
    return start_stream(
        stream_df, warehouse, "dataset_upserts", upsert_batch, interval, compact=tables
    )


def get_datasets_with_versions(tables: Tables, previous_df: DataFrame) -> DataFrame:
    """Return each dataset with its last applied submission, and a ``stored_id`` if it exists in ``previous_df``."""
    return (
        tables["dataset"]
        .join(
            previous_df.selectExpr("dataset_id", "dataset_id AS stored_id"),
            "dataset_id",
            "left",
        )
        .join(tables["dataset_versions"], "source_identifier", "left")
        .selectExpr(
            "source_identifier",
            "stored_id",
            *DATASET_DETAIL_COLUMNS,
            "applied.submission_id AS last_submission_id",
        )
    )


def match_decisions(
    warehouse: Warehouse,
    audit: DataFrame,
    interval: str | None = None,
    salts: int | None = None,
) -> StreamingQuery:
    """Join requests to their decisions, classify their timing and append them to ``access_decisions``.

    Streaming joins have no automatic skew handling, and one blanket decision may cover most requests, so the
    join key is salted and each decision is replicated ``salts`` times. The default, twice the square root of
    the shuffle partition count, balances replication cost against the load on the hot key. The salt count
    is persisted with the first micro-batch and stays fixed from then on.
    """
    num_partitions = int(audit.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = (
        warehouse.counters.get(_SALTS_TABLE) or salts or 2 * math.isqrt(num_partitions)
    )
    requests_df, decisions_df = views.split_requests_and_decisions(audit)
    requests_df = requests_df.dropna(subset="decision_id").withColumn(
        "salt", pmod(F.hash("request_id"), lit(salts))
    )
    decisions_df = decisions_df.withColumn(
        "salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    wait_seconds = seconds_between("requested_on", "decided_on")
    is_slow = wait_seconds > int(timedelta(days=DECISION_SLA_DAYS).total_seconds())
    timing = (
        when(wait_seconds < 0, "backdated")
        .when(is_slow, "slow")
        .otherwise("on_time")
        .alias("timing")
    )
    matched_df = requests_df.join(decisions_df, ["decision_id", "salt"]).select(
        "request_id",
        "decision_id",
        "dataset_id",
        "decision_type",
        "requested_on",
        "decided_on",
        timing,
    )

    def append_batch(batch_df: DataFrame) -> None:
        warehouse.counters[_SALTS_TABLE] = salts
        warehouse.write(access_decisions=Append(batch_df))

    return start_stream(
        matched_df,
        warehouse,
        "access_decisions",
        append_batch,
        interval,
        compact=["access_decisions"],
    )
