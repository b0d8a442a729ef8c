"""Table usage metrics and access audits from the query log. Duplicate log entries are counted once."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    percentile_approx,
    some,
)

from docketlake.functions.dates import timestamp_literal
from docketlake.operators.frames import join_null_safe, union_all
from docketlake.operators.profiling import QUANTILE_ACCURACY, approx_distinct
from docketlake.operators.ranking import with_rank
from docketlake.plans.catalog.sensitivity import find_sensitive_assets

USAGE_LOOKBACK_DAYS = 7
AUDIT_LOOKBACK_DAYS = 30


def is_recent(now: datetime, lookback_days: int) -> Column:
    """Return whether a query ran within ``lookback_days`` before ``now``."""
    executed_at = col("executed_at")
    return (executed_at >= timestamp_literal(now - timedelta(days=lookback_days))) & (
        executed_at < timestamp_literal(now)
    )


def deduplicate_log_entries(query_log: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``query_id``, ``tables_read`` and ``extra_columns``, and drop duplicate rows."""
    return query_log.select("query_id", "tables_read", *extra_columns).distinct()


def explode_asset_reads(query_log: DataFrame) -> DataFrame:
    """Return one row per log entry and distinct ``asset`` read."""
    exploded = query_log.withColumn("asset", explode(array_distinct("tables_read")))
    return exploded.filter(col("asset").isNotNull()).drop("tables_read")


def explode_asset_accesses(query_log: DataFrame) -> DataFrame:
    """Return one row per log entry and distinct ``asset`` accessed, with ``is_read`` and ``is_write`` flags."""
    tables_read = coalesce("tables_read", array().cast("array<string>"))
    asset = col("asset")
    return (
        query_log.withColumn(
            "asset", explode(array_union(tables_read, array("table_written")))
        )
        .filter(asset.isNotNull())
        .withColumn("is_write", asset.eqNullSafe(col("table_written")))
        .withColumn(
            "is_read",
            ~col("is_write") | array_contains(tables_read, asset).eqNullSafe(True),
        )
        .drop("tables_read", "table_written")
    )


def rank_assets_by_usage(
    query_log: DataFrame, now: datetime, lookback_days: int = USAGE_LOOKBACK_DAYS
) -> DataFrame:
    """Count each asset's recent reads, writes and users, and rank the assets by query count."""
    recent_entries = deduplicate_log_entries(
        query_log.filter(is_recent(now, lookback_days)), "table_written", "user_name"
    )
    usage = (
        explode_asset_accesses(recent_entries)
        .groupBy("asset")
        .agg(
            count("*").alias("queries"),
            count_if("is_read").alias("read_queries"),
            count_if("is_write").alias("write_queries"),
            count_distinct("user_name").alias("users"),
        )
    )
    return with_rank(usage, "queries", "usage_rank")


def estimate_usage(query_log: DataFrame) -> DataFrame:
    """Return each asset's read count, approximate user count and query duration percentiles over the whole log."""
    duration_percentiles = percentile_approx(
        "duration_ms", [0.5, 0.95], QUANTILE_ACCURACY
    )
    return (
        explode_asset_reads(
            deduplicate_log_entries(query_log, "user_name", "duration_ms")
        )
        .groupBy("asset")
        .agg(
            count("*").alias("queries"),
            approx_distinct("user_name").alias("approx_users"),
            get(duration_percentiles, 0).alias("duration_p50"),
            get(duration_percentiles, 1).alias("duration_p95"),
        )
    )


def find_sensitive_asset_readers(
    crawl: DataFrame,
    query_log: DataFrame,
    now: datetime,
    lookback_days: int = AUDIT_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the recent read count and last read time per user for each asset that contains PII."""
    readers = (
        explode_asset_reads(
            deduplicate_log_entries(
                query_log.filter(is_recent(now, lookback_days)),
                "user_name",
                "executed_at",
            )
        )
        .groupBy("user_name", "asset")
        .agg(count("*").alias("queries"), F.max("executed_at").alias("last_read"))
    )
    return join_null_safe(readers, find_sensitive_assets(crawl), ["asset"])


def find_unread_assets(
    crawl: DataFrame,
    view_edges: DataFrame,
    query_log: DataFrame,
    now: datetime,
    lookback_days: int = AUDIT_LOOKBACK_DAYS,
) -> DataFrame:
    """Return crawled assets with no recent reads, with counts of the recent writes and views that may still need them."""
    in_lookback = is_recent(now, lookback_days)
    usage_signals = [
        crawl.select("asset", lit(True).alias("is_crawled")),
        explode_asset_reads(query_log).select(
            "asset",
            col("executed_at").alias("read_at"),
            in_lookback.alias("is_recent_read"),
        ),
        query_log.filter(in_lookback)
        .selectExpr("table_written AS asset", "query_id AS write_id")
        .dropna()
        .distinct(),
        view_edges.filter(col("source") != col("target")).selectExpr(
            "source AS asset", "target AS dependent"
        ),
    ]
    return (
        union_all(usage_signals)
        .groupBy("asset")
        .agg(
            count("write_id").alias("recent_writes"),
            F.max("read_at").alias("last_read"),
            count("dependent").alias("dependents"),
            (some("is_crawled") & (count_if("is_recent_read") == 0)).alias("is_unread"),
        )
        .filter("is_unread")
        .drop("is_unread")
    )
