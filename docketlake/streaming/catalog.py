"""Streaming aggregation of the query log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from docketlake.operators.frames import union_all
from docketlake.plans.catalog import usage
from docketlake.sources.warehouse import ReplaceKeys, Warehouse
from docketlake.streaming.repeats import deduplicate_stream
from docketlake.streaming.sink import start_stream


def count_daily_usage(
    warehouse: Warehouse, log: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``daily_table_usage``. Each micro-batch upserts only the affected days and assets."""
    key_columns = ["day", "asset"]
    dated_log = log.dropna(subset="executed_at").withColumn(
        "day", col("executed_at").cast("date")
    )
    deduplicated = deduplicate_stream(
        dated_log.select(
            "query_id", "day", "tables_read", "table_written", "duration_ms"
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        metrics = {
            "read_queries": count_if("is_read"),
            "write_queries": count_if("is_write"),
            "total_duration_ms": coalesce(F.sum("duration_ms"), lit(0)),
        }
        batch_totals = (
            usage.explode_asset_accesses(batch_df)
            .groupBy(*key_columns)
            .agg(*[metric.alias(name) for name, metric in metrics.items()])
        )
        existing_totals = warehouse["daily_table_usage"].join(
            batch_totals.select(*key_columns), key_columns, "left_semi"
        )
        totals = (
            union_all([existing_totals, batch_totals])
            .groupBy(*key_columns)
            .agg(*[F.sum(name).alias(name) for name in metrics])
        )
        warehouse.write(daily_table_usage=ReplaceKeys(totals, key_columns))

    return start_stream(
        deduplicated,
        warehouse,
        "daily_usage",
        process_batch,
        interval,
        compact=["daily_table_usage"],
        mode="update",
    )
