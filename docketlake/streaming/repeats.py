"""Deduplicate rows across the entire history of a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send every duplicate of a row to one task, whereas partial aggregation combines
    them before the shuffle. A row is new if it has only one batch timestamp, which is stable across replays.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    seen_df = timestamped_df.groupBy(*stream_df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return seen_df.filter("_is_new").drop("_is_new")
