"""Match keys against a table of prefixes with a sort-merge range join, using only built-in Spark functions.

In byte order, the keys that start with a prefix form one interval, and any two such intervals are
nested or disjoint. A sweep over the sorted interval endpoints and keys can therefore push a prefix when
its interval opens and pop it when it closes. At each key, the stack holds exactly the matching prefixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    concat,
    explode,
    last,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from docketlake.operators.frames import materialize, union_all

# Sort order for events at the same position.
_PUSH, _LOOK, _POP = 0, 1, 2
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all matching keys.
_MAX_KEY_SENTINEL = b"\xff"


def find_matching_prefixes(
    df: DataFrame, key: Column, prefixes: DataFrame
) -> DataFrame:
    """Return each input ``row`` with a ``stack`` holding the ``value`` of every matching ``prefix``, longest last.

    Prefixes must be unique, and both prefixes and values must be non-null. A null key gets an empty stack.
    Events are range-partitioned evenly, splitting equal keys if needed, and each partition starts by
    pushing the intervals still open from earlier partitions. This avoids both broadcasts and hot keys.
    """
    start = col("prefix").cast("binary")
    events = union_all(
        [
            prefixes.select(
                start.alias("at"), lit(_PUSH).alias("event"), "prefix", "value"
            ),
            prefixes.select(
                concat(start, lit(_MAX_KEY_SENTINEL)).alias("at"),
                lit(_POP).alias("event"),
                "prefix",
            ),
            df.select(
                key.cast("binary").alias("at"),
                lit(_LOOK).alias("event"),
                struct("*").alias("row"),
            ),
        ]
    )
    partitioned = events.repartitionByRange("at", "event", xxhash64("row")).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    endpoints = partitioned.filter(col("event") != _LOOK)
    endpoints = union_all([endpoints, _replicate_pushes_across_ranges(endpoints)])

    running_window = (
        Window.partitionBy("range")
        .orderBy("at", "event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum(_LOOK - col("event")).over(running_window).alias("depth")
    max_depth = endpoints.select(depth).agg(F.max("depth")).first()[0] or 1
    slots = [
        last(when(col("depth") == level, col("value")), ignorenulls=True).over(
            running_window
        )
        for level in range(1, max_depth + 1)
    ]
    sweep_df = union_all([endpoints, partitioned.filter(col("event") == _LOOK)]).select(
        "*", depth
    )
    sweep_df = sweep_df.withColumn("slots", array(*slots))
    stack = F.slice("slots", 1, col("depth").cast("int"))
    return sweep_df.filter(col("event") == _LOOK).select("row", stack.alias("stack"))


def _replicate_pushes_across_ranges(endpoints: DataFrame) -> DataFrame:
    """Replicate each push event to every later partition, up to and including the one holding its pop."""
    spans = endpoints.groupBy("prefix").agg(
        F.min("at").alias("at"),
        any_value("value", ignoreNulls=True).alias("value"),
        F.min("range").alias("opened"),
        F.max("range").alias("closed"),
    )
    later_ranges = explode(sequence(col("opened") + 1, "closed")).alias("range")
    return spans.filter("opened < closed").select(
        "at", lit(_PUSH).alias("event"), "value", later_ranges
    )
