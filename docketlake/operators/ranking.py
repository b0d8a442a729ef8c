"""Row numbers, ranks, running totals and quantiles that avoid sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from docketlake.operators.frames import checkpoint, join_null_safe, materialize

Order = Sequence[Column | str]


def with_running_total(
    df: DataFrame, order_by: Order, weight: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``total_before``, the sum of ``weight`` over the group's preceding rows, and the group's ``total``.

    Rows are range-partitioned by the sort order and each partition is summed independently, so only one
    subtotal per partition and group needs to be combined.
    """
    if not group_cols:
        return with_running_total(
            df.withColumn("_all", lit(0)), order_by, weight, ["_all"]
        ).drop("_all")
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {"_range": spark_partition_id(), "_weight": weight}
        )
    )
    group_window = Window.partitionBy(*group_cols)
    subtotals = partitioned.groupBy(*group_cols, "_range").agg(
        F.sum("_weight").alias("_weight")
    )
    offsets = subtotals.select(
        *group_cols,
        "_range",
        (F.sum("_weight").over(group_window.orderBy("_range")) - col("_weight")).alias(
            "_offset"
        ),
        F.sum("_weight").over(group_window).alias("total"),
    )
    running_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_null_safe(partitioned, offsets, [*group_cols, "_range"])
        .withColumn(
            "total_before",
            col("_offset") + F.sum("_weight").over(running_window) - col("_weight"),
        )
        .drop("_range", "_weight", "_offset")
    )


def with_position(df: DataFrame, order_by: Order) -> DataFrame:
    """Add ``position``, a global 1-based row number. The sort order should have no ties."""
    running_counts = with_running_total(df, order_by, lit(1))
    return running_counts.withColumn("position", col("total_before") + 1).drop(
        "total_before", "total"
    )


def with_rank(df: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Add a rank: 1 plus the number of rows with a higher score. Tied rows are counted rather than sorted."""
    df = materialize(df)
    score_counts = df.groupBy(score_col).agg(count("*").alias("_ties"))
    ranks = with_running_total(score_counts, [desc(score_col)], col("_ties"))
    return join_null_safe(
        df,
        ranks.select(score_col, (col("total_before") + 1).alias(output_col)),
        [score_col],
    )


def top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows with their ``position``. Each task emits only its local top ``n``."""
    top_rows = (
        df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.withColumn(
        "position", (monotonically_increasing_id() + 1).cast("int")
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return each group's first ``n`` rows with their ``position``. Spark applies the limit before the shuffle."""
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles of each group's non-null values, one column per probability.

    Avoids Spark's built-in ``percentile``, which holds all distinct values of a group in one task's memory.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("_copies"))
    )
    running_counts = with_running_total(counts, [value_col], col("_copies"), group_cols)

    def get_value_at(index: Column) -> Column:
        return F.max(when(col("total_before") <= index, col(value_col))).cast("double")

    def interpolate_quantile(probability: float) -> Column:
        index = (col("total") - 1) * probability
        lower = get_value_at(floor(index))
        upper = get_value_at(ceil(index))
        return lower + (upper - lower) * F.max(index - floor(index))

    return running_counts.groupBy(*group_cols).agg(
        *[interpolate_quantile(p).alias(name) for name, p in probabilities.items()]
    )
