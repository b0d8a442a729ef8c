"""Column statistics.

Exact profiles compute value counts first and then aggregate them. This takes one scan and one shuffle for
any number of columns. The shuffle is partitioned by value, and frequent values are pre-aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructField

from docketlake.functions.text import NA_MARKER
from docketlake.operators.frames import constant_table, union_all
from docketlake.operators.ranking import exact_quantiles

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# 2^14 registers give a standard error of 0.8%; small sets are counted almost exactly and use little memory.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _canonical_string_sql(field: StructField) -> str:
    """Build SQL that serializes a field so that two strings are equal if and only if the values are."""
    if isinstance(field.dataType, AtomicType):
        return f"string(`{field.name}`) AS `{field.name}`"
    return f"to_json(`{field.name}`, map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')) AS `{field.name}`"


def unpivot_columns(df: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot all columns except ``id_cols`` into rows of ``column_name`` and string ``value``."""
    fields = [field for field in df.schema if field.name not in id_cols]
    stringified = df.selectExpr(*id_cols, *map(_canonical_string_sql, fields))
    return stringified.unpivot(
        list(id_cols), [field.name for field in fields], "column_name", "value"
    )


def value_counts(values: DataFrame) -> DataFrame:
    """Return the distinct rows from ``unpivot_columns``, with their frequency in ``copies``."""
    return values.groupBy(*values.columns).agg(count("*").alias("copies"))


def count_rows_where(condition: Column) -> Column:
    """Return an aggregate over ``value_counts`` that counts the original rows matching the condition."""
    return F.sum(when(condition, col("copies")).otherwise(0))


def count_metrics() -> dict[str, Column]:
    """Return row, null and distinct count aggregates over ``value_counts``, valid for any data type."""
    return {
        "row_count": F.sum("copies"),
        "null_count": count_rows_where(col("value").isNull()),
        "distinct_count": count("value"),
    }


def length_metrics() -> dict[str, Column]:
    """Return aggregates over ``value_counts`` for the minimum and maximum length, in code points."""
    return {"min_length": F.min(length("value")), "max_length": F.max(length("value"))}


def aggregate_column_metrics(
    counts: DataFrame, metrics: Mapping[str, Column]
) -> DataFrame:
    """Compute the given metrics for each column from the output of ``value_counts``."""
    keys = [name for name in counts.columns if name not in ("value", "copies")]
    return counts.groupBy(*keys).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )


def text_profile(df: DataFrame) -> DataFrame:
    """Compute exact counts, min/max and lengths per column. ``''`` and ``NA`` are non-null and get their own counts."""
    value = col("value")
    base_counts = count_metrics()
    counts = {
        "row_count": base_counts["row_count"],
        "null_count": base_counts["null_count"],
        "empty_count": count_rows_where(value == ""),
        "na_count": count_rows_where(value == NA_MARKER),
        "distinct_count": base_counts["distinct_count"],
    }
    mean_length = try_divide(
        F.sum(length(value) * col("copies")), count_rows_where(value.isNotNull())
    )
    range_metrics = {
        "min_value": F.min(value),
        "max_value": F.max(value),
        **length_metrics(),
    }
    stats = aggregate_column_metrics(
        value_counts(unpivot_columns(df)),
        {**counts, **range_metrics, "mean_length": mean_length},
    )
    column_names = constant_table(
        df.sparkSession, [(name,) for name in df.columns], "column_name string"
    )
    return column_names.join(stats, "column_name", "left").fillna(0, list(counts))


def integer_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts, min/max, mean, sample standard deviation and quartiles per table and column."""
    keys = ["table_name", "column_name"]
    values = union_all(
        df.select([col(column).cast("bigint") for column in df.columns])
        .unpivot([], df.columns, "column_name", "value")
        .withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    stats = values.groupBy(*keys).agg(
        count("*").alias("row_count"),
        count_if(col("value").isNull()).alias("null_count"),
        count_distinct("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("stddev"),
    )
    table_columns = [
        (name, column) for name, df in tables.items() for column in df.columns
    ]
    return (
        constant_table(
            values.sparkSession, table_columns, "table_name string, column_name string"
        )
        .join(stats, keys, "left")
        .join(exact_quantiles(values, keys, "value", QUARTILES), keys, "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
    )


def approx_distinct(column: str) -> Column:
    """Return an aggregate estimating the non-null distinct count. Values are hashed because sketches skip ``''``."""
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_BITS))


def approx_text_profile(df: DataFrame) -> DataFrame:
    """Estimate the distinct count and length quartiles of each column. Only sketches are shuffled."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            approx_distinct(name).alias("approx_distinct"),
            percentile_approx(
                length(name), list(QUARTILES.values()), QUANTILE_ACCURACY
            ).alias("lengths"),
        )
        for name in df.columns
    ]
    quartiles = {
        f"length_{name}": get("lengths", index) for index, name in enumerate(QUARTILES)
    }
    return (
        df.agg(array(*summaries).alias("all"))
        .select(inline("all"))
        .withColumns(quartiles)
        .drop("lengths")
    )
