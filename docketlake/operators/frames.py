"""Helpers for creating, joining and materializing DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketlake.functions.text import all_of
from docketlake.session import (
    run_concurrently,
    new_scratch_path,
    get_shared_folder,
    temporary_scratch,
)

# Row limit for broadcasting narrow key tables in iterative jobs. It affects the query plan, never the result.
BROADCAST_ROWS = 10_000


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of configuration rows whose size is known to the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    return (
        spark.range(1)
        .select(lit(None).cast(StructType.fromDDL(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match the schema, filling missing columns with nulls."""
    input_cols = set(rows.columns)
    return rows.withColumns(
        {f.name: lit(None).cast(f.dataType) for f in schema if f.name not in input_cols}
    ).to(schema)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared columns using null-safe equality.

    Spark's skew join optimization applies only if both sides come directly from a shuffle. Null-safe keys force
    a new shuffle even if a side was just grouped by them, so also use this to join rows to an aggregate.
    """
    key_aliases = {key: f"{key}_{uuid.uuid4().hex[:8]}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return left rows with no match on ``key``. Right-side keys are deduplicated before the shuffle to avoid skew."""
    return join_null_safe(
        left, right.select(key).dropna().distinct(), [key], "left_anti"
    )


def skew_safe_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join with tolerance for right-side skew, which Spark handles only in inner joins. Reads both sides twice."""
    return union_all([left.join(right, key), anti_join(left, right, key)])


def join_counted(
    left: DataFrame, right: DataFrame, key: str, left_rows: int, right_rows: int
) -> DataFrame:
    """Inner join given row count upper bounds. Broadcast the smaller side if it fits; otherwise use a sort-merge join.

    Spark estimates size from the files, where long, similar keys compress heavily. In an iterative job it
    would collect such a table to the driver again on every iteration.
    """
    if min(left_rows, right_rows) > BROADCAST_ROWS:
        return left.join(right.hint("merge"), key)
    return (
        broadcast(left).join(right, key)
        if left_rows < right_rows
        else left.join(broadcast(right), key)
    )


def write_parquet(
    rows: DataFrame, path: str, /, *partition_by: str, **measures: Column
) -> dict[str, Any]:
    """Write Parquet to a new directory and return the ``measures`` aggregates, observed during the write."""
    observation = Observation()
    if measures:
        rows = rows.observe(
            observation, *[measure.alias(name) for name, measure in measures.items()]
        )
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return observation.get if measures else {}


def materialize_measured(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the observed ``measures`` aggregates."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    metrics = write_parquet(rows, path, **measures)
    return spark.read.schema(rows.schema).parquet(path), metrics


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to shared storage and read them back. They survive executor loss and give joins accurate sizes."""
    return materialize_measured(rows)[0]


def materialize_salted(rows: DataFrame, name: str) -> DataFrame:
    """Materialize and add a salt hashed from each row's file position. It separates duplicates and is retry-stable."""
    return materialize(rows).withColumn(
        name, xxhash64("_metadata.file_name", "_metadata.row_index")
    )


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    actions = {str(index): partial(materialize, df) for index, df in enumerate(dfs)}
    return list(run_concurrently(dfs[0].sparkSession, actions).values())


def materialize_with_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize a job's result and delete the intermediate tables that the job materialized."""
    path = new_scratch_path(spark, "table")
    with temporary_scratch(spark):
        result = job()
        write_parquet(result, path)
    return spark.read.schema(result.schema).parquet(path)


def collect_bounded(rows: DataFrame, most: int) -> pa.Table:
    """Collect all rows as an Arrow table. Raises ``ValueError`` before collecting if the row count exceeds ``most``."""
    materialized, metrics = materialize_measured(rows, rows=count("*"))
    if metrics["rows"] > most:
        raise ValueError(
            f"Expected at most {most} rows of {', '.join(rows.columns)}, but found {metrics['rows']}."
        )
    return materialized.toArrow()


def with_join_hint(ids: DataFrame, max_broadcast_rows: int = 10_000_000) -> DataFrame:
    """Materialize distinct integer ids for filtering wide rows, with a broadcast hint if within the row limit."""
    materialized, metrics = materialize_measured(ids.distinct(), rows=count("*"))
    return (
        broadcast(materialized)
        if metrics["rows"] <= max_broadcast_rows
        else materialized
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving its partitioning."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to its rows. Unlike with a window function, no group has to fit in one task."""
    return join_null_safe(rows, rows.groupBy(*keys).agg(*aggregates), keys)
