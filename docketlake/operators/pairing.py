"""Skewed many-to-many joins, where a single hot key may produce most of the output."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from docketlake.operators.frames import materialize_measured, union_all, anti_join

# Target maximum output rows per task for a single join key. Affects only the query plan, not the result.
PAIRS_PER_TASK = 20_000_000


def grid_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    max_pairs: float = math.inf,
    join_fn: Callable[[DataFrame, DataFrame, str], DataFrame] = DataFrame.join,
) -> DataFrame:
    """Inner join on ``key``, salting both sides to spread each hot key over a grid of tasks.

    Adaptive query execution detects skew by input size, so it misses keys with small inputs but a huge output.
    Finding them takes an extra scan of both sides, which is skipped if the output bound ``max_pairs`` is small.
    All other keys are joined with ``join_fn``.
    """
    if max_pairs <= PAIRS_PER_TASK:
        return join_fn(left, right, key)
    grids, metrics = materialize_measured(
        _plan_hot_key_grids(left, right, key),
        cells=F.sum(col("_rows") * col("_columns")),
    )
    if not metrics["cells"]:
        return join_fn(left, right, key)
    salted_key = [key, "_row", "_column"]

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.join(grids, key).withColumn(
            salt_col, pmod(xxhash64(*df.columns), f"{salt_col}s")
        )
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
        )
        return replicated.drop("_rows", "_columns").repartition(
            metrics["cells"], *salted_key
        )

    hot_key_pairs = salt_and_replicate(left, "_row", "_column").join(
        salt_and_replicate(right, "_column", "_row").hint("merge"), salted_key
    )
    return join_fn(left.join(grids, key, "left_anti"), right, key).unionByName(
        hot_key_pairs.drop("_row", "_column")
    )


def grid_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``, using ``grid_join`` to handle skew."""
    return union_all([grid_join(left, right, key), anti_join(left, right, key)])


def _plan_hot_key_grids(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return each hot key's grid dimensions, ``_rows`` and ``_columns``, keeping cells as square as possible."""
    tagged_keys = union_all(
        [
            left.select(key, lit(1).alias("_left")),
            right.select(key, lit(1).alias("_right")),
        ]
    )
    count_exprs = [
        count(side).cast("double").alias(side) for side in ("_left", "_right")
    ]
    counts = tagged_keys.dropna(subset=key).groupBy(key).agg(*count_exprs)

    def count_salt_buckets(side: str, other_side: str) -> Column:
        return ceil(
            col(side)
            * least(col(other_side), lit(math.sqrt(PAIRS_PER_TASK)))
            / PAIRS_PER_TASK
        )

    hot_keys = counts.filter(col("_left") * col("_right") > PAIRS_PER_TASK)
    return hot_keys.select(
        key,
        count_salt_buckets("_left", "_right").alias("_rows"),
        count_salt_buckets("_right", "_left").alias("_columns"),
    )
