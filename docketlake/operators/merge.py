"""Operators for merging source rows into a target table.

Each operator is equivalent to applying the source rows one at a time, ordered by a column, but
pre-aggregates them by key before the shuffle, so a key may occur any number of times. Only inserted
or updated rows are returned. A key is a list of column names or expressions, such as
``F.lower("name")``, valid on both tables. As in SQL, a key containing a null never matches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct, when

from docketlake.functions.text import any_of, as_column
from docketlake.operators.frames import conform_to_schema

Key = Sequence[Column | str]

INSERTED = "inserted"
UPDATED = "updated"
UNTOUCHED = "untouched"


def _key_columns(key: Key) -> dict[str, Column]:
    return {f"_key{index}": as_column(part) for index, part in enumerate(key)}


def _has_null_key(key: Key) -> Column:
    return any_of(as_column(part).isNull() for part in key)


def _null_key_discriminator(key: Key, order_by: str) -> Column:
    """Return an extra grouping column that prevents rows with a null in their key from being deduplicated."""
    return when(_has_null_key(key), col(order_by))


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are preserved."""
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def first_per_key(df: DataFrame, key: Key, order_by: Column | str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by``. Nulls in the key compare equal here."""
    return (
        df.groupBy(*key)
        .agg(min_by(struct("*"), order_by).alias("_row"))
        .select("_row.*")
    )


def exclude_existing_keys(df: DataFrame, existing: DataFrame, key: Key) -> DataFrame:
    """Return the rows whose key is not in ``existing``."""
    key_cols = _key_columns(key)
    existing_keys = existing.withColumns(key_cols).select(*key_cols).distinct()
    return (
        df.withColumns(key_cols)
        .join(existing_keys, list(key_cols), "left_anti")
        .drop(*key_cols)
    )


def apply_changes(target: DataFrame, changes: DataFrame, key: Key) -> DataFrame:
    """Return the full merged table: ``changes`` plus the target rows they do not replace."""
    return exclude_existing_keys(target, changes, key).unionByName(
        conform_to_schema(changes, target.schema.toNullable())
    )


def insert_ignore(
    target: DataFrame, source: DataFrame, key: Key, order_by: str
) -> DataFrame:
    """Return the first source row for each key missing from the target. Existing rows are never updated."""
    deduplicated = first_per_key(
        source, [*key, _null_key_discriminator(key, order_by)], order_by
    )
    return exclude_existing_keys(deduplicated, target, key)


def insert_missing(
    target: DataFrame, source: DataFrame, match_cols: Sequence[str], batch_col: str
) -> DataFrame:
    """Return the source rows with no match in the target or in an earlier batch.

    Intended for tables without a unique key: duplicates within a batch are kept.
    """
    first_batches = (
        source.filter(~_has_null_key(match_cols))
        .groupBy(*match_cols)
        .agg(F.min(batch_col).alias(batch_col))
    )
    inserts = source.join(
        exclude_existing_keys(first_batches, target, match_cols),
        [*match_cols, batch_col],
        "left_semi",
    )
    return source.filter(_has_null_key(match_cols)).unionByName(inserts)


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Key,
    order_by: str,
    update_cols: Sequence[str],
) -> DataFrame:
    """Return the rows that the source inserts or updates, labeled by ``action``.

    ``update_cols`` come from the last source row for each key, including nulls. All other source columns
    are insert-only: new rows take them from the first source row, while existing rows keep their values,
    or get null if the target lacks the column.
    """
    key_cols = _key_columns(key)
    insert_only_cols = [name for name in source.columns if name not in update_cols]
    source_by_key = (
        source.withColumns(key_cols)
        .groupBy(*key_cols, _null_key_discriminator(key, order_by))
        .agg(
            min_by(struct(*insert_only_cols), order_by).alias("_first"),
            max_by(struct(*update_cols), order_by).alias("_last"),
        )
    )
    target_by_key = target.select(
        *[part.alias(name) for name, part in key_cols.items()],
        struct("*").alias("_stored"),
    )
    is_new = col("_stored").isNull()

    def merge_column(name: str) -> Column:
        if name in update_cols:
            return col(f"_last.{name}")
        existing_value = col(f"_stored.{name}") if name in target.columns else lit(None)
        return (
            when(is_new, col(f"_first.{name}")).otherwise(existing_value)
            if name in insert_only_cols
            else existing_value
        )

    return source_by_key.join(target_by_key, list(key_cols), "left").select(
        *[
            merge_column(name).alias(name)
            for name in dict.fromkeys([*target.columns, *source.columns])
        ],
        when(is_new, INSERTED).otherwise(UPDATED).alias("action"),
    )
