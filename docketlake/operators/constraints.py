"""Validation of required values, unique keys and foreign keys, which Parquet does not enforce.

A table may hold several kinds of rows, distinguished by its ``kind`` column. Constraints are declarative,
and their conditions are SQL expressions over the table's columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from docketlake.functions.text import all_of
from docketlake.operators.frames import union_all
from docketlake.sources.tables import Tables

# Sentinel for ``parent_kind``: the parent must have the same kind as the referencing row.
SAME_KIND = "<same>"


class OnDelete(Enum):
    NOTHING = auto()
    CASCADE = auto()
    SET_NULL = auto()


@dataclass(frozen=True)
class Check:
    """A check constraint, violated by rows for which ``broken_when`` is true. A null result passes."""

    table: str
    rule: str
    broken_when: str


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint on ``parts`` within each of the given kinds. Each kind has at most one unique key."""

    table: str
    kinds: Sequence[str]
    parts: Sequence[str]


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key: in rows matching ``where``, ``column`` must be null or the id of a row in ``parent``."""

    table: str
    column: str
    parent: str
    parent_kind: str | None = None
    on_delete: OnDelete = OnDelete.NOTHING
    where: str = "true"
    name: str | None = None

    def applies(self) -> Column:
        return expr(self.where) & col(self.column).isNotNull()

    def wanted_kind(self) -> Column:
        """Return the required parent kind, or ``''`` if the parent table has no kinds."""
        return (
            col("kind")
            if self.parent_kind == SAME_KIND
            else lit(self.parent_kind or "")
        )


@dataclass(frozen=True)
class RelationalModel:
    """The primary key column of each table, and the constraints on the tables."""

    row_keys: Mapping[str, str]
    checks: Sequence[Check] = ()
    unique_keys: Sequence[UniqueKey] = ()
    foreign_keys: Sequence[ForeignKey] = ()


def kind_column(df: DataFrame) -> Column:
    return col("kind") if "kind" in df.columns else lit("")


def broken_checks(tables: Tables, model: RelationalModel) -> DataFrame:
    """Return ``table_name``, ``row_key`` and ``rule`` for each check violation. Scans each table once."""

    def find_violations(table: str) -> DataFrame:
        rules = [
            when(expr(check.broken_when), check.rule)
            for check in model.checks
            if check.table == table
        ]
        return (
            tables[table]
            .filter(coalesce(*rules).isNotNull())
            .select(
                lit(table).alias("table_name"),
                col(model.row_keys[table]).cast("string").alias("row_key"),
                explode(array_compact(array(*rules))).alias("rule"),
            )
        )

    return union_all(
        map(find_violations, dict.fromkeys(check.table for check in model.checks))
    )


def repeated_keys(tables: Tables, model: RelationalModel) -> DataFrame:
    """Return the duplicate values of each unique key. Rows with a null in the key are ignored."""

    def build_key_value(key: UniqueKey) -> Column:
        parts = [expr(part) for part in key.parts]
        return when(
            col("kind").isin(*key.kinds) & all_of(part.isNotNull() for part in parts),
            array(*parts),
        )

    def find_violations(table: str) -> DataFrame:
        parts = coalesce(
            *[build_key_value(key) for key in model.unique_keys if key.table == table]
        )
        return (
            tables[table]
            .withColumn("parts", parts)
            .filter(col("parts").isNotNull())
            .groupBy(lit(table).alias("table_name"), "kind", "parts")
            .agg(
                count("*").alias("row_count"),
                F.min(model.row_keys[table]).alias("first_id"),
            )
            .filter(col("row_count") > 1)
            .select(
                "table_name",
                "kind",
                array_join("parts", "|").alias("key_value"),
                "row_count",
                "first_id",
            )
        )

    return union_all(
        map(find_violations, dict.fromkeys(key.table for key in model.unique_keys))
    )


def foreign_key_references(
    df: DataFrame, fk: ForeignKey, model: RelationalModel
) -> DataFrame:
    """Return ``row_key``, ``kind``, ``parent_key`` and ``parent_kind`` for each row the foreign key applies to."""
    return df.filter(fk.applies()).select(
        col(model.row_keys[fk.table]).alias("row_key"),
        kind_column(df).alias("kind"),
        col(fk.column).alias("parent_key"),
        fk.wanted_kind().alias("parent_kind"),
    )


def orphans(tables: Tables, model: RelationalModel) -> DataFrame:
    """Return the foreign key values that have no parent of the required kind. Uses one join per parent table."""

    def get_references(fk: ForeignKey) -> DataFrame:
        return foreign_key_references(tables[fk.table], fk, model).withColumns(
            {
                "table_name": lit(fk.table),
                "row_key": expr("string(row_key)"),
                "column_name": lit(fk.column),
            }
        )

    def find_violations(parent: str) -> DataFrame:
        df = tables[parent]
        parent_keys = df.select(
            col(model.row_keys[parent]).alias("parent_key"),
            kind_column(df).alias("parent_kind"),
        )
        references = union_all(
            get_references(fk) for fk in model.foreign_keys if fk.parent == parent
        )
        return references.join(parent_keys, parent_keys.columns, "left_anti").select(
            "table_name",
            "row_key",
            "column_name",
            col("parent_key").cast("string").alias("missing_value"),
        )

    return union_all(
        map(find_violations, dict.fromkeys(fk.parent for fk in model.foreign_keys))
    )
