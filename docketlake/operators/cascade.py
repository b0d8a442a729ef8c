"""Cascading deletes driven by the foreign keys of a relational model."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, to_json, when

from docketlake.operators.constraints import (
    SAME_KIND,
    ForeignKey,
    RelationalModel,
    OnDelete,
    kind_column,
    foreign_key_references,
)
from docketlake.operators.frames import empty_table, materialize_measured, union_all
from docketlake.session import run_concurrently
from docketlake.sources.tables import Tables

_PARENT_COLUMNS = ["parent_key", "parent_kind"]


@dataclass(frozen=True)
class DeletionPlan:
    """The effects of a cascading delete.

    ``removed`` lists the deleted rows, each with a ``cause``: the id of the row whose deletion was requested.
    ``detached`` lists the references set to null. ``survivors`` holds the affected tables after the delete.
    """

    removed: DataFrame
    detached: DataFrame
    survivors: dict[str, DataFrame]


class _RemovedRows(NamedTuple):
    rows: DataFrame
    kinds: list[str]


def plan_deletion(
    tables: Tables, model: RelationalModel, predicates: Mapping[str, Column]
) -> DeletionPlan:
    """Plan a cascading delete of the rows matching each table's predicate. The source tables are not modified."""
    spark = tables[next(iter(predicates))].sparkSession
    removed = _follow_cascades(tables, model, predicates)
    updated_tables = {}
    removed_dfs = [
        empty_table(
            spark, "table_name string, row_key string, kind string, cause string"
        )
    ]
    for table, deleted in removed.items():
        updated_tables[table] = tables[table].join(
            deleted.rows, col(model.row_keys[table]) == col("row_key"), "left_anti"
        )
        removed_dfs.append(
            deleted.rows.withColumn("table_name", lit(table)).to(removed_dfs[0].schema)
        )

    nullified_dfs = [
        empty_table(spark, "relation string, row_key string, old_value string")
    ]
    for fk in _referencing_foreign_keys(removed, model, OnDelete.SET_NULL):
        child_df = updated_tables.get(fk.table, tables[fk.table])
        deleted_parents = _as_parent_keys(removed[fk.parent].rows)
        orphaned_refs = foreign_key_references(child_df, fk, model).join(
            deleted_parents, _PARENT_COLUMNS, "left_semi"
        )
        relation = lit(fk.name or f"{fk.table}.{fk.column}")
        nullified_dfs.append(
            orphaned_refs.select(
                relation.alias("relation"),
                "row_key",
                col("parent_key").alias("old_value"),
            )
        )
        matches_parent = (col(fk.column) == col("parent_key")) & (
            fk.wanted_kind() == col("parent_kind")
        )
        is_orphaned = fk.applies() & matches_parent
        updated_tables[fk.table] = (
            child_df.join(deleted_parents, is_orphaned, "left")
            .withColumn(fk.column, when(col("parent_key").isNull(), col(fk.column)))
            .select(*child_df.columns)
        )
    return DeletionPlan(
        union_all(removed_dfs), union_all(nullified_dfs), updated_tables
    )


def _as_parent_keys(removed: DataFrame) -> DataFrame:
    return removed.select(
        col("row_key").alias("parent_key"), col("kind").alias("parent_kind"), "cause"
    )


def _referencing_foreign_keys(
    removed: Mapping[str, _RemovedRows], model: RelationalModel, action: OnDelete
) -> list[ForeignKey]:
    """Return the foreign keys with the given ON DELETE action that may reference a removed row."""
    return [
        fk
        for fk in model.foreign_keys
        if fk.on_delete is action
        and fk.parent in removed
        and fk.parent_kind in (None, SAME_KIND, *removed[fk.parent].kinds)
    ]


def _follow_cascades(
    tables: Tables, model: RelationalModel, predicates: Mapping[str, Column]
) -> dict[str, _RemovedRows]:
    """Return the ids to delete from each affected table. Tables are resolved in topological order, parents first."""
    spark = tables[next(iter(predicates))].sparkSession
    cascade_fks = [fk for fk in model.foreign_keys if fk.on_delete is OnDelete.CASCADE]
    sorter = TopologicalSorter({table: () for table in predicates})
    for fk in cascade_fks:
        sorter.add(fk.table, *{fk.parent} - {fk.table})
    removed: dict[str, _RemovedRows] = {}

    def find_child_rows(fk: ForeignKey, parents: DataFrame) -> DataFrame:
        return (
            foreign_key_references(tables[fk.table], fk, model)
            .join(_as_parent_keys(parents), _PARENT_COLUMNS)
            .drop(*_PARENT_COLUMNS)
        )

    def resolve_deletes(table: str) -> _RemovedRows | None:
        triggered_fks = [
            fk
            for fk in _referencing_foreign_keys(removed, model, OnDelete.CASCADE)
            if fk.table == table
        ]
        matched_dfs = [
            find_child_rows(fk, removed[fk.parent].rows) for fk in triggered_fks
        ]
        if table in predicates:
            df = tables[table]
            row_key = col(model.row_keys[table])
            columns = [
                row_key.alias("row_key"),
                kind_column(df).alias("kind"),
                row_key.cast("string").alias("cause"),
            ]
            matched_dfs.append(df.filter(predicates[table]).select(*columns))
        if not matched_dfs:
            return None
        for fk in cascade_fks:
            if fk.table == fk.parent == table:
                matched_dfs.append(find_child_rows(fk, union_all(matched_dfs)))
        deduplicated = (
            union_all(matched_dfs)
            .groupBy("row_key", "kind")
            .agg(F.min("cause").alias("cause"))
        )
        df, metrics = materialize_measured(
            deduplicated, kinds=to_json(collect_set("kind"))
        )
        kinds = json.loads(metrics["kinds"])
        return _RemovedRows(df, kinds) if kinds else None

    sorter.prepare()
    while sorter.is_active():
        ready_tables = sorter.get_ready()
        results = run_concurrently(
            spark, {table: partial(resolve_deletes, table) for table in ready_tables}
        )
        removed.update(
            {table: deleted for table, deleted in results.items() if deleted}
        )
        sorter.done(*ready_tables)
    return removed
