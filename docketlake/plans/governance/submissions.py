"""Metadata load: merge dataset metadata submissions into the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    count_if,
    explode,
    struct,
    when,
)

from docketlake.functions.text import all_of, normalize_for_matching
from docketlake.operators.frames import constant_table, materialize, union_all
from docketlake.operators.merge import INSERTED, UNTOUCHED, UPDATED, apply_changes
from docketlake.plans.governance import merges
from docketlake.plans.governance.defaults import RunDefaults
from docketlake.plans.governance.model import (
    ENTITY,
    LINK,
    get_all_distributions,
    get_entities,
    filter_by_kind,
)
from docketlake.session import run_concurrently
from docketlake.sources.schemas import ROW_KEYS
from docketlake.sources.tables import Tables
from docketlake.sources.warehouse import Append, ReplaceKeys, Warehouse

REQUIRED_FIELDS = ("source_identifier", "title", "agency.name")
# Submissions upsert into these tables and only append to the others.
UPDATED_TABLES = (ENTITY, "dataset")


class MergeTarget(NamedTuple):
    """A target table with its optional ``kind`` filter, merge function and parent targets."""

    table: str
    kind: str | None
    merge: Callable[[Tables, DataFrame, RunDefaults], DataFrame]
    parents: tuple[str, ...] = ()

    def rows(self, tables: Tables) -> DataFrame:
        if self.table == "distribution":
            return get_all_distributions(tables)
        return (
            filter_by_kind(tables[self.table], self.kind)
            if self.kind
            else tables[self.table]
        )


def _make_link_target(kind: str, column: str) -> MergeTarget:
    return MergeTarget(
        LINK, kind, partial(merges.attach, kind=kind, column=column), ("dataset",)
    )


MERGE_TARGETS = {
    "agency": MergeTarget(ENTITY, "agency", merges.merge_agencies),
    "tag": MergeTarget(ENTITY, "tag", merges.add_tags),
    "person": MergeTarget(ENTITY, "person", merges.merge_people),
    "dataset": MergeTarget("dataset", None, merges.merge_datasets, ("agency",)),
    "distribution": MergeTarget(
        "distribution", None, merges.add_distributions, ("dataset",)
    ),
    "dataset_tag": MergeTarget(LINK, "tag", merges.link_tags, ("dataset", "tag")),
    "dataset_policy": _make_link_target("policy", "policies"),
    "dataset_security_marking": _make_link_target("security_marking", "markings"),
    "permissible_use_condition": MergeTarget(
        LINK, "permissible_use", merges.add_conditions, ("dataset",)
    ),
    "role_assignment": MergeTarget(
        LINK, "governance_role", merges.assign_roles, ("dataset", "person")
    ),
}


def is_accepted() -> Column:
    return all_of(col(name).isNotNull() for name in REQUIRED_FIELDS)


def arrival_order() -> Column:
    """Return the sort key that determines the order in which submissions are applied."""
    return struct("submitted_at", "submission_id")


def plan_changes(
    tables: Tables,
    submissions: DataFrame,
    defaults: RunDefaults,
    targets: Iterable[str] = tuple(MERGE_TARGETS),
) -> dict[str, DataFrame]:
    """Return the rows that accepted submissions change in the given targets and their dependencies.

    Each target is merged after its parents and sees their changes. Targets that are ready run concurrently.
    """
    accepted = submissions.filter(is_accepted()).withColumn("arrival", arrival_order())
    target_names = _resolve_dependencies(targets)
    current_tables = {
        table: tables[table]
        for table in {MERGE_TARGETS[name].table for name in target_names}
    }

    def run_merge(name: str) -> DataFrame:
        return materialize(
            MERGE_TARGETS[name].merge(current_tables, accepted, defaults)
        )

    changes: dict[str, DataFrame] = {}
    while ready := [
        name
        for name in target_names
        if name not in changes and set(MERGE_TARGETS[name].parents) <= set(changes)
    ]:
        merged = run_concurrently(
            submissions.sparkSession, {name: partial(run_merge, name) for name in ready}
        )
        for table, df in _union_changes_by_table(merged).items():
            current_tables[table] = apply_changes(
                current_tables[table], df, [ROW_KEYS[table]]
            )
        changes |= merged
    return changes


def apply(
    warehouse: Warehouse,
    submissions: DataFrame,
    now: datetime,
    targets: Iterable[str] = tuple(MERGE_TARGETS),
) -> dict[str, DataFrame]:
    """Write and return the result of ``plan_changes``. Only changed rows are written, in one atomic commit.

    Submissions missing a required field are written to ``rejected_submissions`` instead.
    """
    changes = plan_changes(
        warehouse, submissions, RunDefaults(now, warehouse.version), targets
    )
    writes = {
        table: (
            ReplaceKeys(df, [ROW_KEYS[table]])
            if table in UPDATED_TABLES
            else Append(df)
        )
        for table, df in _union_changes_by_table(changes).items()
    }
    rejected = submissions.filter(~is_accepted()).dropDuplicates(["submission_id"])
    warehouse.write(
        **writes, rejected_submissions=ReplaceKeys(rejected, ["submission_id"])
    )
    return changes


def _resolve_dependencies(names: Iterable[str]) -> list[str]:
    return list(
        dict.fromkeys(
            target
            for name in names
            for target in [*_resolve_dependencies(MERGE_TARGETS[name].parents), name]
        )
    )


def _union_changes_by_table(changes: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        table: union_all(
            df for name, df in changes.items() if MERGE_TARGETS[name].table == table
        )
        for table in dict.fromkeys(MERGE_TARGETS[name].table for name in changes)
    }


def summarize_changes(tables: Tables, changes: Mapping[str, DataFrame]) -> DataFrame:
    """Return each target's insert and update counts, and its row counts before and after the merge."""
    stored_dfs = [
        MERGE_TARGETS[name].rows(tables).selectExpr(f"'{name}' AS table_name")
        for name in changes
    ]
    changed_dfs = [
        df.selectExpr(f"'{name}' AS table_name", "action")
        for name, df in changes.items()
    ]
    action = col("action")
    counts = (
        union_all([*stored_dfs, *changed_dfs])
        .groupBy("table_name")
        .agg(
            count_if(action == INSERTED).alias("inserted"),
            count_if(action == UPDATED).alias("updated"),
            count_if(action.isNull()).alias("rows_after"),
        )
    )
    return (
        constant_table(
            counts.sparkSession, [(name,) for name in changes], "table_name string"
        )
        .join(counts, "table_name", "left")
        .fillna(0)
        .selectExpr(
            "table_name",
            "rows_after - inserted AS rows_before",
            "inserted",
            "updated",
            "rows_after",
        )
    )


def with_merge_outcome(
    df: DataFrame, id_column: str, target: str, changes: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the merge outcome of the target row referenced by ``id_column``.

    The outcome columns are ``action`` and ``stored_id``, which is null for rows inserted by this load.
    """
    actions = changes[target].select(
        col(ROW_KEYS[MERGE_TARGETS[target].table]).alias(id_column), "action"
    )
    joined = (
        df.drop("action").join(actions, id_column, "left").fillna({"action": UNTOUCHED})
    )
    return joined.withColumn(
        "stored_id", when(col("action") != INSERTED, col(id_column))
    )


def resolve_names(tables: Tables, submissions: DataFrame) -> DataFrame:
    """Resolve the policy, marking and role names in submissions to entity IDs.

    A load silently skips names with no ``entity_id``. For those, ``suggested_id`` identifies an entity
    whose name differs only in case or leading and trailing spaces, if there is one.
    """
    names_by_kind = {
        "policy": col("policies.name"),
        "security_marking": col("markings.name"),
    }
    names_by_kind["governance_role"] = array("steward.role_name")
    name_lists = submissions.select(
        "submission_id", *[names.alias(kind) for kind, names in names_by_kind.items()]
    )
    name_counts = (
        name_lists.unpivot("submission_id", list(names_by_kind), "kind", "names")
        .select("submission_id", "kind", explode(array_compact("names")).alias("name"))
        .groupBy("kind", "name")
        .agg(count_distinct("submission_id").alias("submissions"))
    )
    entities = get_entities(tables, *names_by_kind).withColumn(
        "spelling", normalize_for_matching("name")
    )
    exact_lookup = entities.groupBy("kind", "name").agg(
        F.min("entity_id").alias("entity_id")
    )
    normalized_lookup = entities.groupBy("kind", "spelling").agg(
        F.min("entity_id").alias("suggested_id")
    )
    return (
        name_counts.join(exact_lookup, ["kind", "name"], "left")
        .withColumn(
            "spelling", when(col("entity_id").isNull(), normalize_for_matching("name"))
        )
        .join(normalized_lookup, ["kind", "spelling"], "left")
        .select("kind", "name", "submissions", "entity_id", "suggested_id")
    )
