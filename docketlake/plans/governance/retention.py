"""Delete rows from the warehouse while preserving referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, make_ym_interval

from docketlake.functions.dates import timestamp_literal
from docketlake.operators.cascade import DeletionPlan, plan_deletion
from docketlake.operators.frames import union_all
from docketlake.plans.governance.model import (
    AUDIT,
    ENTITY,
    LINK,
    MODEL,
    explode_nested_distributions,
)
from docketlake.sources.warehouse import Replace, Warehouse

DELETABLE_TABLES = (ENTITY, "dataset", LINK, AUDIT, "dataset_lineage")

# Retention periods, measured from a dataset's last harvest and from when a decision was recorded.
DATASET_RETENTION_MONTHS = 12
DECISION_RETENTION_MONTHS = 18


def delete(warehouse: Warehouse, predicates: Mapping[str, Column]) -> DeletionPlan:
    """Delete the rows matching each table's predicate, apply ON DELETE actions, and write the remaining rows."""
    deletion_plan = plan_deletion(warehouse, MODEL, predicates)
    if "dataset" in predicates:
        nested_distributions = explode_nested_distributions(
            warehouse["dataset"].filter(predicates["dataset"])
        ).selectExpr(
            "'distribution' AS table_name",
            "distribution_id AS row_key",
            "'' AS kind",
            "dataset_id AS cause",
        )
        deletion_plan = replace(
            deletion_plan,
            removed=union_all([deletion_plan.removed, nested_distributions]),
        )
    warehouse.write(
        **{name: Replace(df) for name, df in deletion_plan.survivors.items()}
    )
    return deletion_plan


def _is_older_than(column: str, now: datetime, months: int) -> Column:
    return col(column) < timestamp_literal(now) - make_ym_interval(months=lit(months))


def retire_datasets(
    warehouse: Warehouse, now: datetime, months: int = DATASET_RETENTION_MONTHS
) -> DeletionPlan:
    """Delete the datasets that have not been harvested for ``months``. Their access decisions are retained."""
    return delete(
        warehouse, {"dataset": _is_older_than("harvest_timestamp", now, months)}
    )


def withdraw_policies(warehouse: Warehouse, policy_type: str) -> DeletionPlan:
    """Delete policies of the given type, cascading to their clauses, uses, conditions and dataset links."""
    return delete(
        warehouse,
        {ENTITY: (col("kind") == "policy") & (col("policy_type") == policy_type)},
    )


def clean_up(warehouse: Warehouse, now: datetime) -> DeletionPlan:
    """Delete agencies without an email, staff-level roles, stale datasets and expired decisions."""
    return delete(
        warehouse,
        {
            ENTITY: expr("kind = 'agency' AND email IS NULL")
            | expr("kind = 'governance_role' AND authority_level = 'staff'"),
            "dataset": _is_older_than(
                "harvest_timestamp", now, DATASET_RETENTION_MONTHS
            ),
            AUDIT: (col("kind") == "decision")
            & _is_older_than("recorded_on", now, DECISION_RETENTION_MONTHS),
        },
    )
