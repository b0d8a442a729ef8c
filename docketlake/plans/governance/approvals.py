"""Audit approved access requests for a recorded decision by an authorized approver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    size,
    sort_array,
    when,
)

from docketlake.functions.text import normalize_for_matching
from docketlake.operators.frames import join_null_safe
from docketlake.plans.governance.model import get_entities, get_links
from docketlake.plans.governance.views import requests_with_decisions
from docketlake.sources.tables import Tables


def get_approval_authorities(tables: Tables) -> DataFrame:
    """Return each restricted dataset's ``authorities``, from permissible uses linked directly or through a policy.

    Array size is bounded by the number of distinct authorities, regardless of how many links a dataset has.
    """
    restricted_uses = get_entities(tables, "permissible_use").filter(
        "requires_approval AND approval_authority IS NOT NULL"
    )
    join_keys_expr = (
        "stack(2, kind, entity_id, 'policy', parent_id) AS (kind, entity_id)"
    )
    links = (
        get_links(tables, "permissible_use", "policy")
        .select("dataset_id", "kind", "entity_id")
        .dropna()
    )
    return (
        links.join(
            restricted_uses.selectExpr(join_keys_expr, "approval_authority").distinct(),
            ["kind", "entity_id"],
        )
        .groupBy("dataset_id")
        .agg(sort_array(collect_set("approval_authority")).alias("authorities"))
    )


def audit_approvals(tables: Tables) -> DataFrame:
    """Return each approved request with its dataset's approval authorities and the first matching ``finding``."""
    approved_requests = requests_with_decisions(tables).filter(
        normalize_for_matching("status") == "approved"
    )
    finding = (
        when(col("dataset_id").isNull(), "no_dataset")
        .when(col("decided_on").isNull(), "no_decision")
        .when(normalize_for_matching("decision_type") == "denial", "contradicted")
        .when(size("authorities") == 0, "unrestricted")
        .when(array_contains("authorities", col("decided_by")), "authorized")
        .otherwise("wrong_authority")
    )
    return (
        join_null_safe(
            approved_requests, get_approval_authorities(tables), ["dataset_id"], "left"
        )
        .withColumn("authorities", coalesce("authorities", array()))
        .select(
            "request_id",
            "dataset_id",
            "decided_by",
            "authorities",
            finding.alias("finding"),
        )
    )
