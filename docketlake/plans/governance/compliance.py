"""Dataset governance compliance reports."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    lit,
    some,
    trunc,
)

from docketlake.functions.dates import seconds_between, timestamp_literal
from docketlake.functions.text import normalize_for_matching
from docketlake.operators.frames import join_null_safe, materialize, union_all
from docketlake.operators.ranking import exact_quantiles
from docketlake.plans.governance import views
from docketlake.plans.governance.model import get_entities, get_linked_entities
from docketlake.sources.tables import Tables

# Classification levels in ascending order, starting at 1. An unknown level or a missing marking is level 0.
SECURITY_LEVELS = ["low", "moderate", "high"]
MIN_SENSITIVE_DATA_LEVEL = 2
DECISION_SLA_DAYS = 30


def get_marking_levels(tables: Tables) -> DataFrame:
    """Return the numeric ``level`` of each security marking on each dataset."""
    level = array_position(lit(SECURITY_LEVELS), col("classification_level")).cast(
        "int"
    )
    return get_linked_entities(tables, "security_marking").select(
        "dataset_id", level.alias("level")
    )


def _join_datasets_with_agency(tables: Tables) -> DataFrame:
    """Add ``agency_name`` to the datasets. An ``agency_id`` with no matching agency is set to null."""
    agencies = get_entities(tables, "agency").selectExpr(
        "entity_id", "name AS agency_name"
    )
    joined = tables["dataset"].join(
        agencies, col("agency_id") == col("entity_id"), "left"
    )
    return joined.withColumn("agency_id", col("entity_id")).drop("entity_id")


def summarize_gaps_by_agency(tables: Tables, now: datetime) -> DataFrame:
    """Count each agency's datasets that lack a current steward, lack a policy, or are sensitive but underclassified."""
    today = timestamp_literal(now).cast("date")
    is_current = (col("start_date") <= today) & (coalesce("end_date", today) >= today)
    flag_sources = {
        "has_steward": views.role_assignments(tables).filter(is_current),
        "has_policy": get_linked_entities(tables, "policy").filter(
            col("name").isNotNull()
        ),
        "has_marking": get_marking_levels(tables).filter(
            col("level") >= MIN_SENSITIVE_DATA_LEVEL
        ),
    }
    flags = (
        union_all(
            df.select("dataset_id", lit(True).alias(flag))
            for flag, df in flag_sources.items()
        )
        .groupBy("dataset_id")
        .agg(*[some(flag).alias(flag) for flag in flag_sources])
    )
    return (
        _join_datasets_with_agency(tables)
        .join(flags, "dataset_id", "left")
        .fillna(False, list(flag_sources))
        .groupBy("agency_id", "agency_name")
        .agg(
            count("*").alias("datasets"),
            count_if(~col("has_steward")).alias("without_steward"),
            count_if(~col("has_policy")).alias("without_policy"),
            count_if("is_sensitive").alias("sensitive"),
            count_if(col("is_sensitive") & ~col("has_marking")).alias(
                "sensitive_unmarked"
            ),
        )
    )


def compute_request_turnaround(
    tables: Tables, now: datetime, sla_days: int = DECISION_SLA_DAYS
) -> DataFrame:
    """Summarize access request decisions, overdue counts and median turnaround per agency and quarter."""
    group_keys = ["agency_id", "quarter"]
    requests = materialize(
        views.requests_with_decisions(tables)
        .join(
            _join_datasets_with_agency(tables).select("dataset_id", "agency_id"),
            "dataset_id",
            "left",
        )
        .select(
            "agency_id",
            trunc(col("requested_on").cast("date"), "quarter").alias("quarter"),
            normalize_for_matching("status").alias("status"),
            seconds_between("requested_on", "decided_on").alias("seconds"),
            (
                col("requested_on") < timestamp_literal(now - timedelta(days=sla_days))
            ).alias("is_due"),
        )
    )
    counts = requests.groupBy(*group_keys).agg(
        count("*").alias("requests"),
        count("seconds").alias("decided"),
        count_if(col("status") == "approved").alias("approved"),
        count_if(
            col("seconds").isNull() & (col("status") == "pending") & col("is_due")
        ).alias("overdue"),
    )
    medians = exact_quantiles(
        requests.filter(col("seconds") >= 0), group_keys, "seconds", {"median": 0.5}
    )
    return join_null_safe(
        counts,
        medians.select(*group_keys, (col("median") / 3600).alias("median_hours")),
        group_keys,
        "left",
    )
