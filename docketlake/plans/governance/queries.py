"""Governance jobs and reports that run against a directory of tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from docketlake.operators import constraints
from docketlake.operators.frames import union_all
from docketlake.plans import AS_OF
from docketlake.plans.governance import (
    approvals,
    compliance,
    glossary,
    key_audit,
    lineage,
    retention,
    seeds,
    submissions,
    views,
)
from docketlake.plans.governance.model import MODEL, get_entities
from docketlake.sources.warehouse import Warehouse, open_tables


def _apply_submissions(
    spark: SparkSession, data_dir: str, now: datetime, *parts: str
) -> tuple[Warehouse, dict[str, DataFrame]]:
    warehouse = Warehouse.scratch(spark, data_dir)
    return warehouse, submissions.apply(
        warehouse, warehouse["metadata_submission"], now, parts
    )


def _merge_entities(
    spark: SparkSession, data_dir: str, now: datetime, kind: str
) -> DataFrame:
    warehouse, changes = _apply_submissions(spark, data_dir, now, kind)
    return submissions.with_merge_outcome(
        get_entities(warehouse, kind), "entity_id", kind, changes
    )


def apply_metadata_submissions(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the full metadata load and return the inserted and updated row counts per merge target."""
    return submissions.summarize_changes(
        *_apply_submissions(spark, data_dir, now, *submissions.MERGE_TARGETS)
    )


def seed_governance(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Seed the baseline roles, policies, markings and uses, then return all entities of those kinds."""
    warehouse = Warehouse.scratch(spark, data_dir)
    inserted = seeds.insert_missing_seeds(warehouse, now).select(
        "entity_id", lit(True).alias("is_added")
    )
    policies = get_entities(warehouse, "policy").selectExpr(
        "entity_id AS parent_id", "'permissible_use' AS kind", "name AS policy_name"
    )
    return (
        get_entities(warehouse, *seeds.SEED_KINDS)
        .join(inserted, "entity_id", "left")
        .join(policies, ["parent_id", "kind"], "left")
        .selectExpr(
            "kind", "name", "policy_name", "if(is_added, NULL, entity_id) AS stored_id"
        )
    )


def publish_governance_glossary(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Seed the warehouse and publish its terms, roles, policies and uses, with the datasets that each governs."""
    warehouse = Warehouse.scratch(spark, data_dir)
    inserted = glossary.publish(warehouse, now).select(
        "entity_id", lit(True).alias("is_added")
    )
    detail_columns = ["parent_name", "definition", "responsibilities", "datasets"]
    published = warehouse["glossary"].join(inserted, "entity_id", "left")
    return published.selectExpr(
        "kind", "name", "if(is_added, NULL, entity_id) AS stored_id", *detail_columns
    )


def upsert_agencies(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert the submitted agencies by name, then return all agencies."""
    merged = _merge_entities(spark, data_dir, now, "agency")
    return merged.select(
        "stored_id",
        "name",
        "acronym",
        "description",
        "email",
        "created_at",
        "updated_at",
        "action",
    )


def upsert_people(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert the submitted stewards by email, then return all people."""
    warehouse, changes = _apply_submissions(spark, data_dir, now, "person")
    return (
        submissions.with_merge_outcome(
            get_entities(warehouse, "person"), "entity_id", "person", changes
        )
        .join(changes["person"].select("entity_id", "added_by"), "entity_id", "left")
        .selectExpr(
            "stored_id",
            "added_by",
            "name AS full_name",
            "email",
            "organization",
            "action",
        )
    )


def insert_new_tags(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Insert the submitted tags missing from the vocabulary, then return all tags."""
    return _merge_entities(spark, data_dir, now, "tag").select(
        "stored_id", "name", "tag_type", "description"
    )


def upsert_datasets(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert the submitted agencies and datasets, then return all datasets."""
    warehouse, changes = _apply_submissions(spark, data_dir, now, "dataset")
    agencies = get_entities(warehouse, "agency").selectExpr(
        "entity_id AS agency_id", "name AS agency_name"
    )
    detail_columns = [
        "title",
        "description",
        "agency_name",
        "landing_page",
        "license",
        "public_access_level",
        "is_sensitive",
    ]
    timestamp_columns = [
        "source_modified",
        "harvest_timestamp",
        "created_at",
        "updated_at",
    ]
    return (
        submissions.with_merge_outcome(
            warehouse["dataset"], "dataset_id", "dataset", changes
        )
        .join(agencies, "agency_id", "left")
        .select(
            "source_identifier",
            "stored_id",
            *detail_columns,
            *timestamp_columns,
            "action",
        )
    )


def tag_datasets(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Link submitted datasets to their tags and return the inserted links."""
    _, changes = _apply_submissions(spark, data_dir, now, "dataset_tag")
    return submissions.with_merge_outcome(
        changes["dataset_tag"], "entity_id", "tag", changes
    ).selectExpr(
        "source_identifier",
        "stored_id AS stored_tag_id",
        "name AS tag_name",
        "tag_type",
        "tag_source",
        "assigned_on",
    )


def attach_policies_and_markings(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Link submitted datasets to their policies and security markings and return the inserted links."""
    parts = ["dataset_policy", "dataset_security_marking"]
    _, changes = _apply_submissions(spark, data_dir, now, *parts)
    inserted = union_all(changes[part] for part in parts)
    return inserted.select(
        "source_identifier",
        "entity_id",
        "kind",
        "name",
        "assigned_by",
        "notes",
        "assigned_on",
    )


def insert_missing_distributions(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Insert and return the submitted distributions whose download URL is new for their dataset."""
    _, changes = _apply_submissions(spark, data_dir, now, "distribution")
    detail_columns = [
        "title",
        "description",
        "download_url",
        "media_type",
        "format",
        "size_bytes",
    ]
    return changes["distribution"].select(
        "arrival.submission_id",
        "position",
        "source_identifier",
        *detail_columns,
        "temporal_start",
        "temporal_end",
    )


def insert_missing_conditions(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Insert and return the submitted conditions missing from their permissible uses."""
    _, changes = _apply_submissions(spark, data_dir, now, "permissible_use_condition")
    detail_columns = [
        "condition_type",
        "condition_value",
        "condition_text",
        "enforced_by",
    ]
    return changes["permissible_use_condition"].selectExpr(
        "arrival.submission_id",
        "position",
        "entity_id AS permissible_use_id",
        "source_identifier",
        *detail_columns,
    )


def assign_stewards(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Assign submitted stewards their dataset roles and return the inserted assignments."""
    _, changes = _apply_submissions(spark, data_dir, now, "role_assignment")
    detail_columns = ["email", "scope", "start_date", "assigned_by", "notes"]
    return submissions.with_merge_outcome(
        changes["role_assignment"], "person_id", "person", changes
    ).selectExpr(
        "source_identifier",
        "entity_id AS role_id",
        "stored_id AS stored_person_id",
        *detail_columns,
    )


def resolve_submitted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve submitted policy, marking and role names to ids, keeping unmatched names in the result."""
    tables = open_tables(spark, data_dir)
    return submissions.resolve_names(tables, tables["metadata_submission"])


def catalog_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset with its agency, tags, security markings and policies."""
    return views.dataset_catalog(open_tables(spark, data_dir))


def permissible_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each permissible use with its policy and the list of its conditions."""
    return views.uses_with_conditions(open_tables(spark, data_dir))


def permissible_use_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each permissible use with its policy, one row per condition."""
    return views.join_uses_with_conditions(open_tables(spark, data_dir))


def governance_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each role assignment with its person, dataset and effective period."""
    return views.role_assignments(open_tables(spark, data_dir))


def access_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each access request with its dataset and decision."""
    return views.requests_with_decisions(open_tables(spark, data_dir))


def delete_datasets_cascade(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Cascade-delete datasets not harvested for a year and return the table and key of each deleted row."""
    return retention.retire_datasets(
        Warehouse.scratch(spark, data_dir), now
    ).removed.select("table_name", "row_key")


def delete_policies_cascade(
    spark: SparkSession, data_dir: str, policy_type: str = "retention"
) -> DataFrame:
    """Cascade-delete policies of the given type and return one record per deleted row."""
    deletion_plan = retention.withdraw_policies(
        Warehouse.scratch(spark, data_dir), policy_type
    )
    return deletion_plan.removed.withColumnRenamed("cause", "policy_id")


def detach_deleted_references(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the periodic cleanup and return the foreign keys it set to null in the remaining rows."""
    return retention.clean_up(Warehouse.scratch(spark, data_dir), now).detached


def row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that lack a required value, have an unknown status or an id that is not an integer."""
    return constraints.broken_checks(open_tables(spark, data_dir), MODEL)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate key values that violate a unique constraint."""
    return constraints.repeated_keys(open_tables(spark, data_dir), MODEL)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key references with no matching parent row."""
    return constraints.orphans(open_tables(spark, data_dir), MODEL)


def audit_table_constraints(
    spark: SparkSession, data_dir: str, stored_cases: bool = False
) -> DataFrame:
    """Count rows violating each primary key, unique or not-null constraint, and each case or party foreign key."""
    return key_audit.audit_keys(
        Warehouse.scratch(spark, data_dir), stored_cases=stored_cases
    )


def audit_access_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each approved access request against its decision and its authorized approvers."""
    return approvals.audit_approvals(open_tables(spark, data_dir))


def governance_gaps_by_agency(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Summarize, per agency, the datasets missing a steward, a policy or an adequate marking."""
    return compliance.summarize_gaps_by_agency(open_tables(spark, data_dir), now)


def access_request_turnaround(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return decided and overdue access request counts and turnaround times per agency and quarter."""
    return compliance.compute_request_turnaround(open_tables(spark, data_dir), now)


def dataset_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every direct or transitive upstream/downstream dataset pair with its shortest path length."""
    return lineage.compute_lineage_closure(open_tables(spark, data_dir))


def trace_dataset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the datasets upstream or downstream of each lineage request's start dataset, up to its maximum depth."""
    tables = open_tables(spark, data_dir)
    return lineage.trace_lineage(tables, tables["lineage_request"])


def inherit_security_markings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate security levels down the lineage graph and flag datasets marked lower than their sources."""
    return lineage.compute_inherited_markings(open_tables(spark, data_dir))
