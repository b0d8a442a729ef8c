"""Compute the inserts and updates that accepted submissions produce for each merge target.

Every step takes the tables, with its parent records already merged, and the accepted submissions,
whose ``arrival`` column defines their order. It returns the rows to insert or update, in the target
table's schema plus an ``action`` column. Redelivered submissions share an ``arrival`` and are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, posexplode, struct

from docketlake.operators.merge import (
    INSERTED,
    first_per_key,
    insert_ignore,
    insert_missing,
    upsert,
)
from docketlake.plans.governance.defaults import DEFAULT_TAG_TYPE, RunDefaults
from docketlake.plans.governance.model import (
    ENTITY,
    LINK,
    get_all_distributions,
    get_entities,
    get_links,
)
from docketlake.sources.tables import Tables

DATASET_DETAIL_COLUMNS = [
    "title",
    "description",
    "landing_page",
    "license",
    "public_access_level",
]
SUBMITTED_TAG_SOURCE = "governance"


def _mark_inserted(df: DataFrame) -> DataFrame:
    return df.withColumn("action", lit(INSERTED))


def _explode_elements(
    accepted: DataFrame, column: str, *extra_columns: str
) -> DataFrame:
    """Flatten an array's non-null structs into rows, adding a 1-based ``position`` and a ``place`` sort key."""
    exploded = accepted.select(
        "arrival", *extra_columns, posexplode(column).alias("index", "element")
    )
    return exploded.filter(col("element").isNotNull()).select(
        "arrival",
        *extra_columns,
        "element.*",
        (col("index") + 1).alias("position"),
        struct("arrival", "index").alias("place"),
    )


def _with_dataset_id(accepted: DataFrame, tables: Tables) -> DataFrame:
    return accepted.join(
        tables["dataset"].select("source_identifier", "dataset_id"), "source_identifier"
    )


def _explode_dataset_elements(
    accepted: DataFrame, tables: Tables, column: str
) -> DataFrame:
    return _explode_elements(
        _with_dataset_id(accepted, tables), column, "source_identifier", "dataset_id"
    )


def _deduplicate_agencies_by_name(tables: Tables) -> DataFrame:
    """Deduplicate agencies by case-insensitive name, keeping the row with the lowest id."""
    return first_per_key(get_entities(tables, "agency"), [lower("name")], "entity_id")


def merge_agencies(
    tables: Tables, accepted: DataFrame, defaults: RunDefaults
) -> DataFrame:
    """Upsert agencies by case-insensitive name. Matched rows keep their id, name and creation time."""
    incoming = defaults.fill(
        accepted.select("arrival", "agency.*"), ENTITY, "agency", ["arrival"]
    )
    update_columns = ["acronym", "description", "email", "updated_at"]
    return upsert(
        _deduplicate_agencies_by_name(tables),
        incoming,
        [lower("name")],
        "arrival",
        update_columns,
    )


def merge_people(
    tables: Tables, accepted: DataFrame, defaults: RunDefaults
) -> DataFrame:
    """Upsert stewards by case-insensitive email. A steward without an email is always inserted as a new person."""
    stewards = accepted.filter(col("steward.full_name").isNotNull()).selectExpr(
        "arrival",
        "submission_id AS added_by",
        "steward.full_name AS name",
        "steward.email",
        "steward.organization",
    )
    incoming = defaults.fill(stewards, ENTITY, "person", ["arrival"])
    return upsert(
        get_entities(tables, "person"),
        incoming,
        [lower("email")],
        "arrival",
        ["name", "organization"],
    )


def add_tags(tables: Tables, accepted: DataFrame, defaults: RunDefaults) -> DataFrame:
    """Return the tags missing from the vocabulary, matching on case-insensitive name and tag type."""
    incoming = (
        _explode_elements(accepted, "tags")
        .filter(col("name").isNotNull())
        .fillna({"tag_type": DEFAULT_TAG_TYPE})
    )
    inserts = insert_ignore(
        get_entities(tables, "tag"), incoming, [lower("name"), "tag_type"], "place"
    )
    return _mark_inserted(defaults.fill(inserts, ENTITY, "tag", ["place"]))


def merge_datasets(
    tables: Tables, accepted: DataFrame, defaults: RunDefaults
) -> DataFrame:
    """Upsert datasets by source identifier. The sensitivity flag and source timestamps are set only on insert."""
    agencies = _deduplicate_agencies_by_name(tables).select(
        lower("name").alias("agency"), col("entity_id").alias("agency_id")
    )
    submitted_datasets = (
        accepted.withColumn("agency", lower("agency.name"))
        .join(agencies, "agency")
        .select(
            "arrival",
            "source_identifier",
            *DATASET_DETAIL_COLUMNS,
            "agency_id",
            "is_sensitive",
            "source_modified",
        )
        .fillna({"is_sensitive": False})
    )
    incoming = defaults.fill(submitted_datasets, "dataset", None, ["source_identifier"])
    update_columns = [*DATASET_DETAIL_COLUMNS, "agency_id", "updated_at"]
    return upsert(
        tables["dataset"], incoming, ["source_identifier"], "arrival", update_columns
    )


def add_distributions(
    tables: Tables, accepted: DataFrame, defaults: RunDefaults
) -> DataFrame:
    """Return the distributions whose download URL does not exist for their dataset yet."""
    incoming = _explode_dataset_elements(accepted, tables, "distributions")
    inserts = insert_missing(
        get_all_distributions(tables),
        incoming,
        ["dataset_id", "download_url"],
        "arrival",
    ).distinct()
    return _mark_inserted(
        defaults.fill(inserts, "distribution", None, ["dataset_id", "place"])
    )


def link_tags(tables: Tables, accepted: DataFrame, defaults: RunDefaults) -> DataFrame:
    """Return new links to all tags exactly matching a submitted name, even if another source already links them."""
    submitted_tags = _explode_dataset_elements(accepted, tables, "tags").drop(
        "tag_type", "description"
    )
    incoming = submitted_tags.join(
        get_entities(tables, "tag").select("name", "tag_type", "entity_id"), "name"
    )
    key_columns = ["dataset_id", "entity_id", "tag_source"]
    incoming = incoming.withColumn("tag_source", lit(SUBMITTED_TAG_SOURCE))
    inserts = insert_ignore(get_links(tables, "tag"), incoming, key_columns, "place")
    return _mark_inserted(defaults.fill(inserts, LINK, "tag", key_columns))


def attach(
    tables: Tables,
    accepted: DataFrame,
    defaults: RunDefaults,
    *,
    kind: str,
    column: str,
) -> DataFrame:
    """Return new links to the ``kind`` entities named in array ``column``, keeping the earliest assigner and notes."""
    entities = get_entities(tables, kind).select("name", "entity_id")
    incoming = _explode_dataset_elements(accepted, tables, column).join(
        entities, "name"
    )
    key_columns = ["dataset_id", "entity_id"]
    return _mark_inserted(
        defaults.fill(
            insert_ignore(get_links(tables, kind), incoming, key_columns, "place"),
            LINK,
            kind,
            key_columns,
        )
    )


def add_conditions(
    tables: Tables, accepted: DataFrame, defaults: RunDefaults
) -> DataFrame:
    """Return the new conditions for each dataset and permissible use, resolving uses by policy name and use case."""
    policies = get_entities(tables, "policy").selectExpr(
        "entity_id AS parent_id", "name AS policy_name"
    )
    uses = get_entities(tables, "permissible_use").selectExpr(
        "entity_id", "parent_id", "name AS use_case"
    )
    incoming = (
        _explode_dataset_elements(accepted, tables, "conditions")
        .dropna(subset=["condition_type", "condition_text"])
        .join(
            uses.join(policies, "parent_id").drop("parent_id"),
            ["policy_name", "use_case"],
        )
    )
    key_columns = ["entity_id", "dataset_id", "condition_type", "condition_value"]
    inserts = insert_missing(
        get_links(tables, "permissible_use"), incoming, key_columns, "arrival"
    ).distinct()
    return _mark_inserted(
        defaults.fill(
            inserts, LINK, "permissible_use", ["dataset_id", "entity_id", "place"]
        )
    )


def assign_roles(
    tables: Tables, accepted: DataFrame, defaults: RunDefaults
) -> DataFrame:
    """Return the new steward role assignments for each dataset. An expired assignment still counts as existing."""
    roles = get_entities(tables, "governance_role").selectExpr(
        "name AS role_name", "entity_id"
    )
    people = get_entities(tables, "person").selectExpr(
        "lower(email) AS email", "entity_id AS person_id"
    )
    incoming = (
        _with_dataset_id(accepted, tables)
        .select(
            "arrival",
            "source_identifier",
            "dataset_id",
            "steward.*",
            lit("dataset").alias("scope"),
        )
        .withColumn("email", lower("email"))
        .join(roles, "role_name")
        .join(people, "email")
    )
    key_columns = ["dataset_id", "entity_id", "person_id"]
    inserts = insert_ignore(
        get_links(tables, "governance_role"), incoming, key_columns, "arrival"
    )
    return _mark_inserted(defaults.fill(inserts, LINK, "governance_role", key_columns))
