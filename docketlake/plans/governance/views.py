"""The four user-facing views over the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from docketlake.operators.frames import skew_safe_left_join
from docketlake.plans.governance.model import (
    AUDIT,
    get_entities,
    get_linked_entities,
    get_links,
    filter_by_kind,
)
from docketlake.sources.tables import Tables

# Maps each link kind to its array column in the catalog view.
NAME_LIST_COLUMNS = {
    "tag": "tags",
    "security_marking": "security_markings",
    "policy": "policies",
}
CONDITION_FIELDS = [
    "dataset_id",
    "condition_type",
    "condition_value",
    "condition_text",
    "enforced_by",
]


def _with_dataset_title(df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``dataset_title``, and set ``dataset_id`` to null where it matches no dataset."""
    datasets = tables["dataset"].selectExpr(
        "dataset_id AS found_id", "title AS dataset_title"
    )
    joined = df.join(datasets, col("dataset_id") == col("found_id"), "left")
    return joined.withColumn("dataset_id", col("found_id")).drop("found_id")


def dataset_catalog(tables: Tables) -> DataFrame:
    """Return each dataset with its agency and sorted arrays of tags, markings and policies (null if empty).

    The arrays are built in one aggregation before the join to avoid fan-out, and their length is
    bounded by the vocabulary size.
    """

    def collect_names(kind: str) -> Column:
        names = sort_array(collect_set(when(col("kind") == kind, col("name"))))
        return when(size(names) > 0, names).alias(NAME_LIST_COLUMNS[kind])

    name_lists = (
        get_linked_entities(tables, *NAME_LIST_COLUMNS)
        .groupBy("dataset_id")
        .agg(*map(collect_names, NAME_LIST_COLUMNS))
    )
    agencies = get_entities(tables, "agency").selectExpr(
        "entity_id AS agency_id", "name AS agency_name", "acronym AS agency_acronym"
    )
    identity_columns = [
        "dataset_id",
        "title",
        "description",
        "source_identifier",
        "agency_name",
        "agency_acronym",
    ]
    detail_columns = [
        "landing_page",
        "license",
        "public_access_level",
        "is_sensitive",
        "source_modified",
        "harvest_timestamp",
    ]
    joined = (
        tables["dataset"]
        .join(agencies, "agency_id", "left")
        .join(name_lists, "dataset_id", "left")
    )
    return joined.select(
        *identity_columns, *detail_columns, *NAME_LIST_COLUMNS.values()
    )


def get_use_details(tables: Tables) -> DataFrame:
    """Return each permissible use with its policy."""
    policies = get_entities(tables, "policy").selectExpr(
        "entity_id AS parent_id", "name AS policy_name"
    )
    return (
        get_entities(tables, "permissible_use")
        .join(policies, "parent_id", "left")
        .selectExpr(
            "entity_id AS permissible_use_id",
            "parent_id AS policy_id",
            "policy_name",
            "name AS use_case",
            "description",
            "requires_approval",
            "approval_authority",
        )
    )


def _get_conditions(tables: Tables) -> DataFrame:
    return get_links(tables, "permissible_use").selectExpr(
        "entity_id AS permissible_use_id", *CONDITION_FIELDS
    )


def uses_with_conditions(tables: Tables) -> DataFrame:
    """Return each permissible use with a sorted array of its conditions (null if empty).

    Each array is a single value and must fit in executor memory. ``join_uses_with_conditions`` has no such limit.
    """
    conditions = sort_array(collect_list(struct(*CONDITION_FIELDS))).alias("conditions")
    condition_lists = (
        _get_conditions(tables).groupBy("permissible_use_id").agg(conditions)
    )
    return get_use_details(tables).join(condition_lists, "permissible_use_id", "left")


def get_uses_with_digests(tables: Tables) -> DataFrame:
    """Return ``uses_with_conditions`` with each array replaced by a count and an order-independent 128-bit digest."""
    condition_json = to_json(array(*CONDITION_FIELDS))
    hash_sums = [
        F.sum(xxhash64(lit(salt), condition_json).cast("decimal(28)"))
        for salt in range(2)
    ]
    summary = struct(
        count("*").alias("count"), array(*hash_sums).alias("digest")
    ).alias("conditions")
    digests = _get_conditions(tables).groupBy("permissible_use_id").agg(summary)
    return get_use_details(tables).join(digests, "permissible_use_id", "left")


def join_uses_with_conditions(tables: Tables) -> DataFrame:
    """Return one row per permissible use and condition. A use without conditions gets one row with nulls."""
    return skew_safe_left_join(
        get_use_details(tables), _get_conditions(tables), "permissible_use_id"
    )


def role_assignments(tables: Tables) -> DataFrame:
    """Return all past, current and future role assignments with their person, role, dataset and date range."""
    roles = get_entities(tables, "governance_role").selectExpr(
        "entity_id",
        "name AS role_name",
        "description AS role_description",
        "responsibilities",
    )
    people = get_entities(tables, "person").selectExpr(
        "entity_id AS person_id", "name AS full_name", "email", "organization"
    )
    assignments = (
        get_links(tables, "governance_role")
        .join(roles, "entity_id")
        .join(people, "person_id")
    )
    detail_columns = ["scope", "start_date", "end_date", "assigned_by", "notes"]
    return _with_dataset_title(assignments, tables).selectExpr(
        "link_id AS role_assignment_id",
        *roles.columns[1:],
        *detail_columns,
        *people.columns[1:],
        "dataset_id",
        "dataset_title",
    )


def split_requests_and_decisions(audit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the audit trail into requests and decisions, with ``decision_id`` as their join key."""
    requests = filter_by_kind(audit, "request").selectExpr(
        "record_id AS request_id",
        "dataset_id",
        "actor AS requested_by",
        "recorded_on AS requested_on",
        "detail AS purpose",
        "status",
        "linked_id AS decision_id",
    )
    decisions = filter_by_kind(audit, "decision").selectExpr(
        "record_id AS decision_id",
        "status AS decision_type",
        "detail AS decision_text",
        "actor AS decided_by",
        "recorded_on AS decided_on",
    )
    return requests, decisions


def requests_with_decisions(tables: Tables) -> DataFrame:
    """Left join each access request to its dataset and decision."""
    requests, decisions = split_requests_and_decisions(tables[AUDIT])
    request_columns = [
        "request_id",
        "dataset_id",
        "dataset_title",
        "requested_by",
        "requested_on",
        "purpose",
        "status",
    ]
    joined = _with_dataset_title(requests, tables).join(
        decisions, "decision_id", "left"
    )
    return joined.select(*request_columns, *decisions.columns[1:])


VIEWS = {
    "vw_catalog_dataset": dataset_catalog,
    "vw_permissible_use": uses_with_conditions,
    "vw_governance_assignments": role_assignments,
    "vw_data_access_request": requests_with_decisions,
}


def register_views(tables: Tables) -> dict[str, DataFrame]:
    """Register ``VIEWS`` as temporary views and return their DataFrames by name."""
    view_dfs = {name: build_view(tables) for name, build_view in VIEWS.items()}
    for name, df in view_dfs.items():
        df.createOrReplaceTempView(name)
    return view_dfs
