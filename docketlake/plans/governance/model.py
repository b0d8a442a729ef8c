"""The warehouse's tables and their constraints.

``governance_entity`` stores all named entities, ``dataset_link`` stores their associations with datasets,
and ``access_audit`` stores access requests and decisions. In each, ``kind`` is the discriminator column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from docketlake.operators.constraints import (
    SAME_KIND,
    Check,
    ForeignKey,
    RelationalModel,
    OnDelete,
    UniqueKey,
)
from docketlake.sources.schemas import ROW_KEYS
from docketlake.sources.tables import Tables

ENTITY = "governance_entity"
LINK = "dataset_link"
AUDIT = "access_audit"
CASCADE = OnDelete.CASCADE
SET_NULL = OnDelete.SET_NULL

# Non-nullable columns per table and kind. All entities except policy clauses also require a name.
REQUIRED_COLUMNS = {
    (ENTITY, "agency"): ["created_at", "updated_at"],
    (ENTITY, "tag"): ["tag_type"],
    (ENTITY, "policy"): ["policy_type", "created_at"],
    (ENTITY, "policy_clause"): ["description", "parent_id"],
    (ENTITY, "permissible_use"): ["parent_id", "requires_approval"],
    (ENTITY, "security_marking"): ["classification_level"],
    (LINK, "tag"): ["dataset_id", "assigned_on", "tag_source"],
    (LINK, "policy"): ["dataset_id", "assigned_on"],
    (LINK, "security_marking"): ["dataset_id", "assigned_on"],
    (LINK, "permissible_use"): ["condition_type", "condition_text"],
    (LINK, "governance_role"): ["person_id", "scope", "start_date"],
    (AUDIT, "request"): ["dataset_id", "actor"],
    (AUDIT, "decision"): ["detail"],
}

MODEL = RelationalModel(
    row_keys=ROW_KEYS,
    checks=[
        Check(
            "source_data",
            "id_not_integer",
            r"id IS NOT NULL AND NOT (id RLIKE r'\A *+[+-]?\d++ *+\z' AND try_cast(id AS bigint) IS NOT NULL)",
        ),
        Check(
            "file_load_metadata",
            "bad_status",
            "load_status NOT IN ('started', 'completed', 'failed')",
        ),
        Check(ENTITY, "null_name", "kind <> 'policy_clause' AND name IS NULL"),
        *[
            Check(table, f"null_{column}", f"kind = '{kind}' AND {column} IS NULL")
            for (table, kind), columns in REQUIRED_COLUMNS.items()
            for column in columns
        ],
    ],
    unique_keys=[
        UniqueKey(
            ENTITY,
            [
                "agency",
                "policy",
                "security_marking",
                "governance_role",
                "glossary_term",
            ],
            ["lower(name)"],
        ),
        UniqueKey(ENTITY, ["tag"], ["lower(name)", "tag_type"]),
        UniqueKey(ENTITY, ["permissible_use"], ["parent_id", "lower(name)"]),
        UniqueKey(ENTITY, ["person"], ["lower(email)"]),
        UniqueKey(LINK, ["tag"], ["dataset_id", "entity_id", "tag_source"]),
        UniqueKey(LINK, ["policy", "security_marking"], ["dataset_id", "entity_id"]),
    ],
    foreign_keys=[
        ForeignKey("source_data", "load_id", "file_load_metadata"),
        ForeignKey(
            ENTITY,
            "parent_id",
            ENTITY,
            "policy",
            CASCADE,
            "kind IN ('policy_clause', 'permissible_use')",
        ),
        ForeignKey(
            ENTITY,
            "parent_id",
            ENTITY,
            "governance_role",
            SET_NULL,
            "kind = 'glossary_term'",
            "glossary_term.role",
        ),
        ForeignKey(
            "dataset", "agency_id", ENTITY, "agency", SET_NULL, name="dataset.agency"
        ),
        ForeignKey("distribution", "dataset_id", "dataset", on_delete=CASCADE),
        ForeignKey(LINK, "entity_id", ENTITY, SAME_KIND, CASCADE),
        ForeignKey(LINK, "person_id", ENTITY, "person", CASCADE),
        ForeignKey(LINK, "dataset_id", "dataset", on_delete=CASCADE),
        ForeignKey(AUDIT, "dataset_id", "dataset", None, CASCADE, "kind = 'request'"),
        ForeignKey(
            AUDIT,
            "dataset_id",
            "dataset",
            None,
            SET_NULL,
            "kind = 'decision'",
            "decision.dataset",
        ),
        ForeignKey(
            AUDIT, "dataset_id", "dataset", where="kind NOT IN ('request', 'decision')"
        ),
        ForeignKey(
            AUDIT,
            "linked_id",
            AUDIT,
            "decision",
            SET_NULL,
            "kind = 'request'",
            "request.decision",
        ),
        ForeignKey(
            AUDIT,
            "linked_id",
            AUDIT,
            "request",
            SET_NULL,
            "kind = 'decision'",
            "decision.request",
        ),
        ForeignKey(
            "dataset_lineage", "upstream_dataset_id", "dataset", on_delete=CASCADE
        ),
        ForeignKey(
            "dataset_lineage", "downstream_dataset_id", "dataset", on_delete=CASCADE
        ),
    ],
)


def filter_by_kind(df: DataFrame, *kinds: str) -> DataFrame:
    return df.filter(col("kind").isin(*kinds))


def get_entities(tables: Tables, *kinds: str) -> DataFrame:
    return filter_by_kind(tables[ENTITY], *kinds)


def get_links(tables: Tables, *kinds: str) -> DataFrame:
    return filter_by_kind(tables[LINK], *kinds)


def get_linked_entities(tables: Tables, *kinds: str) -> DataFrame:
    """Inner-join links of the given kinds to their entities, returning ``dataset_id`` and the entity columns."""
    links = get_links(tables, *kinds).select("dataset_id", "entity_id", "kind")
    return links.join(get_entities(tables, *kinds), ["entity_id", "kind"])


def explode_nested_distributions(datasets: DataFrame) -> DataFrame:
    """Explode each dataset's ``distributions`` array into one row per non-null distribution."""
    distributions = datasets.select(
        explode("distributions").alias("file"), "dataset_id"
    )
    return distributions.dropna(subset="file").select("file.*", "dataset_id")


def get_all_distributions(tables: Tables) -> DataFrame:
    """Union the distributions nested in dataset rows with the ``distribution`` table.

    Distributions added later are stored as separate rows in ``distribution``. Appending them to their
    dataset's array would let a single row grow without bound.
    """
    return explode_nested_distributions(tables["dataset"]).unionByName(
        tables["distribution"]
    )
