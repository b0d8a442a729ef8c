"""The business glossary: terms, roles, policies and permissible uses in one table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from docketlake.plans.governance import seeds
from docketlake.plans.governance.model import get_entities, get_links
from docketlake.sources.tables import Tables
from docketlake.sources.warehouse import Replace, Warehouse

GLOSSARY_KINDS = ("glossary_term", "governance_role", "policy", "permissible_use")


def build_glossary_entries(tables: Tables) -> DataFrame:
    """Return each glossary entity with its parent (a term's role or a use's policy) and linked dataset count."""
    parents = get_entities(tables, "governance_role", "policy").selectExpr(
        "entity_id AS parent_id",
        "if(kind = 'policy', 'permissible_use', 'glossary_term') AS kind",
        "name AS parent_name",
    )
    dataset_counts = (
        get_links(tables, *GLOSSARY_KINDS)
        .join(tables["dataset"], "dataset_id", "left_semi")
        .groupBy("entity_id", "kind")
        .agg(count_distinct("dataset_id").alias("datasets"))
    )
    return (
        get_entities(tables, *GLOSSARY_KINDS)
        .join(parents, ["parent_id", "kind"], "left")
        .join(dataset_counts, ["entity_id", "kind"], "left")
        .fillna({"datasets": 0})
        .withColumnRenamed("description", "definition")
        .select(
            "kind",
            "name",
            "entity_id",
            "parent_name",
            "definition",
            "responsibilities",
            "datasets",
        )
    )


def publish(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Insert missing seed rows and overwrite ``glossary`` in one transaction. Return the inserted seed rows."""
    with warehouse.transaction():
        inserted_seeds = seeds.insert_missing_seeds(warehouse, now)
        warehouse.write(glossary=Replace(build_glossary_entries(warehouse)))
    return inserted_seeds
