"""Rebuild the final civil case, defendant and plaintiff tables from the full landing table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from docketlake.operators.frames import union_all
from docketlake.plans.court import cleaning, parties, routing, stages
from docketlake.session import run_concurrently
from docketlake.sources.tables import Tables
from docketlake.sources.warehouse import Replace, Warehouse


def _filter_by_branch(
    branches: Sequence[str], source: DataFrame, lookup: DataFrame
) -> DataFrame:
    return routing.route_rows(cleaning.with_row_id(source), lookup).filter(
        col("branch").isin(*branches)
    )


def build_case_rows(source: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build a cleaned, typed case from each routed row, without deduplicating. ``source`` may be a stream."""
    return _filter_by_branch(routing.CASE_BRANCHES, source, lookup).select(
        *cleaning.case_columns(keep_empty=True)
    )


def final_cases(tables: Tables) -> DataFrame:
    """Return civil cases with exact duplicates removed.

    A ``row_id`` can still appear more than once if its exports or categories differ.
    """
    return build_case_rows(tables["source_data"], tables["case_types"]).distinct()


def final_parties(tables: Tables, side: str) -> DataFrame:
    """Extract one side's parties from branches A and B1. Duplicate raw rows produce duplicate parties."""
    routed = _filter_by_branch(
        routing.PARTY_BRANCHES, tables["source_data"], tables["case_types"]
    )
    return parties.extract_parties(routed, side, ["row_id"]).drop("position")


FINAL_TABLES = {
    "final_cases": final_cases,
    "final_defendants": partial(final_parties, side="defendant"),
    "final_plaintiffs": partial(final_parties, side="plaintiff"),
}


def get_final_table(tables: Tables, entity: str) -> DataFrame:
    """Return the final ``cases``, ``defendants`` or ``plaintiffs`` table, computing it if it is not stored."""
    name = f"final_{entity}"
    return tables[name] if name in tables else FINAL_TABLES[name](tables)


def replace_final_tables(
    warehouse: Warehouse, table_names: Sequence[str] = tuple(FINAL_TABLES)
) -> dict[str, int]:
    """Replace the named final tables and the quarantine of rows whose id is not an integer."""
    return warehouse.write(
        **{name: Replace(FINAL_TABLES[name](warehouse)) for name in table_names},
        curation_quarantine=Replace(
            cleaning.get_quarantined_rows(warehouse["source_data"])
        ),
    )


def rebuild(warehouse: Warehouse) -> dict[str, int]:
    """Overwrite all final tables, record their lineage, register the stages and return the row counts."""

    def write_tables() -> dict[str, int]:
        with warehouse.transaction():
            counts = replace_final_tables(warehouse)
            warehouse.write(
                stage_lineage=Replace(stages.stage_lineage(warehouse.spark))
            )
        return counts

    inputs = {name: warehouse[name] for name in stages.INPUT_TABLES}
    return run_concurrently(
        warehouse.spark,
        {"store": write_tables, "expose": partial(stages.register_stages, inputs)},
    )["store"]


def summarize_final_tables(tables: Tables) -> DataFrame:
    """Count the rows and distinct case ids in each stored final table."""
    return union_all(
        tables[name].select(
            lit(name.removeprefix("final_").title()).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("row_id").alias("unique_cases"),
        )
        for name in FINAL_TABLES
    )
