"""Audit key and not-null constraints across full tables, including the case and party tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from docketlake.operators import key_rules
from docketlake.operators.frames import materialize
from docketlake.operators.key_rules import (
    FOREIGN_KEY,
    NOT_NULL,
    PRIMARY_KEY,
    UNIQUE,
    KeyRule,
)
from docketlake.plans.court import cleaning, curation, parties, routing
from docketlake.plans.governance.model import get_all_distributions
from docketlake.sources.schemas import ROW_KEYS
from docketlake.sources.tables import Tables
from docketlake.sources.warehouse import Replace, Warehouse

CASE_TABLES = ("cases", "defendants", "plaintiffs")

_REQUIRED_COLUMNS = {
    "file_load_metadata": ["file_name"],
    "dataset": [
        "source_identifier",
        "title",
        "created_at",
        "updated_at",
        "is_sensitive",
        "harvest_timestamp",
    ],
    "distribution": ["created_at"],
}

RULES = [
    *[KeyRule(table, PRIMARY_KEY, [key]) for table, key in ROW_KEYS.items()],
    KeyRule("case_types", PRIMARY_KEY, ["case_type", "subtype"]),
    KeyRule("cases", PRIMARY_KEY, ["row_id"]),
    KeyRule("file_load_metadata", UNIQUE, ["file_name"]),
    KeyRule("dataset", UNIQUE, ["source_identifier"]),
    *[
        KeyRule(table, NOT_NULL, [column])
        for table, columns in _REQUIRED_COLUMNS.items()
        for column in columns
    ],
    KeyRule("cases", FOREIGN_KEY, ["source_id"], "source_data"),
    KeyRule("defendants", FOREIGN_KEY, ["row_id"], "cases"),
    KeyRule("plaintiffs", FOREIGN_KEY, ["row_id"], "cases"),
]


def audit_keys(warehouse: Warehouse, *, stored_cases: bool = False) -> DataFrame:
    """Overwrite ``key_audit`` with per-rule counts and ``key_offenders`` with violating rows; return the counts.

    If ``stored_cases`` is set, audit the persisted case and party tables. Otherwise derive them from the
    landed rows, before any merge, to show which violations writing them would cause.
    """
    if stored_cases:
        warehouse.require(*CASE_TABLES)
    derived = {"distribution": get_all_distributions(warehouse)} | (
        {} if stored_cases else _build_unmerged_case_tables(warehouse)
    )
    tables = {
        name: warehouse[name]
        for name in {rule.table for rule in RULES} - derived.keys()
    } | derived
    warehouse.write(
        key_audit=Replace(key_rules.count_violations(tables, RULES)),
        key_offenders=Replace(key_rules.find_violating_rows(tables, RULES)),
    )
    return warehouse["key_audit"]


def _build_unmerged_case_tables(tables: Tables) -> dict[str, DataFrame]:
    routed = routing.route_rows(
        cleaning.with_row_id(tables["source_data"]), tables["case_types"]
    )
    cases = materialize(routed.filter("branch = 'A'").select("row_id", "source_id"))
    return {"cases": cases} | {
        f"{side}s": materialize(curation.final_parties(tables, side))
        for side in parties.SIDES
    }
