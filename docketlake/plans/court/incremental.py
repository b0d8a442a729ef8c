"""Processing load by load into ``cases``, ``defendants`` and ``plaintiffs``.

Unlike the final tables these are never rebuilt. They hold one case per id, which never changes once
it is stored, and a run reads only the landed rows of its own loads.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from docketlake.functions.dates import timestamp_literal
from docketlake.operators.frames import materialize, materialize_measured, union_all
from docketlake.operators.merge import first_per_key, exclude_existing_keys
from docketlake.plans.court import cleaning, ledger, parties, routing
from docketlake.sources.tables import Tables
from docketlake.sources.warehouse import Append, Replace, ReplaceKeys, Warehouse

log = logging.getLogger(__name__)

UNKNOWN_SUBTYPE = "UNKNOWN"

# One delivery of a file. Cases remember theirs, so a file that is loaded anew is pending anew.
LOAD_METADATA_COLUMNS = ("load_id", "load_completed_at")


@dataclass(frozen=True)
class RunReport:
    """How many rows a run stored."""

    run: int
    cases: int
    defendants: int
    plaintiffs: int
    quarantined: int


def get_pending_loads(ledger_rows: DataFrame, cases: DataFrame) -> DataFrame:
    """The completed loads from which no stored case came."""
    return exclude_existing_keys(
        ledger.get_completed_loads(ledger_rows), cases, [struct(*LOAD_METADATA_COLUMNS)]
    )


def read_load_rows(warehouse: Warehouse, loads: DataFrame) -> DataFrame:
    """The landed rows of some ledger loads. Only their partitions are read.

    Rows that the warehouse took over from a folder have no partitions; there, Parquet skips by the range of ids.
    """
    deliveries, ids = materialize_measured(
        loads.select(*LOAD_METADATA_COLUMNS),
        low=F.min("load_id"),
        high=F.max("load_id"),
    )
    source = warehouse.pruned_to("source_data", deliveries)
    return source.filter(col("load_id").between(ids["low"], ids["high"])).join(
        deliveries, "load_id"
    )


def build_candidate_cases(
    rows: DataFrame, lookup: DataFrame, *, targets_only: bool = False
) -> DataFrame:
    """The case that each eligible row of ``select_loads`` offers. Here ``''`` is as missing as ``NA``."""
    eligible = cleaning.with_row_id(rows, null_is_bad=True).filter(
        ~routing.is_excluded(empty_charge_counts=False)
    )
    labelled = routing.label_rows(eligible, lookup, UNKNOWN_SUBTYPE)
    if targets_only:
        labelled = labelled.filter(routing.is_target())
    return labelled.select(
        *cleaning.case_columns(keep_empty=False), "source_id", *LOAD_METADATA_COLUMNS
    )


def new_cases(offers: DataFrame, stored: DataFrame) -> DataFrame:
    """One offer for each id that is not stored: the row that landed first, then the first category."""
    return first_per_key(offers, ["row_id"], struct("source_id", "category")).join(
        stored, "row_id", "left_anti"
    )


def process_loads(
    warehouse: Warehouse,
    now: datetime,
    loads: DataFrame | None = None,
    *,
    targets_only: bool = False,
) -> RunReport:
    """Process some rows of the ledger, by default the pending ones.

    With ``targets_only`` only debt and eviction cases are stored. Processing a load again replaces
    its parties and adds no case twice.
    """
    if loads is None:
        loads = materialize(
            get_pending_loads(warehouse["file_load_metadata"], warehouse["cases"])
        )
    return _process_and_commit(
        warehouse, loads, now, targets_only=targets_only, afresh=False
    )


def reprocess_loads(
    warehouse: Warehouse, now: datetime, *, targets_only: bool = False
) -> RunReport:
    """Mark every load completed and process all of them into empty tables."""
    loads = warehouse["file_load_metadata"].withColumn(
        "load_status", lit(ledger.COMPLETED)
    )
    with warehouse.transaction():
        warehouse.write(file_load_metadata=Replace(loads))
        return _process_and_commit(
            warehouse, loads, now, targets_only=targets_only, afresh=True
        )


def _process_and_commit(
    warehouse: Warehouse,
    loads: DataFrame,
    now: datetime,
    *,
    targets_only: bool,
    afresh: bool,
) -> RunReport:
    """Store cases and then their parties, and publish both together: a load with a case is never retried."""
    warehouse.require("case_types")
    run = warehouse.counters.get("processing_run", 0) + 1
    rows = read_load_rows(warehouse, loads)
    offers = build_candidate_cases(
        rows, warehouse["case_types"], targets_only=targets_only
    )
    stored = warehouse["cases"].limit(0) if afresh else warehouse["cases"]
    added = new_cases(offers, stored).withColumns(
        {"run": lit(run), "processed_at": timestamp_literal(now)}
    )

    def per_load(table: DataFrame) -> Replace | ReplaceKeys:
        stamped = table.withColumn("processed_at", timestamp_literal(now))
        return (
            Replace(stamped)
            if afresh
            else ReplaceKeys(stamped, ["load_id"], keys=loads)
        )

    with warehouse.transaction():
        warehouse.counters["processing_run"] = run
        counts = warehouse.write(cases=Replace(added) if afresh else Append(added))
        of_cases = cleaning.with_row_id(rows, null_is_bad=True).join(
            warehouse["cases"], "row_id", "left_semi"
        )
        keep = ["source_id", "load_id", "row_id"]
        of_cases = materialize(of_cases.select(*keep, *parties.SIDES))
        counts |= warehouse.write(
            defendants=per_load(parties.extract_parties(of_cases, "defendant", keep)),
            plaintiffs=per_load(parties.extract_parties(of_cases, "plaintiff", keep)),
            processing_quarantine=per_load(
                cleaning.get_quarantined_rows(rows, null_is_bad=True)
            ),
        )
    report = RunReport(run, quarantined=counts.pop("processing_quarantine"), **counts)
    log.info("%s", report)
    return report


def union_stored_parties(tables: Tables) -> DataFrame:
    """Both party tables as one, with a ``side``."""
    return union_all(
        tables[f"{side}s"].withColumn("side", lit(side)) for side in parties.SIDES
    )


def count_stored_rows_per_load(tables: Tables, loads: DataFrame) -> DataFrame:
    """Add to each load the numbers of stored ``cases``, ``defendants`` and ``plaintiffs`` that it gave."""
    names = ["cases", "defendants", "plaintiffs"]
    for name in names:
        loads = loads.join(
            ledger.count_rows_per_load(tables[name], name), "load_id", "left"
        )
    return loads.fillna(0, names)


def preview_new_cases(
    warehouse: Warehouse, loads: DataFrame, stored: DataFrame
) -> DataFrame:
    """A dry run: the ids of the cases that processing the loads would add, and where each comes from."""
    offers = build_candidate_cases(
        read_load_rows(warehouse, loads), warehouse["case_types"]
    )
    return new_cases(
        offers.select("row_id", "source_id", "category", *LOAD_METADATA_COLUMNS), stored
    )


def get_backlog(warehouse: Warehouse, stored: DataFrame) -> DataFrame:
    """The pending loads, with ``still_pending`` for those that processing would not clear."""
    loads = materialize(get_pending_loads(warehouse["file_load_metadata"], stored))
    cleared = (
        preview_new_cases(warehouse, loads, stored)
        .select("load_id", lit(False).alias("still_pending"))
        .distinct()
    )
    return (
        loads.select("load_id", "file_name")
        .join(
            ledger.count_rows_per_load(read_load_rows(warehouse, loads), "source_rows"),
            "load_id",
            "left",
        )
        .join(cleared, "load_id", "left")
        .fillna({"source_rows": 0, "still_pending": True})
    )
