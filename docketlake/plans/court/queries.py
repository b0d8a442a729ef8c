"""Entry points for the court jobs and reports, run against a directory of tables.

The ``intake_files`` table stores the contents of an inbound directory. Queries that ingest files
extract it first and then read the files from disk.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docketlake.functions.dates import timestamp_literal
from docketlake.operators.frames import materialize
from docketlake.plans import AS_OF
from docketlake.plans.court import (
    analytics,
    cleaning,
    curation,
    identities,
    incremental,
    learning,
    ledger,
    lookup,
    parties,
    reconciliation,
    reports,
    routing,
    stage_counts,
    verification,
)
from docketlake.plans.court.curation import get_final_table
from docketlake.sources.schemas import RECORD_COLUMNS
from docketlake.sources.tables import Tables
from docketlake.sources.warehouse import Warehouse, open_tables

# Incremental processing handles loads on or after this date first, then backfills older ones.
RECENT_LOADS_FROM = datetime(2023, 7, 1)


def _load_final_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_final_table(open_tables(spark, data_dir), "cases")


def load_status_report(
    spark: SparkSession, data_dir: str, status: str | None = None
) -> DataFrame:
    """Return loads with their duration and error, newest first."""
    return ledger.build_status_report(
        open_tables(spark, data_dir)["file_load_metadata"], status
    )


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile load metadata with landing table row counts to find partial, miscounted and untracked loads."""
    tables = open_tables(spark, data_dir)
    return ledger.reconcile_row_counts(
        tables["file_load_metadata"], tables["source_data"]
    )


def load_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed loads, newest first, with the total number of final cases."""
    tables = open_tables(spark, data_dir)
    return ledger.build_yield_report(
        tables["file_load_metadata"], get_final_table(tables, "cases")
    )


def label_and_route_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row with its category and routing branch."""
    tables = open_tables(spark, data_dir)
    routed = routing.route_rows(tables["source_data"], tables["case_types"])
    return routed.select(
        "source_id", "subtype", "id", "case_type", "category", "branch"
    )


def unpack_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the raw party JSON into one typed row per defendant and plaintiff."""
    party_sides = parties.unpivot_party_sides(
        open_tables(spark, data_dir)["source_data"], ["source_id"]
    )
    return parties.extract_parties(party_sides, "party_json", ["source_id", "side"])


def parse_case_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date strings of every raw row into dates."""
    return cleaning.parse_date_columns(open_tables(spark, data_dir)["source_data"])


def clean_missing_values(
    spark: SparkSession, data_dir: str, keep_empty: bool = False
) -> DataFrame:
    """Return the raw rows with missing-value placeholders replaced by null."""
    source = open_tables(spark, data_dir)["source_data"].select(
        "source_id", *RECORD_COLUMNS
    )
    return cleaning.nullify_placeholders(source, keep_empty=keep_empty)


def check_party_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each load's party JSON for missing values, malformed values and unexpected structure."""
    return parties.profile_json_shapes(open_tables(spark, data_dir)["source_data"])


def rebuild_curated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three final tables and return their row counts."""
    warehouse = Warehouse.scratch(spark, data_dir)
    curation.rebuild(warehouse)
    return curation.summarize_final_tables(warehouse)


def _rebuild_and_read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark, data_dir)
    curation.replace_final_tables(warehouse, [name])
    return warehouse[name]


def curate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return ``final_cases``."""
    return _rebuild_and_read(spark, data_dir, "final_cases")


def curate_defendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return ``final_defendants``."""
    return _rebuild_and_read(spark, data_dir, "final_defendants")


def curate_plaintiffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return ``final_plaintiffs``."""
    return _rebuild_and_read(spark, data_dir, "final_plaintiffs")


def verify_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the final tables, run the data quality checks and return the results."""
    warehouse = Warehouse.scratch(spark, data_dir)
    curation.replace_final_tables(warehouse)
    return verification.verify(warehouse)["verification_checks"]


def _get_recent_loads(tables: Tables) -> DataFrame:
    completed_loads = ledger.get_completed_loads(tables["file_load_metadata"])
    return completed_loads.filter(
        col("load_started_at") >= timestamp_literal(RECENT_LOADS_FROM)
    )


def _process_recent_then_pending(
    spark: SparkSession, data_dir: str, now: datetime, targets_only: bool
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, data_dir)
    incremental.process_loads(
        warehouse, now, _get_recent_loads(warehouse), targets_only=targets_only
    )
    incremental.process_loads(warehouse, now, targets_only=targets_only)
    return warehouse


def process_loads_targets(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Process recent loads, then pending loads, and return the stored debt and eviction cases."""
    warehouse = _process_recent_then_pending(spark, data_dir, now, targets_only=True)
    return warehouse["cases"].select(*cleaning.CASE_COLUMNS, "source_id", "run")


def process_loads_all(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Process recent loads, then pending loads, and return the stored cases in all categories."""
    warehouse = _process_recent_then_pending(spark, data_dir, now, targets_only=False)
    return warehouse["cases"].select(*cleaning.CASE_COLUMNS, "source_id", "run")


def process_load_parties(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Process recent loads, then pending loads, and return the stored defendants and plaintiffs."""
    stored_parties = incremental.union_stored_parties(
        _process_recent_then_pending(spark, data_dir, now, targets_only=False)
    )
    return stored_parties.select(
        "source_id", "side", "position", "load_id", "row_id", *parties.PARTY_KEYS
    )


def reprocess_all_loads(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Reprocess every load regardless of status and return the stored row counts per load."""
    warehouse = Warehouse.scratch(spark, data_dir)
    loads = warehouse["file_load_metadata"].select(
        "load_id", col("load_status").alias("previous_status")
    )
    incremental.reprocess_loads(warehouse, now)
    return incremental.count_stored_rows_per_load(warehouse, loads)


def pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog remaining after the recent loads, flagging loads that processing would not clear."""
    warehouse = Warehouse.scratch(spark, data_dir)
    recent_cases = materialize(
        incremental.preview_new_cases(
            warehouse, _get_recent_loads(warehouse), warehouse["cases"]
        )
    )
    return incremental.get_backlog(warehouse, recent_cases)


def reconcile_case_tables(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Process recent loads, then pending loads, and compare the incremental and final tables by case id."""
    return reconciliation.compare_case_tables(
        _process_recent_then_pending(spark, data_dir, now, targets_only=False)
    )


def record_stage_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the curation lineage edges with each target's row count."""
    return stage_counts.record_lineage(Warehouse.scratch(spark, data_dir))


def county_cases(
    spark: SparkSession, data_dir: str, pattern: str = "%County%"
) -> DataFrame:
    """Return the final cases whose court name matches a SQL ``LIKE`` pattern."""
    return reports.filter_cases_by_court(_load_final_cases(spark, data_dir), pattern)


def cases_with_defendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each final case with the name, city and state of its defendants."""
    tables = open_tables(spark, data_dir)
    return reports.join_cases_with_defendants(
        get_final_table(tables, "cases"), get_final_table(tables, "defendants")
    )


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts at five stages from the landing table to the final cases."""
    tables = open_tables(spark, data_dir)
    return reports.build_stage_funnel(
        tables["source_data"], tables["case_types"], get_final_table(tables, "cases")
    )


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of final cases in each category."""
    return reports.category_shares(_load_final_cases(spark, data_dir))


def filing_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filing date range of the final cases."""
    return reports.get_filing_date_range(_load_final_cases(spark, data_dir))


def busiest_courts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten courts and top ten court systems by final case count."""
    cases = _load_final_cases(spark, data_dir)
    return reports.get_most_frequent_values(
        cases, ["court", "court_system"], keep_null=["court"]
    )


def preview_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five final cases with truncated captions."""
    return reports.preview(_load_final_cases(spark, data_dir))


def monthly_filings_by_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings per court, category and month, with a year-over-year comparison."""
    return analytics.count_monthly_filings(_load_final_cases(spark, data_dir))


def top_plaintiffs_by_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each court's top ten plaintiffs by case count, separately for debt and eviction."""
    tables = open_tables(spark, data_dir)
    return analytics.rank_top_plaintiffs(
        get_final_table(tables, "cases"), get_final_table(tables, "plaintiffs")
    )


def serial_eviction_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plaintiffs with repeated eviction filings against the same defendant."""
    tables = open_tables(spark, data_dir)
    return analytics.find_serial_evictions(
        get_final_table(tables, "cases"),
        get_final_table(tables, "plaintiffs"),
        get_final_table(tables, "defendants"),
    )


def cases_by_defendant_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by defendant ZIP code."""
    tables = open_tables(spark, data_dir)
    return analytics.count_cases_by_zip(
        get_final_table(tables, "cases"), get_final_table(tables, "defendants")
    )


def latest_case_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per case id, with the differences between its versions."""
    return analytics.get_latest_case_versions(_load_final_cases(spark, data_dir))


def unmapped_case_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case types missing from the lookup table, with their frequency and any near match."""
    tables = open_tables(spark, data_dir)
    return lookup.find_unmapped_case_types(tables["source_data"], tables["case_types"])


def lookup_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that the pending lookup sheet would recategorize."""
    tables = open_tables(spark, data_dir)
    current_lookup = tables["case_types"]
    sheet = lookup.parse_sheet(
        tables["intake_files"].filter(col("file_name") == lookup.SHEET_NAME)
    )
    return lookup.compute_change_impact(
        tables["source_data"],
        current_lookup,
        current_lookup if sheet.problems else sheet.rows,
    )


def learn_case_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every raw row, training on rows with a definite label in the lookup table."""
    tables = open_tables(spark, data_dir)
    return learning.suggest_categories(tables["source_data"], tables["case_types"])


def resolve_party_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each named party in the final tables to a firm or person, matching across spelling variants."""
    tables = open_tables(spark, data_dir)
    return identities.resolve_identities(
        {side: get_final_table(tables, f"{side}s") for side in parties.SIDES}
    )
