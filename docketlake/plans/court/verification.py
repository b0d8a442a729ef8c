"""Post-load data quality checks that report a ``pass``, ``warn`` or ``fail`` status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when

from docketlake.functions.numbers import percentage
from docketlake.operators.frames import union_all
from docketlake.plans.court import reports
from docketlake.plans.court.curation import FINAL_TABLES
from docketlake.sources.tables import Tables
from docketlake.sources.warehouse import Replace, Warehouse

PASS, WARN, FAIL = "pass", "warn", "fail"

# The tables required after a completed load, and the row count each is expected to exceed.
ROW_COUNT_THRESHOLDS = {
    "source_data": 25000,
    "case_types": 300,
    "final_cases": 0,
    "final_defendants": 0,
    "final_plaintiffs": 0,
}


def _build_check_result(
    df: DataFrame, check_name: str, subject: str, count: Column, status: Column
) -> DataFrame:
    return df.select(
        lit(check_name).alias("check_name"),
        lit(subject).alias("subject"),
        count.alias("count"),
        status.alias("status"),
    )


def check_row_count(df: DataFrame, subject: str, threshold: int) -> DataFrame:
    """Pass if the row count exceeds ``threshold``, fail if the table is empty, and warn otherwise."""
    count = F.count("*")
    return _build_check_result(
        df,
        "rows",
        subject,
        count,
        when(count > threshold, PASS).when(count > 0, WARN).otherwise(FAIL),
    )


def check_not_null(df: DataFrame, subject: str, column: str) -> DataFrame:
    null_count = count_if(col(column).isNull())
    return _build_check_result(
        df,
        f"null_{column}",
        subject,
        null_count,
        when(null_count == 0, PASS).otherwise(FAIL),
    )


def check_null_rate(df: DataFrame, subject: str, column: str) -> DataFrame:
    """Pass if the null rate of ``column`` is below 50%. Warn otherwise, including for an empty table."""
    null_count = count_if(col(column).isNull())
    return _build_check_result(
        df,
        f"null_{column}",
        subject,
        null_count,
        when(null_count * 2 < F.count("*"), PASS).otherwise(WARN),
    )


def check_duplicates(df: DataFrame, subject: str, key: str) -> DataFrame:
    """Warn on duplicate keys. Every row with a null key counts as a duplicate."""
    duplicate_count = F.count("*") - count_distinct(key)
    return _build_check_result(
        df,
        "duplicate_ids",
        subject,
        duplicate_count,
        when(duplicate_count == 0, PASS).otherwise(WARN),
    )


def compute_linkage_coverage(tables: Tables) -> DataFrame:
    """Return the number of case ids with defendants, plaintiffs and both, and each as a percentage of case rows.

    The three tables are unioned and counted per id in one shuffle to avoid join fan-out.
    """
    tagged_ids = union_all(
        tables[name].select("row_id", lit(1).alias(name)) for name in FINAL_TABLES
    )
    counts_per_id = tagged_ids.groupBy("row_id").agg(
        *[F.count(name).alias(name) for name in FINAL_TABLES]
    )
    is_case = col("row_id").isNotNull() & (col("final_cases") > 0)
    has_defendants = col("final_defendants") > 0
    has_plaintiffs = col("final_plaintiffs") > 0
    link_conditions = {
        "with_defendants": has_defendants,
        "with_plaintiffs": has_plaintiffs,
        "with_both": has_defendants & has_plaintiffs,
    }
    totals = counts_per_id.agg(
        F.sum("final_cases").alias("case_rows"),
        *[
            count_if(is_case & is_linked).alias(check_name)
            for check_name, is_linked in link_conditions.items()
        ],
    )
    return totals.unpivot(
        "case_rows", list(link_conditions), "check_name", "count"
    ).select(
        "check_name",
        lit("final_cases").alias("subject"),
        "count",
        percentage(col("count"), col("case_rows")).alias("percentage"),
    )


def run_checks(tables: Tables) -> DataFrame:
    """Return the results of all thirteen checks."""
    cases = tables["final_cases"]
    return union_all(
        [
            *[
                check_row_count(tables[name], name, threshold)
                for name, threshold in ROW_COUNT_THRESHOLDS.items()
            ],
            *[check_not_null(tables[name], name, "row_id") for name in FINAL_TABLES],
            check_null_rate(cases, "final_cases", "category"),
            check_duplicates(cases, "final_cases", "row_id"),
            compute_linkage_coverage(tables),
        ]
    ).select("check_name", "subject", "count", "percentage", "status")


def verify(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write and return the check results, category shares, sample cases and top court systems."""
    warehouse.require(*ROW_COUNT_THRESHOLDS)
    cases = warehouse["final_cases"]
    written_tables = warehouse.write(
        verification_checks=Replace(run_checks(warehouse)),
        category_shares=Replace(reports.category_shares(cases)),
        sample_cases=Replace(reports.preview(cases)),
        top_court_systems=Replace(
            reports.get_most_frequent_values(cases, ["court_system"])
        ),
    )
    return {name: warehouse[name] for name in written_tables}
