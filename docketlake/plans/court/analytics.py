"""Analytics over the final tables: filings by plaintiff, defendant, location and time.

Those tables contain duplicate case ids and parties. Every job here deduplicates or aggregates each side
per id before joining, so duplicates neither cause join fan-out nor affect the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_diff,
    desc,
    get,
    lit,
    max_by,
    month,
    size,
    some,
    sort_array,
    struct,
    transform,
    trunc,
    when,
    year,
)

from docketlake.functions.text import parse_zip5, null_if_missing, normalize_text
from docketlake.operators.frames import (
    join_null_safe,
    materialize,
    materialize_concurrently,
    with_group_aggregates,
)
from docketlake.operators.pairing import grid_join
from docketlake.operators.ranking import top_n_per_group
from docketlake.plans.court.routing import DEBT, EVICTION


def _drop_null_row_ids(df: DataFrame) -> DataFrame:
    return df.filter(col("row_id").isNotNull())


def _get_distinct_party_names(parties: DataFrame, column: str) -> DataFrame:
    """Return the distinct normalized party names per case, preferring the organization name to the person name."""
    names = _drop_null_row_ids(parties).select(
        "row_id",
        coalesce(normalize_text("org_name"), normalize_text("name")).alias(column),
    )
    return names.filter(col(column).isNotNull()).distinct()


def count_monthly_filings(cases: DataFrame) -> DataFrame:
    """Count distinct cases per court, category and month, with the count for the same month of the prior year."""
    monthly_counts = (
        _drop_null_row_ids(cases)
        .filter(col("file_date").isNotNull())
        .groupBy("court", "category", trunc("file_date", "month").alias("month"))
        .agg(count_distinct("row_id").alias("cases"))
    )
    month_index = year("month") * 12 + month("month")
    prior_year_window = (
        Window.partitionBy("court", "category")
        .orderBy(month_index)
        .rangeBetween(-12, -12)
    )
    return monthly_counts.withColumn(
        "cases_year_before", coalesce(F.sum("cases").over(prior_year_window), lit(0))
    )


def rank_top_plaintiffs(
    cases: DataFrame, plaintiffs: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top debt and eviction plaintiffs per court and category, with their share of its cases."""
    group_keys = ["court", "category"]
    filings = materialize(
        _drop_null_row_ids(cases)
        .filter(col("category").isin(DEBT, EVICTION) & col("court").isNotNull())
        .select("row_id", *group_keys)
        .distinct()
    )
    plaintiff_counts = (
        filings.join(_get_distinct_party_names(plaintiffs, "plaintiff"), "row_id")
        .groupBy(*group_keys, "plaintiff")
        .agg(count("*").alias("cases"))
    )
    return (
        top_n_per_group(
            plaintiff_counts, group_keys, [desc("cases"), "plaintiff"], top_n
        )
        .join(filings.groupBy(*group_keys).count(), group_keys)
        .select(
            *group_keys,
            "position",
            "plaintiff",
            "cases",
            (col("cases") / col("count")).alias("share"),
        )
    )


def find_serial_evictions(
    cases: DataFrame, plaintiffs: DataFrame, defendants: DataFrame
) -> DataFrame:
    """Find plaintiffs who filed for eviction against the same defendant at least twice.

    Such a pair must appear in a filing other than the plaintiff's largest (by number of repeat defendants). To limit
    join fan-out, the largest filing is never expanded into pairs, only looked up for pairs found in other filings.
    """
    filings = (
        _drop_null_row_ids(cases)
        .filter((col("category") == EVICTION) & col("file_date").isNotNull())
        .groupBy("row_id")
        .agg(F.min("file_date").alias("filed"))
    )
    defendant_filings, plaintiff_filings = materialize_concurrently(
        join_null_safe(
            _get_distinct_party_names(defendants, "defendant"), filings, ["row_id"]
        ),
        _get_distinct_party_names(plaintiffs, "plaintiff"),
    )
    repeat_defendants = (
        with_group_aggregates(
            defendant_filings, ["defendant"], count("*").alias("times")
        )
        .filter("times > 1")
        .drop("times")
    )
    defendant_counts = repeat_defendants.groupBy("row_id").agg(
        count("*").alias("width")
    )
    plaintiff_filings = materialize(
        join_null_safe(plaintiff_filings, defendant_counts, ["row_id"])
    )
    largest_filing_id = max_by("row_id", struct("width", "row_id")).alias("widest")
    other_filings = with_group_aggregates(
        plaintiff_filings, ["plaintiff"], largest_filing_id
    ).filter(col("row_id") != col("widest"))
    pairs = (
        grid_join(*materialize_concurrently(other_filings, repeat_defendants), "row_id")
        .groupBy("plaintiff", "defendant", col("widest").alias("row_id"))
        .agg(count("*").alias("filings"), collect_set("filed").alias("days"))
    )
    pair_totals = pairs.join(
        defendant_filings, ["row_id", "defendant"], "left"
    ).withColumns(
        {
            "filings": col("filings") + col("filed").isNotNull().cast("int"),
            "days": sort_array(array_compact(array_union("days", array("filed")))),
        }
    )
    gap_days = transform(
        "days", lambda day, index: date_diff(get("days", index + 1), day)
    )
    return pair_totals.filter(col("filings") > 1).select(
        "plaintiff",
        "defendant",
        "filings",
        array_min("days").alias("first_filed"),
        array_max("days").alias("last_filed"),
        when(col("filings") > size("days"), 0)
        .otherwise(array_min(gap_days))
        .alias("shortest_gap_days"),
    )


def count_cases_by_zip(cases: DataFrame, defendants: DataFrame) -> DataFrame:
    """Count cases per defendant ZIP code. Unparseable codes are grouped under null."""
    category_flags = (
        _drop_null_row_ids(cases)
        .groupBy("row_id")
        .agg(
            some(col("category") == DEBT).alias("debt"),
            some(col("category") == EVICTION).alias("eviction"),
        )
    )
    defendant_zips = defendants.select(
        "row_id", parse_zip5("zip").alias("zip5")
    ).distinct()
    return (
        defendant_zips.join(category_flags, "row_id")
        .groupBy("zip5")
        .agg(
            count("*").alias("cases"),
            count_if("debt").alias("debt_cases"),
            count_if("eviction").alias("eviction_cases"),
        )
    )


def get_latest_case_versions(cases: DataFrame) -> DataFrame:
    """Return the latest version per case id, with the row count, status count and categories across its versions."""
    recency_key = struct(
        null_if_missing("update_date").alias("update_date"),
        "case_status",
        "court",
        "case_number",
    )
    version_summary = (
        _drop_null_row_ids(cases)
        .groupBy("row_id")
        .agg(
            F.max(recency_key).alias("latest"),
            count("*").alias("case_rows"),
            count_distinct("case_status").alias("statuses"),
            sort_array(collect_set("category")).alias("categories"),
        )
    )
    latest_columns = [
        f"latest.{name}"
        for name in ("case_number", "court", "case_status", "update_date")
    ]
    return version_summary.select(
        "row_id", *latest_columns, "case_rows", "statuses", "categories"
    )
