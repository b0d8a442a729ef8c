"""Summary reports on the final cases and the pipeline stages that produce them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
)

from docketlake.functions.numbers import percentage
from docketlake.functions.text import NA_MARKER
from docketlake.operators.frames import materialize_concurrently, union_all
from docketlake.operators.pairing import grid_left_join
from docketlake.operators.ranking import top_n, top_n_per_group
from docketlake.plans.court import routing
from docketlake.sources.schemas import RECORD_COLUMNS


def count_by_category(cases: DataFrame, *, keep_null: bool = False) -> DataFrame:
    """Count case rows per category."""
    return (
        (cases if keep_null else cases.filter(col("category").isNotNull()))
        .groupBy("category")
        .count()
    )


def category_shares(cases: DataFrame) -> DataFrame:
    """Return each category's count, percentage and rank, largest first. Assumes low category cardinality."""
    sorted_categories = sort_array(
        collect_list(struct(-col("count"), "category", "count"))
    )
    summary = count_by_category(cases).agg(
        sorted_categories.alias("categories"), F.sum("count").alias("total")
    )
    return summary.select(
        "total", posexplode("categories").alias("index", "one")
    ).select(
        "one.category",
        "one.count",
        percentage(col("one.count"), col("total")).alias("percentage"),
        (col("index") + 1).alias("position"),
    )


def get_filing_date_range(cases: DataFrame) -> DataFrame:
    """Return the earliest and latest filing dates and the case row count."""
    return cases.agg(
        F.min("file_date").alias("earliest_case"),
        F.max("file_date").alias("latest_case"),
        F.count("*").alias("total_cases"),
    )


def get_most_frequent_values(
    cases: DataFrame,
    columns: Sequence[str],
    limit: int = 10,
    keep_null: Sequence[str] = (),
) -> DataFrame:
    """Find each column's most frequent values in one pass. Nulls are counted only for ``keep_null`` columns."""
    unpivoted = cases.unpivot([], list(columns), "dimension", "value")
    value_counts = (
        unpivoted.filter(
            col("value").isNotNull() | col("dimension").isin(list(keep_null))
        )
        .groupBy("dimension", "value")
        .count()
    )
    ranked = top_n_per_group(
        value_counts, ["dimension"], [desc("count"), asc_nulls_last("value")], limit
    )
    return ranked.select("dimension", "position", "value", "count")


def preview(cases: DataFrame, limit: int = 5, caption_length: int = 50) -> DataFrame:
    """Return the first ``limit`` categorized cases, with captions truncated for terminal display."""
    columns = ["row_id", "case_number", "caption", "case_type", "file_date", "category"]
    truncated = cases.filter(col("category").isNotNull()).withColumn(
        "caption", substring("caption", 1, caption_length)
    )
    return top_n(
        truncated.select(*columns), [asc_nulls_last(name) for name in columns], limit
    ).select("position", *columns)


def filter_cases_by_court(cases: DataFrame, pattern: str) -> DataFrame:
    """Return the cases whose court matches a SQL ``LIKE`` pattern."""
    return cases.filter(col("court").like(pattern))


def join_cases_with_defendants(cases: DataFrame, defendants: DataFrame) -> DataFrame:
    """Left join cases to defendants on ``row_id``, returning one row per match or unmatched case row."""
    defendant_details = defendants.select(
        "row_id", col("name").alias("defendant_name"), "city", "state"
    )
    case_details = cases.select(
        "row_id", "case_number", "caption", "category", "file_date"
    )
    return grid_left_join(
        *materialize_concurrently(case_details, defendant_details), "row_id"
    )


def build_stage_funnel(
    source: DataFrame, lookup: DataFrame, cases: DataFrame
) -> DataFrame:
    """Return row counts at five stages. The three intermediate stages are counted in one pass."""

    def build_step(name: str, position: int, count: Column) -> Column:
        return struct(
            lit(name).alias("step"),
            lit(position).alias("position"),
            count.alias("row_count"),
        )

    def aggregate_steps(df: DataFrame, *steps: Column) -> DataFrame:
        return df.agg(array(*steps).alias("steps")).select(inline("steps"))

    return union_all(
        [
            aggregate_steps(source, build_step("source_data", 1, F.count("*"))),
            aggregate_steps(
                routing.route_rows(source, lookup),
                build_step("vw_label_cases", 2, F.count("*")),
                build_step("vw_limit_by_subtype", 3, count_if(routing.is_target())),
                build_step("vw_drop_extras", 4, count_if(col("branch") == "A")),
            ),
            aggregate_steps(cases, build_step("final_cases", 5, F.count("*"))),
        ]
    )


def count_placeholders_per_file(df: DataFrame) -> DataFrame:
    """Count the loaded rows and their null, empty and ``NA`` values per ``file_name``."""
    values = array(*RECORD_COLUMNS)
    predicates = {
        "null_fields": lambda value: value.isNull(),
        "empty_fields": lambda value: value == "",
        "na_fields": lambda value: value == NA_MARKER,
    }
    return df.groupBy("file_name").agg(
        F.count("*").alias("rows_loaded"),
        *[
            F.sum(size(F.filter(values, predicate))).alias(name)
            for name, predicate in predicates.items()
        ],
    )
