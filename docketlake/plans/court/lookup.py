"""The case-type lookup table, which analysts maintain in a spreadsheet and export as CSV."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    regexp_replace,
    some,
    sort_array,
    struct,
    when,
)

from docketlake.functions.dates import timestamp_literal
from docketlake.functions.numbers import parse_integer
from docketlake.functions.text import NA_MARKER, normalize_for_matching, null_if_missing
from docketlake.operators.frames import materialize
from docketlake.plans.court import routing
from docketlake.sources.csv_records import field_values, has_fields, split_records
from docketlake.sources.files import FileSet
from docketlake.sources.warehouse import Replace, Warehouse

log = logging.getLogger(__name__)

SHEET_NAME = "case_types.csv"
# The sheet's columns, in file order.
SHEET_COLUMNS = ("case_count", "case_type", "subtype", "notes", "col5", "col6", "col7")


@dataclass(frozen=True)
class ParsedSheet:
    """A parsed CSV export. ``rows`` is a valid lookup table only if ``problems`` is empty."""

    rows: DataFrame
    problems: list[str]


def read_sheet(
    spark: SparkSession, folder: str, file_name: str = SHEET_NAME
) -> ParsedSheet:
    return parse_sheet(FileSet(spark, (str(folder),), file_name).contents())


def parse_sheet(export: DataFrame) -> ParsedSheet:
    """Parse and validate the ``content`` of a CSV export. ``export`` has one row, or none if the file is missing.

    Exports use CRLF line endings and repeat the header at every spreadsheet page break.
    """
    normalized_content = regexp_replace("content", r"\r(?=\n|\z)", "")
    body = regexp_replace(normalized_content, r"(?:\A|(?<=\n)case_count,)[^\n]*\n?", "")
    records = export.select(explode(split_records(body)).alias("record")).select(
        has_fields("record", len(SHEET_COLUMNS)).alias("is_complete"),
        field_values("record", NA_MARKER).alias("fields"),
    )
    fields = [
        get("fields", index).alias(name) for index, name in enumerate(SHEET_COLUMNS)
    ]
    parsed = materialize(records.select("is_complete", *fields))
    case_count = parse_integer("case_count", "int")
    error_conditions = {
        "the sheet is missing": ~export.exists(),
        "a record does not have seven fields": some(~col("is_complete")),
        "a case_count is not an integer": some(
            col("case_count").isNotNull() & case_count.isNull()
        ),
        "a case_type or subtype is null": some(
            col("case_type").isNull() | col("subtype").isNull()
        ),
        "a case_type and subtype repeat": count("*")
        > count_distinct(struct("case_type", "subtype")),
    }
    error_flags = parsed.agg(
        *[condition.alias(message) for message, condition in error_conditions.items()]
    ).first()
    rows = parsed.withColumn("case_count", case_count).select(*SHEET_COLUMNS)
    return ParsedSheet(
        rows, [message for message in error_conditions if error_flags[message]]
    )


def reload_lookup(
    warehouse: Warehouse, folder: str, now: datetime, file_name: str = SHEET_NAME
) -> list[str]:
    """Overwrite the stored lookup with the sheet in ``folder`` only if it is valid. Return any validation errors."""
    sheet = read_sheet(warehouse.spark, folder, file_name)
    if sheet.problems:
        log.warning(
            "Keeping the stored case types instead of %s: %s.",
            file_name,
            "; ".join(sheet.problems),
        )
    else:
        warehouse.write(
            case_types=Replace(
                sheet.rows.withColumn("created_at", timestamp_literal(now))
            )
        )
    return sheet.problems


def find_unmapped_case_types(source: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return case types missing from the lookup, with row counts and any entry that matches after normalization."""
    case_type_counts = (
        source.filter(null_if_missing("case_type").isNotNull())
        .groupBy("case_type")
        .agg(
            count("*").alias("source_rows"),
            count_if(routing.is_civil()).alias("civil_rows"),
        )
    )
    normalized_lookup = lookup.groupBy(
        normalize_for_matching("case_type").alias("spelling")
    ).agg(F.min("case_type").alias("near_match"))
    unmapped = case_type_counts.join(lookup, "case_type", "left_anti")
    return unmapped.join(
        normalized_lookup,
        normalize_for_matching("case_type") == col("spelling"),
        "left",
    ).drop("spelling")


def compute_change_impact(
    source: DataFrame, old_lookup: DataFrame, new_lookup: DataFrame
) -> DataFrame:
    """Count the raw rows per case type whose categories would change under the new lookup.

    Routing depends only on a row's case type and three flags, so rows are pre-aggregated by those
    columns and only the distinct combinations are routed.
    """
    routing_columns = ["case_type", *routing.routing_flags()]
    counts = (
        source.withColumns(routing.routing_flags())
        .groupBy(*routing_columns)
        .agg(count("*").alias("source_rows"))
    )
    for name, lookup in {"old_outcome": old_lookup, "new_outcome": new_lookup}.items():
        routed_category = when(
            routing.branch().isin(*routing.CASE_BRANCHES), col("category")
        )
        categories = array_join(sort_array(collect_set(routed_category)), "+")
        outcome = when(categories == "", "NONE").otherwise(categories)
        counts = (
            routing.label_rows(counts, lookup)
            .groupBy(*counts.columns)
            .agg(outcome.alias(name))
        )
    return (
        counts.filter(col("old_outcome") != col("new_outcome"))
        .groupBy("case_type", "old_outcome", "new_outcome")
        .agg(F.sum("source_rows").alias("source_rows"))
    )
