"""Clean and cast the landing table, which stores every value as the raw string sent by the county."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from docketlake.functions.dates import parse_date
from docketlake.functions.numbers import parse_integer
from docketlake.functions.text import null_if_missing
from docketlake.sources.schemas import RECORD_COLUMNS

# Scraper metadata columns, whose placeholder values are left unchanged.
PASSTHROUGH_COLUMNS = ("row_num", "id", "created_at", "updated_at", "error")

# Maps each case column to its raw source column.
CASE_COLUMNS = {
    "row_id": "id",
    "case_number": "case_number",
    "caption": "caption",
    "name": "name",
    "birth_date": "dob",
    "role": "party_type",
    "court": "court",
    "case_type": "case_type",
    "file_date": "filing_date",
    "case_status": "status",
    "court_system": "court_system",
    "create_date": "created_at",
    "update_date": "updated_at",
    "court_location": "location",
    "versions": "versions",
    "category": "category",
}
DATE_COLUMNS = ("file_date", "birth_date", "create_date", "update_date")


@cache
def _clean_column(name: str, keep_empty: bool) -> Column:
    return (
        col(name)
        if name in PASSTHROUGH_COLUMNS
        else null_if_missing(name, keep_empty=keep_empty)
    )


def nullify_placeholders(df: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Replace ``NA`` and, unless ``keep_empty``, ``''`` with null in all but the passthrough columns."""
    return df.withColumns(
        {name: _clean_column(name, keep_empty) for name in RECORD_COLUMNS}
    )


def parse_date_columns(source: DataFrame) -> DataFrame:
    """Parse the four date columns of each raw row. Invalid dates become null."""
    return source.select(
        "source_id",
        *[parse_date(CASE_COLUMNS[name]).alias(name) for name in DATE_COLUMNS],
    )


@cache
def has_bad_id(*, null_is_bad: bool = False) -> Column:
    """Return a predicate matching rows whose ``id`` is not a valid 64-bit integer."""
    is_unparseable = parse_integer("id").isNull()
    return is_unparseable if null_is_bad else col("id").isNotNull() & is_unparseable


def with_row_id(df: DataFrame, *, null_is_bad: bool = False) -> DataFrame:
    """Filter out rows with an invalid ``id`` and add the integer ``row_id``."""
    return df.filter(~has_bad_id(null_is_bad=null_is_bad)).withColumn(
        "row_id", parse_integer("id")
    )


def get_quarantined_rows(source: DataFrame, *, null_is_bad: bool = False) -> DataFrame:
    """Return the rows rejected by ``with_row_id``, with the columns needed to locate them in their source file."""
    return source.filter(has_bad_id(null_is_bad=null_is_bad)).select(
        "source_id", "load_id", "row_num", "id"
    )


@cache
def case_columns(*, keep_empty: bool) -> tuple[Column, ...]:
    """Return the 16 case column expressions, for use on labelled rows that have a ``row_id``."""

    def build_column(name: str, raw_name: str) -> Column:
        if name in ("row_id", "category"):
            return col(name)
        return (
            parse_date(raw_name)
            if name == "file_date"
            else _clean_column(raw_name, keep_empty)
        )

    return tuple(
        build_column(name, raw_name).alias(name)
        for name, raw_name in CASE_COLUMNS.items()
    )
