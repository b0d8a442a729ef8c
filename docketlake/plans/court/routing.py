"""Identify civil cases in the raw rows and assign their categories.

Rows whose case type maps to debt or eviction are routed to branch ``A``, or ``excluded`` if they have
a charge code or an excluded docket. Other rows are kept only if their court system contains "civil":
``B1`` for an uppercase match and ``B2`` for any other casing. The rest are marked ``dropped``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    try_element_at,
    upper,
    when,
)

from docketlake.functions.text import contains_any, null_if_missing

# Maps the lookup table's debt and eviction subtypes to categories.
TARGET_CATEGORIES = {
    "D": "DEBT",
    "E": "EVICTION",
    "PD": "POSSIBLE DEBT",
    "PE": "POSSIBLE EVICTION",
    "PE, PD": "UNDETERMINED",
    "PD, PE": "UNDETERMINED",
}
CATEGORIES = {**TARGET_CATEGORIES, "X": "OTHER CIVIL"}
NO_INFORMATION = "NO INFORMATION"
DEBT, EVICTION = CATEGORIES["D"], CATEGORIES["E"]

# Keywords in a court system's name that identify civil and excluded dockets.
CIVIL_DOCKET = "CIVIL"
EXCLUDED_DOCKETS = ("CRIMINAL", "FAMILY", "TRAFFIC", "PROBATE")

CASE_BRANCHES = ("A", "B1", "B2")
PARTY_BRANCHES = ("A", "B1")


def map_subtype_to_category(
    subtype: Column | str, categories: Mapping[str, str] = CATEGORIES
) -> Column:
    """Return the category for a subtype, or null if it is unmapped."""
    return try_element_at(
        create_map(*[lit(text) for pair in categories.items() for text in pair]),
        subtype,
    )


def label_rows(
    source: DataFrame, lookup: DataFrame, unknown_subtype: str = NO_INFORMATION
) -> DataFrame:
    """Add ``subtype`` and ``category``. A case type with several subtypes produces one row per subtype."""
    category = coalesce(map_subtype_to_category("subtype"), lit(unknown_subtype))
    labels = lookup.select("case_type", "subtype", category.alias("category"))
    return source.join(labels, "case_type", "left").fillna({"category": NO_INFORMATION})


@cache
def is_target() -> Column:
    """Return whether a labelled row is a definite or possible debt or eviction case."""
    return col("category").isin(*dict.fromkeys(TARGET_CATEGORIES.values()))


def is_excluded(
    *, empty_charge_counts: bool = True, dockets: Sequence[str] = EXCLUDED_DOCKETS
) -> Column:
    """Return whether a row has a criminal charge code or belongs to an excluded docket."""
    has_charge = null_if_missing("cjis", keep_empty=empty_charge_counts).isNotNull()
    return has_charge | contains_any(upper("court_system"), dockets)


def is_civil() -> Column:
    return upper("court_system").contains(CIVIL_DOCKET)


def is_civil_in_capitals() -> Column:
    return col("court_system").contains(CIVIL_DOCKET)


@cache
def routing_flags() -> Mapping[str, Column]:
    """Return the boolean columns that, together with the case type, determine a raw row's branch."""
    return {
        "is_excluded": is_excluded(),
        "is_civil_in_capitals": is_civil_in_capitals(),
        "is_civil": is_civil(),
    }


@cache
def branch() -> Column:
    """Return the branch for a labelled row. Requires the ``routing_flags`` columns."""
    return (
        when(is_target(), when(col("is_excluded"), "excluded").otherwise("A"))
        .when(col("is_civil_in_capitals"), "B1")
        .when(col("is_civil"), "B2")
        .otherwise("dropped")
    )


def route_rows(source: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``subtype``, ``category`` and ``branch`` without filtering out any rows."""
    flags = routing_flags()
    return (
        label_rows(source, lookup)
        .withColumns(flags)
        .withColumn("branch", branch())
        .drop(*flags)
    )
