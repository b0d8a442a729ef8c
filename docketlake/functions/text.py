"""Text cleaning and comparison helpers."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_replace,
    rlike,
    substring,
    trim,
    upper,
    when,
)

NA_MARKER = "NA"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def null_if_missing(text: Column | str, *, keep_empty: bool = False) -> Column:
    """Replace the exact string ``NA`` and, unless ``keep_empty``, ``''`` with null. Does not trim."""
    text = as_column(text)
    return when(text != NA_MARKER if keep_empty else ~text.isin(NA_MARKER, ""), text)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings. Returns false for null."""
    return coalesce(
        rlike(text, lit("|".join(map(re.escape, substrings)) or "(?!)")), lit(False)
    )


def normalize_for_matching(text: Column | str) -> Column:
    """Trim and lowercase the text for finding near matches."""
    return lower(trim(text))


def normalize_text(text: Column | str) -> Column:
    """Trim, collapse repeated spaces and uppercase the text. Returns null if the result is empty."""
    return upper(regexp_replace(nullif(trim(text), lit("")), " {2,}", " "))


def parse_zip5(text: Column | str) -> Column:
    """Extract the first five digits of a ZIP or ZIP+4 code. Returns null for any other input."""
    text = as_column(text)
    return when(text.rlike(r"\A\d{5}(-\d{4})?\z"), substring(text, 1, 5))
