"""Strict integer parsing and exact percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from docketlake.functions.text import as_column


def parse_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as an integer; otherwise return null.

    A plain cast would also accept tabs and control characters around the number.
    """
    text = as_column(text)
    return when(text.rlike(r"\A *+[+-]?\d++ *+\z"), text.try_cast(data_type))


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded half up to two decimals, or null if ``total`` is 0."""
    return F.round(try_divide(part.cast("decimal(19,0)") * 100, total), 2).cast(
        "double"
    )
