"""Rule-based detection of personally identifiable information (PII) from column names and values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    lower,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    when,
)

from docketlake.functions.text import null_if_missing

# PII types in order of precedence, each with the regex that a whole value must match.
PATTERNS = {
    "email": r"[^@ ]+@[^@ ]+\.[A-Za-z]{2,}",
    "phone": r"(\(\d{3}\) |\d{3}-)\d{3}-\d{4}",
    "card": r"\d{4}([ -]?\d{4}){3}",
    "ip": r"\d{1,3}(\.\d{1,3}){3}",
    "zip": r"\d{5}(-\d{4})?",
    "address": r"\d+ .+ (St|Street|Ave|Rd|Lane|Drive|Way)",
}
NOT_SENSITIVE = "none"

# Percentage of values that must match a PII type. The lower threshold applies if the column name mentions the type.
MIN_MATCH_PERCENT = 80
MIN_MATCH_PERCENT_WITH_HINT = 50


def matches(value: Column, pii_type: str) -> Column:
    """Return whether the whole value matches the pattern for ``pii_type``."""
    return value.rlike(rf"(?d)\A(?:{PATTERNS[pii_type]})\z")


def match_count_metrics(
    count_values: Callable[[Callable[[Column], Column]], Column],
) -> dict[str, Column]:
    """Build the count metrics used by ``with_tag``. ``count_values`` counts a column's values that satisfy a predicate."""

    def count_matches(pii_type: str) -> Column:
        return count_values(lambda value: matches(value, pii_type))

    return {
        "value_count": count_values(lambda value: null_if_missing(value).isNotNull()),
        **{f"{pii_type}_matches": count_matches(pii_type) for pii_type in PATTERNS},
    }


def with_tag(column_metrics: DataFrame) -> DataFrame:
    """Replace the match counts from ``match_count_metrics`` with the first qualifying ``tag`` and its ``match_rate``."""
    name_tokens = split(lower("column_name"), "_")
    value_count = col("value_count")

    def evaluate_rule(pii_type: str) -> Column:
        match_count = col(f"{pii_type}_matches").cast("bigint")
        has_name_hint = array_contains(name_tokens, pii_type)
        min_percent = (
            when(has_name_hint, MIN_MATCH_PERCENT_WITH_HINT)
            .otherwise(MIN_MATCH_PERCENT)
            .cast("bigint")
        )
        qualifies = (match_count * 100 >= value_count * min_percent) & (
            has_name_hint | (value_count > 0)
        )
        return when(
            qualifies,
            struct(
                lit(pii_type).alias("tag"),
                try_divide(match_count, value_count).alias("match_rate"),
            ),
        )

    tagged = column_metrics.withColumn(
        "verdict", coalesce(*map(evaluate_rule, PATTERNS))
    ).select("*", "verdict.*")
    return tagged.fillna({"tag": NOT_SENSITIVE}).drop(
        "verdict", *[f"{pii_type}_matches" for pii_type in PATTERNS]
    )


def classify_columns(crawl: DataFrame) -> DataFrame:
    """Tag each crawled column based on its name and sample values, without a shuffle."""
    counts = match_count_metrics(
        lambda predicate: coalesce(
            array_size(F.filter("sample_values", predicate)), lit(0)
        )
    )
    return with_tag(crawl.withColumns(counts).select("asset", "column_name", *counts))


def find_sensitive_assets(crawl: DataFrame) -> DataFrame:
    """Return the assets that contain PII, with the sorted ``tags`` of their columns."""
    tags = sort_array(array_remove(collect_set("tag"), NOT_SENSITIVE))
    return (
        classify_columns(crawl)
        .groupBy("asset")
        .agg(tags.alias("tags"))
        .filter(size("tags") > 0)
    )
