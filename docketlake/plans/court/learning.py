"""Predict categories for unmapped or ambiguous case types, training on rows that the lookup labels unambiguously."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    regexp_extract_all,
    split,
)

from docketlake.operators.classifier import classify, split_by_key, token_set, words
from docketlake.plans.court.routing import map_subtype_to_category

UNAMBIGUOUS_SUBTYPES = ("D", "E", "X")


def _extract_party_names(side: str) -> Column:
    """Extract the names from a party JSON column. Uses a regex so that malformed JSON can still yield names."""
    return array_join(regexp_extract_all(side, lit(r'Name"\s*:\s*"([^"]*)'), 1), " ")


def suggest_categories(source: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each raw row's ``split``, its ``label`` from the lookup, and the ``predicted`` label and ``confidence``.

    The plaintiff is the strongest predictor of the category: lenders file debt cases and landlords file evictions.
    """
    unambiguous_labels = (
        lookup.groupBy("case_type")
        .agg(count("*").alias("entries"), F.min("subtype").alias("subtype"))
        .filter((col("entries") == 1) & col("subtype").isin(*UNAMBIGUOUS_SUBTYPES))
        .select("case_type", map_subtype_to_category("subtype").alias("label"))
    )
    caption_parts = split("caption", r"(?i) vs?\.? ", 2)
    tokens = token_set(
        words(
            concat_ws(" ", get(caption_parts, 0), _extract_party_names("plaintiff")),
            "plaintiff:",
        ),
        words(
            concat_ws(" ", get(caption_parts, 1), _extract_party_names("defendant")),
            "defendant:",
        ),
        array(concat(lit("court:"), "court"), concat(lit("system:"), "court_system")),
    )
    dataset = source.join(unambiguous_labels, "case_type", "left").select(
        "source_id",
        split_by_key("label", "id").alias("split"),
        "label",
        tokens.alias("tokens"),
    )
    return classify(dataset, "label", penalty=4.0)
