"""Predict each column's PII type with a classifier trained on data stewards' tags.

Unlike the regex rules, this also detects names and birth dates, and tolerates noisy sample values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    transform,
)

from docketlake.functions.text import null_if_missing
from docketlake.operators.classifier import classify, split_by_key, token_set, words


def _value_tokens(value: Column) -> Column:
    """Tokenize a value's shape (e.g. ``Aa, Aa``, ``999-999-9999``): as is, with digit runs collapsed, and with leading digits."""
    masked_letters = regexp_replace(
        regexp_replace(null_if_missing(value), r"\p{Ll}+", "a"), r"\p{Lu}+", "A"
    )
    shape = regexp_replace(masked_letters, r"\d", "9")
    return array(
        concat(lit("form:"), shape),
        concat(lit("outline:"), regexp_replace(shape, "9+", "9")),
        concat(lit("start:"), regexp_extract(value, r"\A\d{0,2}", 0), shape),
    )


def predict_tags(crawl: DataFrame) -> DataFrame:
    """Return each column's ``split``, ``steward_tag``, ``predicted_tag`` and prediction ``confidence``."""
    tokens = token_set(
        words(regexp_replace("column_name", r"(?<=\p{Ll})(?=\p{Lu})", "_"), "word:"),
        array(
            concat(lit("name:"), lower("column_name")),
            concat(lit("type:"), "data_type"),
        ),
        flatten(transform("sample_values", _value_tokens)),
    )
    split = split_by_key("steward_tag", "asset").alias("split")
    features = crawl.select(
        "asset", "column_name", split, "steward_tag", tokens.alias("tokens")
    )
    return classify(features, "steward_tag", penalty=0.5).withColumnRenamed(
        "predicted", "predicted_tag"
    )
