"""Deterministic key-based sampling that selects the same rows on every run, regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, md5

from docketlake.functions.hashing import key_to_string, sample_bucket
from docketlake.operators.ranking import top_n

DEFAULT_PERCENT = 85
EXAMPLE_ROWS = 50


def sample_percent(
    rows: DataFrame, key: str, percent: int = DEFAULT_PERCENT
) -> DataFrame:
    """Sample about ``percent`` of the keys, keeping all their rows. Smaller samples are subsets of larger ones."""
    return rows if percent >= 100 else rows.filter(sample_bucket(key) < percent)


def example_rows(rows: DataFrame, key: str, count: int = EXAMPLE_ROWS) -> DataFrame:
    """Return the ``count`` rows whose keys have the lowest MD5 hashes, with their ``position``.

    Keys are selected by scanning only the key column, then pushed down as a filter when reading the full rows.
    """
    hashed = rows.withColumn("_hash", md5(key_to_string(key)))
    order_by = ["_hash", key_to_string(key)]
    sampled_keys = [
        row[key] for row in hashed.select(key, "_hash").orderBy(*order_by).take(count)
    ]
    is_sampled = col(key).isin(
        [value for value in sampled_keys if value is not None]
    ) | (isnull(key) & lit(None in sampled_keys))
    return top_n(hashed.filter(is_sampled), [*order_by, *rows.columns], count).drop(
        "_hash"
    )
