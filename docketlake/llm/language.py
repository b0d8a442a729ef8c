"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams (n = 1 to 3) of a text or language. Letters are
lowercased and each word is padded with a space on both sides. A text is assigned the language whose
profile has the smallest out-of-place distance to its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from docketlake.llm.arrays import concat_ranges, run_offsets
from docketlake.llm.batches import (
    Columns,
    map_batches,
    slices,
    text_or_empty,
    with_computed_columns,
)
from docketlake.operators.frames import collect_bounded
from docketlake.operators.ranking import top_n_per_group

UNDETERMINED = "und"
# Exceeds the number of written languages; a column with higher cardinality is not a language label.
MAX_LANGUAGES = 5000

_CODE_POINT_BITS = 21
_SPACE_INDEX = 1


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` n-grams per language, sorted by n-gram, with the language index and rank of each."""

    size: int
    languages: np.ndarray
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray


def learn_profiles(labelled: DataFrame, size: int = 400) -> LanguageProfiles:
    """Build a profile for each non-null ``lang`` from its ``text`` values. Rows are not deduplicated.

    Frequency ties are broken by code point. Counts are pre-aggregated within each task, so a dominant
    language does not become a hot key.
    """
    texts = labelled.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_or_empty()
    )
    partial_counts = map_batches(
        texts, _count_ngrams_by_language, "lang string, gram long, uses long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    ranked = top_n_per_group(totals, ["lang"], [desc("uses"), "gram"], size)
    table = collect_bounded(ranked, MAX_LANGUAGES * size).sort_by("gram")
    languages, lang_indices = np.unique(table["lang"].to_numpy(), return_inverse=True)
    return LanguageProfiles(
        size,
        languages,
        table["gram"].to_numpy(),
        lang_indices,
        table["position"].to_numpy() - 1,
    )


def with_language(
    documents: DataFrame, profiles: LanguageProfiles, min_score: float = 0.25
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` and a ``recognised`` flag.

    The score is 1 minus the out-of-place distance normalised by its maximum possible value. Texts scoring
    below ``min_score`` are not recognised. Ties are broken by language name. The result is ``und`` with
    score 0 if the text is null, has no letters, or there are no profiles.
    Texts are never truncated, and duplicate rows are each scored. Existing columns with the output names
    are overwritten, and empty input returns no rows.
    """
    schema = "lang_pred string, score double"
    predicted = with_computed_columns(
        documents, text_or_empty(), partial(_predict_language, profiles), schema
    )
    return predicted.withColumn(
        "recognised", (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )


def _count_ngrams_by_language(batch: pa.RecordBatch) -> Iterator[Columns]:
    for chunk in slices(batch["text"]):
        labels = batch["lang"][chunk].dictionary_encode()
        lang_indices, ngrams, counts = _count_ngrams(
            batch["text"][chunk].to_pylist(), labels.indices.to_numpy()
        )
        yield {
            "lang": labels.dictionary.take(lang_indices),
            "gram": ngrams,
            "uses": counts,
        }


def _predict_language(profiles: LanguageProfiles, texts: pa.Array) -> Columns:
    num_texts = len(texts)
    num_languages = len(profiles.languages)
    if not num_languages:
        return {"lang_pred": [UNDETERMINED] * num_texts, "score": np.zeros(num_texts)}
    text_indices, ngrams, ranks = _build_text_profiles(texts.to_pylist(), profiles.size)
    # An n-gram missing from a language gets the maximum penalty (the profile size); a match reduces that penalty.
    match_starts = np.searchsorted(profiles.grams, ngrams)
    match_counts = np.searchsorted(profiles.grams, ngrams, "right") - match_starts
    match_indices = concat_ranges(match_starts, match_counts)
    match_scores = profiles.size - np.abs(
        profiles.ranks[match_indices] - np.repeat(ranks, match_counts)
    )
    flat_indices = (
        np.repeat(text_indices, match_counts) * num_languages
        + profiles.owners[match_indices]
    )
    scores = np.bincount(flat_indices, match_scores, num_texts * num_languages).reshape(
        num_texts, num_languages
    )
    max_distance = np.bincount(text_indices, minlength=num_texts) * profiles.size
    return {
        "lang_pred": np.where(
            max_distance > 0, profiles.languages[scores.argmax(axis=1)], UNDETERMINED
        ),
        "score": scores.max(axis=1) / np.maximum(max_distance, 1),
    }


def _build_text_profiles(
    texts: list[str], size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text indices, n-grams, ranks) for the ``size`` most frequent n-grams of each text."""
    text_indices, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    frequency_order = np.argsort((text_indices << 32) - counts, kind="stable")
    bounds = run_offsets(text_indices)
    ranks = np.empty_like(text_indices)
    ranks[frequency_order] = np.arange(len(text_indices)) - np.repeat(
        bounds[:-1], np.diff(bounds)
    )
    return text_indices[ranks < size], ngrams[ranks < size], ranks[ranks < size]


def _count_ngrams(
    texts: list[str], groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (groups, n-grams, counts). Each n-gram packs three code points, with 0 in unused positions."""
    alphabet, symbols = _encode_characters(" ".join(["", *texts, " "]))
    bits = len(alphabet).bit_length()
    key_dtype = np.min_scalar_type(len(texts) << 3 * bits)
    symbols = symbols.astype(key_dtype)
    symbol_mask = (1 << bits) - 1
    left = symbols[:-2]
    middle = symbols[1:-1]
    right = symbols[2:]
    char_groups = np.repeat(groups.astype(key_dtype), [len(text) + 1 for text in texts])
    trigrams = (((char_groups << bits | left) << bits | middle) << bits | right)[
        middle != _SPACE_INDEX
    ]
    bigrams = trigrams >> bits << bits
    unigrams_and_end_bigrams = np.concatenate(
        [bigrams, trigrams[trigrams & symbol_mask == _SPACE_INDEX]]
    )
    unigrams_and_end_bigrams &= ~key_dtype.type(symbol_mask << 2 * bits)
    keys = np.sort(np.concatenate([trigrams, bigrams, unigrams_and_end_bigrams]))
    bounds = run_offsets(keys)
    keys = keys[bounds[:-1]]
    ngrams = sum(
        alphabet[keys >> i * bits & symbol_mask] << i * _CODE_POINT_BITS
        for i in range(3)
    )
    return (keys >> 3 * bits).astype(np.int64), ngrams, np.diff(bounds)


def _encode_characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the code point alphabet (0, space and the text's lowercased letters) and each character's index in it."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    lookup = np.bincount(code_points)
    unique_points = np.flatnonzero(lookup)
    normalised = [
        ord(character.lower()[0] if character.isalpha() else " ")
        for character in map(chr, unique_points)
    ]
    alphabet = np.unique([0, *normalised])
    lookup[unique_points] = np.searchsorted(alphabet, normalised)
    return alphabet, lookup[code_points]
