"""Select raw documents that resemble a target corpus using importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's weight
is its target-to-raw likelihood ratio. Adding Gumbel noise to the log weights and taking the top k
samples k documents without replacement, with probability proportional to weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, shiftrightunsigned, xxhash64

from docketlake.llm.arrays import segment_sums
from docketlake.llm.batches import (
    Columns,
    as_bytes,
    map_batches,
    slices,
    text_or_empty,
    with_computed_columns,
)
from docketlake.llm.words import Words, window_hashes
from docketlake.operators.frames import materialize_salted
from docketlake.operators.ranking import with_position

BUCKETS = 10_000


def count_features(documents: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Count features per hash bucket across all texts. Case and punctuation are preserved as quality signals."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        counts = np.zeros(buckets + 1, np.int64)
        for chunk in slices(batch["text"]):
            counts += np.bincount(
                _hash_features(Words(as_bytes(batch["text"][chunk])), buckets).ravel(),
                minlength=len(counts),
            )
        nonzero_buckets = np.flatnonzero(counts[:buckets])
        yield {"bucket": nonzero_buckets, "uses": counts[nonzero_buckets]}

    partial_counts = map_batches(
        documents.select(text_or_empty()), count_batch, "bucket long, uses long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def learn_log_ratios(
    target: DataFrame, raw: DataFrame, buckets: int = BUCKETS
) -> np.ndarray:
    """Return each bucket's log probability in ``target`` minus its log probability in ``raw``.

    The raw model uses add-one smoothing. The target model gets the same total pseudocount, distributed
    according to the raw model, so log ratios shrink towards 0 for a small target and are 0 for an empty one.
    """
    raw_counts = count_features(raw, buckets)
    target_counts = count_features(target, buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    target_probs = (target_counts + buckets * raw_probs) / (
        target_counts.sum() + buckets
    )
    return np.log(target_probs / raw_probs)


def with_log_weight(documents: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add the ``log_weight`` of each ``text``, or 0 if the text is null or has no words.

    Texts are never truncated, and duplicate rows are each scored. An existing ``log_weight`` column is
    overwritten, and empty input returns no rows.
    """
    padded_ratios = np.append(log_ratios, 0.0)

    def compute_log_weights(texts: pa.Array) -> Columns:
        words = Words(as_bytes(texts))
        return {
            "log_weight": segment_sums(
                padded_ratios[_hash_features(words, len(log_ratios))].sum(axis=0),
                words.bounds,
            )
        }

    return with_computed_columns(
        documents, text_or_empty(), compute_log_weights, "log_weight double"
    )


def resample(weighted: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Return each row's ``doc_id``, ``log_weight`` and ``draw`` rank, flagging the top ``sample_size`` as ``kept``.

    The noise depends only on the seed and the id, so the sample is deterministic across reruns and task
    retries. Rows with the same id, including null, get the same noise but distinct ranks. Ties go to the
    lower id, and salting spreads the ranking of identical rows across tasks.
    Other input columns are ignored. If there are fewer than ``sample_size`` rows, all are kept, and empty
    input returns no rows.
    """
    keys = weighted.select(
        "doc_id", "log_weight", (col("log_weight") + _gumbel_noise(seed)).alias("key")
    )
    ranked = with_position(
        materialize_salted(keys, "salt"),
        [desc("key"), "doc_id", desc("log_weight"), "salt"],
    )
    ranked = ranked.select("doc_id", "log_weight", col("position").alias("draw"))
    return ranked.withColumn("kept", col("draw") <= sample_size)


def _gumbel_noise(seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2.0**52
    return -log(-log(uniform))


def _hash_features(words: Words, buckets: int) -> np.ndarray:
    """Return the hash buckets of the unigram and the bigram starting at each word.

    The last word of a text starts no bigram, so that entry is set to the sentinel value ``buckets``.
    """
    hashes = words.hashes()
    features = (
        (np.stack([hashes, window_hashes(hashes, 2)]) >> 32) * buckets >> 32
    ).view(np.int64)
    features[1, words.bounds[1:][words.counts > 0] - 1] = buckets
    return features
