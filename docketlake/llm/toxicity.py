"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic text and one for ordinary text.

Toxic texts consist mostly of ordinary words, so independently trained models would disagree on every
rare word due to sampling noise. Both models therefore share the same counts, each split between the classes.
A term inherits the split of its backoff level (bigram -> word -> stem -> corpus) unless its own
counts show that it is a toxicity marker. With s the class's share of a count and D the discount:

    P(word | context) ~ s(context, word) * (doc_frequency - D) + s(all) * D * followers(context) * P(word)
    P(word)           ~ s(word) * (contexts(word) - D)

The mass discounted from the unigrams is assigned to out-of-vocabulary words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    exp,
    lit,
    log1p,
    octet_length,
    xxhash64,
)

from docketlake.llm.arrays import lookup_indices, run_offsets, splitmix64, segment_sums
from docketlake.llm.batches import (
    Columns,
    map_batches,
    slices,
    text_or_empty,
    with_computed_columns,
)
from docketlake.llm.words import Words
from docketlake.operators.frames import (
    materialize,
    materialize_measured,
    with_group_aggregates,
)
from docketlake.operators.ranking import with_running_total
from docketlake.session import temporary_scratch

SAMPLE_BYTES = 16 << 20
DISCOUNT = 0.75
STEM_BYTES = 5
# A marker's likelihood ratio (toxic to ordinary text), and the prior odds that a term is a marker.
MARKER_ODDS = 30
MARKER_RARITY = 1e-3
# The log-likelihood margin, in nats per word, that yields a score of 0.73.
MARGIN_SCALE = 0.02

# Per-row overhead charged against the sample's byte budget. This bounds the number of sampled texts.
_ROW_BYTES = 64
_START_OF_TEXT = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters of both models. Each matrix has an ordinary and a toxic column, and a final row for unseen keys."""

    log_prior_odds: float
    words: np.ndarray
    word_probabilities: np.ndarray
    backoff_masses: np.ndarray
    context_masses: np.ndarray
    pairs: np.ndarray
    pair_masses: np.ndarray

    def probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return P(word | context) for each class, given hashed contexts and words."""
        context_idx = lookup_indices(self.words, contexts)
        word_idx = lookup_indices(self.words, words)
        bigram_masses = self.pair_masses[
            lookup_indices(self.pairs, contexts ^ words << 1)
        ]
        return (
            bigram_masses
            + self.backoff_masses[context_idx] * self.word_probabilities[word_idx]
        ) / self.context_masses[context_idx]


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> ToxicityModel:
    """Fit the models to the documents whose ``doc_id`` has a non-null ``toxic`` (0 or 1) in ``labels``.

    Each class is trained on its distinct texts, sampled by hash up to ``sample_bytes`` plus one text. This bounds
    the size of the model, which stores every sampled word and bigram. Without labels, nothing is classified as toxic.
    Null texts are treated as empty, and a text with both labels counts in both classes.
    """
    with temporary_scratch(documents.sparkSession):
        sample, log_prior_odds = _draw_sample(documents, labels, sample_bytes)
        occurrences = map_batches(
            sample,
            _extract_distinct_bigrams,
            "context long, word long, stem long, toxic int",
        )
        bigrams, totals = materialize_measured(
            occurrences.groupBy("context", "word", "stem").agg(
                F.count("*").alias("count"), F.sum("toxic").alias("toxic")
            ),
            count=F.count("*"),
            toxic=F.sum(col("toxic") / col("count")),
        )
        overall_share = ((totals["toxic"] or 0) + 0.5) / (totals["count"] + 1)
        unigrams = materialize(_continuation_counts(bigrams, overall_share))
        bigram_shares = bigrams.join(
            unigrams.select("word", "share"), "word"
        ).withColumn("share", _toxic_share(col("share")))
        return _build_model(
            materialize(bigram_shares), unigrams, overall_share, log_prior_odds
        )


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the per-word ``ordinary_log_likelihood`` and ``toxic_log_likelihood``, and a ``score`` from 0 to 1.

    The score is a logistic function of their difference, adjusted for the class prior odds, so it exceeds
    0.5 when toxic is the more likely class. Words are lowercased and stripped of punctuation. Texts
    that are null or contain no words get log-likelihoods and a score of 0. Texts are never truncated,
    and duplicate rows are each scored. Existing columns with the output names are overwritten, and
    empty input produces empty output.
    """
    broadcast_params = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> Columns:
        return _score_texts(ToxicityModel(**broadcast_params.value), texts)

    output_fields = (
        "ordinary_log_likelihood double, toxic_log_likelihood double, score double"
    )
    return with_computed_columns(documents, text_or_empty(), score_batch, output_fields)


def _score_texts(model: ToxicityModel, texts: pa.Array) -> Columns:
    words = Words.folded(texts)
    lengths = np.maximum(words.counts, 1)
    ordinary, toxic = (
        segment_sums(
            np.log(model.probabilities(*_contexts_and_words(words))), words.bounds
        ).T
        / lengths
    )
    margin = toxic - ordinary + model.log_prior_odds / lengths
    score = np.where(
        words.counts > 0, np.exp(-np.logaddexp(0, -margin / MARGIN_SCALE)), 0
    )
    return {
        "ordinary_log_likelihood": ordinary,
        "toxic_log_likelihood": toxic,
        "score": score,
    }


def _contexts_and_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    hashes = words.hashes().view(np.int64)
    contexts = np.roll(hashes, 1)
    contexts[words.bounds[:-1][words.counts > 0]] = _START_OF_TEXT
    return contexts, hashes


def _draw_sample(
    documents: DataFrame, labels: DataFrame, sample_bytes: int
) -> tuple[DataFrame, float]:
    """Return the training sample (``text``, ``toxic``) and the log prior odds over all distinct labelled texts."""
    texts = documents.select("doc_id", text_or_empty()).withColumn(
        "digest", xxhash64("text")
    )
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").cast("int")
    ).dropna()
    sizes = texts.select(
        "doc_id", "digest", (octet_length("text") + _ROW_BYTES).alias("bytes")
    )
    labelled = sizes.join(valid_labels, "doc_id")
    deduplicated, class_counts = materialize_measured(
        labelled.groupBy("toxic", "digest", "bytes").agg(
            F.min("doc_id").alias("doc_id")
        ),
        toxic=count_if(col("toxic") == 1),
        ordinary=count_if(col("toxic") == 0),
    )
    running_totals = with_running_total(
        deduplicated, ["digest"], col("bytes"), ["toxic"]
    )
    sampled_ids = running_totals.filter(col("total_before") < sample_bytes).select(
        "doc_id", "digest", "toxic"
    )
    sample = (
        texts.join(broadcast(sampled_ids), ["doc_id", "digest"])
        .select("text", "toxic")
        .distinct()
    )
    return sample, math.log(
        (class_counts["toxic"] + 1) / (class_counts["ordinary"] + 2)
    )


def _extract_distinct_bigrams(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each text's distinct bigrams, so that repetition within a single text cannot create a marker."""
    for chunk in slices(batch["text"]):
        words = Words.folded(batch["text"][chunk])
        contexts, hashes = _contexts_and_words(words)
        dedup_keys = contexts ^ hashes << 1 ^ splitmix64(words.owners()).view(np.int64)
        order = np.argsort(dedup_keys)
        unique_idx = order[run_offsets(dedup_keys[order])[:-1]]
        yield {
            "context": contexts[unique_idx],
            "word": hashes[unique_idx],
            "stem": words.hashes(STEM_BYTES).view(np.int64)[unique_idx],
            "toxic": words.per_word(batch["toxic"][chunk].to_numpy())[unique_idx],
        }


def _continuation_counts(bigrams: DataFrame, overall_share: float) -> DataFrame:
    """Return each ``word`` with the ``count`` of its distinct contexts and the toxic ``share`` of that count."""
    unigrams = bigrams.groupBy("word", "stem").agg(
        F.count("*").alias("count"), F.sum(col("toxic") / col("count")).alias("toxic")
    )
    stem_share = _toxic_share(lit(overall_share), F.sum("toxic"), F.sum("count")).alias(
        "of_stem"
    )
    return with_group_aggregates(unigrams, ["stem"], stem_share).withColumn(
        "share", _toxic_share(col("of_stem"))
    )


def _toxic_share(
    prior_share: Column, toxic: Column | None = None, count: Column | None = None
) -> Column:
    """Interpolate from the prior share to the observed one, weighted by the probability that the term is a marker."""
    toxic, count = (col("toxic"), col("count")) if count is None else (toxic, count)
    log_likelihood_ratio = toxic * math.log(MARKER_ODDS) - count * log1p(
        prior_share * (MARKER_ODDS - 1)
    )
    marker_probability = 1 / (1 + exp(-log_likelihood_ratio) / MARKER_RARITY)
    return prior_share + marker_probability * (
        (toxic + prior_share) / (count + 1) - prior_share
    )


def _build_model(
    bigrams: DataFrame, unigrams: DataFrame, overall_share: float, log_prior_odds: float
) -> ToxicityModel:
    """Discount the counts, split them by class and collect them as sorted arrays."""
    discounted = col("count") - DISCOUNT
    class_shares = np.array([1 - overall_share, overall_share])
    masses = {
        "ordinary": (discounted * (1 - col("share"))).cast("float"),
        "toxic": (discounted * col("share")).cast("float"),
    }
    bigrams = bigrams.withColumns(masses)
    unigrams = unigrams.withColumns(masses)
    contexts = bigrams.groupBy(col("context").alias("word")).agg(
        *[F.sum(name).alias(f"before_{name}") for name in masses],
        F.count("*").alias("followers"),
    )
    word_keys, word_stats = _collect_sorted_arrays(
        unigrams.select("word", *masses).join(contexts, "word", "full").fillna(0)
    )
    bigram_keys, bigram_masses = _collect_sorted_arrays(
        bigrams.selectExpr("context ^ shiftleft(word, 1) AS pair", *masses)
    )
    word_masses, observed_masses, follower_counts = np.hsplit(
        word_stats.astype(np.float64), [2, 4]
    )
    word_masses[-1] = (
        class_shares * DISCOUNT * max(np.count_nonzero(word_masses.any(axis=1)), 1)
    )
    # A context with no observed followers assigns all of its mass to the backoff distribution.
    backoff_masses = class_shares * DISCOUNT * np.maximum(follower_counts, 1)
    return ToxicityModel(
        log_prior_odds,
        word_keys,
        word_masses / word_masses.sum(axis=0),
        backoff_masses,
        observed_masses + backoff_masses,
        bigram_keys,
        bigram_masses,
    )


def _collect_sorted_arrays(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the first column as sorted keys, and the others as an aligned matrix with a trailing row of zeros.

    Rows are packed as binary and fetched one partition at a time, so the driver holds only one copy in memory.
    """

    def pack_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        keys, *values = (column.to_numpy() for column in batch.columns)
        yield {
            "keys": [keys.tobytes()],
            "values": [np.stack(values, axis=1).astype(np.float32).tobytes()],
        }

    keys, values, width = bytearray(), bytearray(), len(df.columns) - 1
    for row in map_batches(
        df.sort(df.columns[0]), pack_batch, "keys binary, values binary"
    ).toLocalIterator():
        keys += row["keys"]
        values += row["values"]
    values += np.zeros(width, np.float32).tobytes()
    return np.frombuffer(keys, np.int64), np.frombuffer(values, np.float32).reshape(
        -1, width
    )
