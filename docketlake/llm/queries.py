"""Operators with their production settings, each exposed as ``query(spark, data_dir)`` over a directory of tables.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text).
``repeated_passages`` and ``token_round_trip`` return SHA-256 digests in place of long outputs, for comparing runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from docketlake.llm import bpe, decontamination, importance, language, toxicity
from docketlake.llm.batches import text_or_empty
from docketlake.llm.chat_format import format_conversations
from docketlake.llm.near_duplicates import Similarity, near_duplicate_groups
from docketlake.llm.quality_rules import score_quality
from docketlake.llm.repeats import with_repeats_removed
from docketlake.llm.reply_trees import select_best_branches, turns_to_messages
from docketlake.llm.url_filter import RULE_FIELDS, apply_url_rules
from docketlake.llm.vocabulary import Vocabulary
from docketlake.operators.frames import with_join_hint, constant_table
from docketlake.session import configure
from docketlake.sources.filesystem import escape_glob

TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return configure(spark).read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load ``TOKENIZER_FILE`` from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% similarity over five-word shingles, and keep one per group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), Similarity(threshold=0.85)
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents that resemble those labelled good, using the fraction of good labels as the sampling rate."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_good = col("quality") == 1
    target = documents.join(
        with_join_hint(labels.filter(is_good).select("doc_id")), "doc_id", "left_semi"
    )
    log_ratios = importance.learn_log_ratios(target, documents)
    sample_rate = labels.agg(coalesce(avg(is_good.cast("int")), lit(1.0))).first()[0]
    return importance.resample(
        importance.with_log_weight(documents, log_ratios),
        round(sample_rate * documents.count()),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, returning each text and the sources of those passages."""
    return with_repeats_removed(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13 or more words that appear in an earlier document."""
    deduplicated = texts_without_repeats(spark, data_dir)
    normalized_text = trim(
        regexp_replace(text_or_empty(), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the assistant spans as its loss mask."""
    return format_conversations(
        select_best_branches(
            turns_to_messages(read_table(spark, data_dir, "conversations"))
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of its words changed."""
    documents = read_table(spark, data_dir, "documents")
    matches = decontamination.find_benchmark_items(
        documents, read_table(spark, data_dir, "benchmark")
    )
    flagged = decontamination.with_contamination(documents.select("doc_id"), matches)
    return flagged.select(
        "doc_id", "contaminated", "n_items", "nearest_item", "distance"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents to keep according to the quality rules, weighted by their learned accuracies."""
    scored = score_quality(read_table(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("objections", " ").alias("objections")
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality", failed_rules
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles learned from the training split."""
    documents = read_table(spark, data_dir, "documents")
    predicted = language.with_language(
        documents, language.learn_profiles(documents.filter(~_is_held_out()))
    )
    return predicted.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "recognised"
    )


def token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the token ids of each document."""
    encoded = bpe.with_token_ids(
        read_table(spark, data_dir, "documents"),
        load_production_vocabulary(tokenizer_dir),
    )
    return encoded.select("doc_id", "token_ids")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as token ids and decode them again."""
    encoded = bpe.with_round_trip(
        read_table(spark, data_dir, "documents"),
        load_production_vocabulary(tokenizer_dir),
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using models fitted on the labelled training split."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.learn_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = toxicity.with_toxicity(documents, model)
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the longest match for its URL in ``URL_RULES``."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"),
        constant_table(spark, URL_RULES, RULE_FIELDS),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def _is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout split, which is excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0
