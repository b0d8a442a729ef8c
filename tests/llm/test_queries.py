"""Test queries on the supplied tables against reference SQL where possible, otherwise against labels."""

import hashlib
import os

import pytest
from pyspark.sql.functions import avg, expr
from tokenizers import Tokenizer

from docketlake.llm import queries
from tests.support import (
    assert_matches_reference_sql,
    to_multiset,
    connect_duckdb,
    values,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def compute_match_rate(df, condition: str) -> float:
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


def join_quality_labels(df, data_dir):
    labels_df = queries.read_table(df.sparkSession, data_dir, "labels")
    return df.join(labels_df.withColumnRenamed("quality", "is_good"), "doc_id")


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.repeated_passages, queries.url_verdicts]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_reference_sql(query(spark, data_dir), query.__name__, data_dir)


def test_quality_verdicts_match_reference_counts_and_labels(spark, data_dir):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_reference_sql(
        verdicts_df.drop("kept", "quality", "objections"),
        "quality_base_counts",
        data_dir,
    )
    assert (
        compute_match_rate(
            join_quality_labels(verdicts_df.filter("NOT base_failed"), data_dir),
            "kept = (is_good = 1)",
        )
        > 0.98
    )


def test_importance_sample_matches_quality_labels(spark, data_dir):
    assert (
        compute_match_rate(
            join_quality_labels(queries.importance_sample(spark, data_dir), data_dir),
            "kept = (is_good = 1)",
        )
        > 0.93
    )


def test_language_predictions_match_held_out_labels(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert compute_match_rate(held_out_df, "lang_pred = lang") > 0.98


def test_toxicity_predictions_match_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = join_quality_labels(
        queries.toxicity_scores(spark, data_dir).filter("held_out"), data_dir
    )
    assert (
        compute_match_rate(
            held_out_df.filter("toxic = 1 OR predicted = 1"), "toxic = predicted"
        )
        > 0.85
    )


def test_contamination_flags_match_benchmark_substring_search(spark, data_dir):
    reference_sql = "SELECT DISTINCT doc_id FROM documents d, benchmark b WHERE contains(lower(d.text), lower(b.text))"
    flagged_df = queries.benchmark_contamination(spark, data_dir).filter("contaminated")
    assert values(flagged_df, "doc_id") == sorted(
        doc_id for (doc_id,) in connect_duckdb(data_dir).sql(reference_sql).fetchall()
    )


def test_token_digests_match_reference_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = {}
    for doc_id, text in (
        connect_duckdb(data_dir)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents")
        .fetchall()
    ):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = (
            " ".join(map(str, token_ids)),
            tokenizer.decode(token_ids, skip_special_tokens=False),
        )
        expected[
            doc_id,
            len(token_ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs),
        ] = 1
    assert to_multiset(queries.token_round_trip(spark, data_dir)) == expected
