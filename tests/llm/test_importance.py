import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, log, spark_partition_id

from docketlake.llm.importance import learn_log_ratios, resample, with_log_weight
from docketlake.session import settings_in_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, values


def extract_ngram_features(text: str | None) -> list:
    words = words_of(text)
    return [*words, *zip(words, words[1:])]


def test_weights_match_unhashed_models(spark):
    target_texts = ["the court heard the case", "the case was closed", None]
    num_buckets = 200_000
    raw_texts = [
        *target_texts,
        *EDGE_CASE_TEXTS,
        "BUY NOW BUY NOW",
        "BUY NOW BUY NOW",
        "the case " * 100_000 + "NOW",
    ]
    target_counts, raw_counts = (
        Counter(feature for text in texts for feature in extract_ngram_features(text))
        for texts in (target_texts, raw_texts)
    )
    raw_model = {
        feature: (count + 1) / (raw_counts.total() + num_buckets)
        for feature, count in raw_counts.items()
    }
    ratios = {
        feature: (target_counts[feature] + num_buckets * raw_prob)
        / (target_counts.total() + num_buckets)
        / raw_prob
        for feature, raw_prob in raw_model.items()
    }
    documents_df = with_conflicting_columns(
        make_corpus(spark, raw_texts), "log_weight", "bucket"
    )
    weighted_df = with_log_weight(
        documents_df,
        learn_log_ratios(make_corpus(spark, target_texts), documents_df, num_buckets),
    )
    expected = [
        sum(math.log(ratios[feature]) for feature in extract_ngram_features(text))
        for text in raw_texts
    ]
    assert [
        row.log_weight for row in weighted_df.sort("doc_id").collect()
    ] == pytest.approx(expected)


def test_samples_documents_in_proportion_to_weight(spark):
    weighted_df = (
        spark.range(40_000)
        .toDF("doc_id")
        .withColumn("log_weight", log(col("doc_id") % 2 * 2 + 1))
    )
    sampled_ids = values(resample(weighted_df, 1000).filter("kept"), "doc_id")
    assert len(sampled_ids) == 1000
    assert sum(doc_id % 2 for doc_id in sampled_ids) == pytest.approx(750, abs=45)
    assert (
        values(resample(weighted_df.repartition(3), 1000).filter("kept"), "doc_id")
        == sampled_ids
    )
    assert (
        values(resample(weighted_df, 1000, seed=1).filter("kept"), "doc_id")
        != sampled_ids
    )


def test_tied_rows_get_distinct_ranks(spark):
    weighted_df = with_log_weight(
        with_conflicting_columns(
            make_corpus(spark, [(None, None)] * 4), "key", "position"
        ),
        np.zeros(8),
    )
    assert to_multiset(resample(weighted_df, 3), "draw", "kept") == {
        (1, True): 1,
        (2, True): 1,
        (3, True): 1,
        (4, False): 1,
    }


def test_duplicate_rows_are_ranked_across_multiple_partitions(spark):
    weighted_df = spark.range(4000).selectExpr("7L AS doc_id", "0D AS log_weight")
    with settings_in_force(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_rows = (
            resample(weighted_df, 10).withColumn("task", spark_partition_id()).collect()
        )
    assert sorted(row.draw for row in ranked_rows) == list(range(1, 4001))
    assert len({row.task for row in ranked_rows}) >= 3


def test_handles_empty_input(spark):
    log_ratios = learn_log_ratios(make_corpus(spark, []), make_corpus(spark, ["a b"]))
    assert np.allclose(log_ratios, 0)
    assert (
        resample(with_log_weight(make_corpus(spark, []), log_ratios), 5).collect() == []
    )
