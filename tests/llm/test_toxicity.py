import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from docketlake.llm.toxicity import learn_toxicity, with_toxicity
from docketlake.llm.words import Words
from docketlake.operators.frames import constant_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import pairs

# Synthetic placeholders for toxic words.
INSULTS = ["grobnik", "snarfle", "vexwit"]


def make_labels_df(spark, rows):
    return constant_table(spark, rows, "doc_id long, toxic int")


def text(rng: random.Random, is_toxic: bool, length: int = 80) -> str:
    words = generate_random_words(rng, length, 800) + rng.choices(
        INSULTS, k=is_toxic * length // 30
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(300)]
    documents_df = make_corpus(
        spark,
        [
            *(text(rng, toxic) for _, toxic in labels),
            None,
            "unlabelled",
            (None, "no id"),
        ],
    )
    edge_case_labels = [(300, 1), (301, None), (None, 1), labels[0]]
    return learn_toxicity(
        with_conflicting_columns(documents_df, "toxic", "digest"),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(7)
    texts = [
        text(rng, doc_id % 2, length)
        for doc_id, length in enumerate([30, 30, 80, 80, 500, 500] * 15 + [100_000] * 2)
    ]
    scored_df = with_toxicity(
        make_corpus(spark, [*texts, "w1 w2", "You GROBNIKS and a Snarfle!"]), model
    )
    assert (
        scored_df.filter((col("score") >= 0.5) != (col("doc_id") % 2 == 1))
        .select("doc_id", "score")
        .collect()
        == []
    )


def test_conditional_probabilities_sum_to_one_for_both_models(model):
    start_of_text, unknown_word = 0, 12345
    vocabulary = np.append(model.words[model.words != start_of_text], unknown_word)
    for context in (start_of_text, unknown_word, *model.words[::100]):
        assert model.probabilities(np.full(len(vocabulary), context), vocabulary).sum(
            axis=0
        ) == pytest.approx([1, 1], abs=1e-5)


def test_both_models_reduce_to_kneser_ney_without_markers(spark):
    model = learn_toxicity(
        make_corpus(spark, ["a b", "a b c", "c b", "a c"]),
        make_labels_df(spark, enumerate([0, 1, 1, 0])),
    )
    a_hash, b_hash = Words([b"a b"]).hashes().view(np.int64)
    # "a" is followed by "b" twice and "c" once. "b" ends two of the six distinct bigrams.
    expected = (2 - 0.75) / 3 + 0.75 * 2 / 3 * (2 - 0.75) / 6
    assert model.probabilities(np.array([a_hash]), np.array([b_hash]))[
        0
    ] == pytest.approx([expected] * 2, rel=5e-3)


def test_scores_edge_case_texts(spark, model):
    scores = pairs(
        with_toxicity(
            with_conflicting_columns(make_corpus(spark, EDGE_CASE_TEXTS), "score"),
            model,
        ),
        "doc_id",
        "score",
    )
    assert scores[0] == scores[1] == scores[2] == 0
    assert all(0 <= score < 0.5 for score in scores.values())
    assert with_toxicity(make_corpus(spark, []), model).collect() == []


def test_sample_bytes_limits_model_size(spark):
    rng = random.Random(8)
    documents_df = make_corpus(
        spark, [" ".join(generate_random_words(rng, 10)) for _ in range(400)]
    )
    model = learn_toxicity(
        documents_df,
        make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(400)]),
        sample_bytes=1000,
    )
    assert 100 < len(model.pairs) <= 140


def test_predicts_non_toxic_without_training_labels(spark):
    documents_df = make_corpus(spark, INSULTS)
    assert (
        with_toxicity(
            documents_df, learn_toxicity(documents_df, make_labels_df(spark, []))
        )
        .filter("score < 0.5")
        .count()
        == 3
    )
