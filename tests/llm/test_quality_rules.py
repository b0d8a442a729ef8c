import random
import re
from collections import Counter

import numpy as np
import pytest

from docketlake.llm.label_model import LabelModel
from docketlake.llm.quality_rules import score_quality
from docketlake.llm.text_signals import with_signals
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    with_conflicting_columns,
    words_of,
)


def counts_of(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_prose(rng: random.Random, n_sentences: int) -> str:
    """Generate random sentences of ten words each."""
    words = [
        "".join(rng.choices("aeinorst", k=rng.randrange(2, 9)))
        for _ in range(10 * n_sentences)
    ]
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, len(words), 10)
    )


def test_text_signals_match_brute_force(spark):
    rng, fragments = random.Random(2), [
        "a ",
        "b ",
        "é#",
        "\n",
        "\n",
        " \n",
        "\r\n",
        "<漢>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(fragments, k=length))
            for length in [*range(60), 300_000]
        ),
    ]
    signals_df = with_signals(
        with_conflicting_columns(make_corpus(spark, texts), "n_words")
    ).sort("doc_id")
    actual = signals_df.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    assert list(map(tuple, actual)) == list(map(counts_of, texts))


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracies = [0.95, 0.85, 0.7, 0.5, 0.2]
    coverage = [0.3, 0.9, 0.6, 1, 0.8]
    true_labels = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((100_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((100_000, 5)) < coverage)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.015
    )


def test_posterior_overrides_one_negative_vote_but_not_base_checks(spark):
    rng = random.Random(4)
    cases = {
        "refrain": generate_prose(rng, 20) + "\nagain" * 3,
        "shouting": generate_prose(rng, 20).upper().replace(" ", "!! "),
        "menu": generate_prose(rng, 20).replace(" ", " | "),
        "fifty words": generate_prose(rng, 5),
        "forty-nine words": generate_prose(rng, 5).rpartition(" ")[0],
        "said twice": " ".join([generate_prose(rng, 10)] * 2),
        "null": None,
    }
    background_docs = [(None, generate_prose(rng, 8)) for _ in range(60)] * 2
    documents_df = with_conflicting_columns(
        make_corpus(spark, [*cases.values(), *background_docs]),
        "quality",
        "kept",
        "count",
    )
    scored_rows = score_quality(documents_df).collect()
    rows_by_case = {
        list(cases)[row.doc_id]: row for row in scored_rows if row.doc_id is not None
    }
    assert {name for name, row in rows_by_case.items() if row.kept} == {
        "refrain",
        "fifty words",
    }
    assert {name for name, row in rows_by_case.items() if row.base_failed} == {
        "forty-nine words",
        "said twice",
        "null",
    }
    assert rows_by_case["refrain"].objections == ["duplicate_lines"]
    assert sum(row.kept for row in scored_rows) == 122


def test_empty_input_returns_no_rows(spark):
    assert score_quality(make_corpus(spark, [])).collect() == []
