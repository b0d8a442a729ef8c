import itertools
from collections import Counter

import pytest

from docketlake.llm.language import learn_profiles, with_language
from docketlake.operators.frames import constant_table
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns
from tests.support import to_multiset

SAMPLES = {
    "de": "Der Hund läuft über die Straße, und die Kinder spielen nicht mehr im großen Garten hinter dem Haus.",
    "en": "The dog runs over the street, and the children are no longer playing in the garden behind the house.",
    "ru": "Собака бежит через улицу, и дети больше не играют в большом саду за домом.",
}


def make_labelled_df(spark, rows):
    return constant_table(spark, rows, "lang string, text string")


def build_ngram_profile(text: str, size: int) -> dict[str, int]:
    counts = Counter()
    for is_word, letters in itertools.groupby(text, str.isalpha):
        if is_word:
            word = f" {''.join(letters).lower()} "
            for prev_char, char, next_char in zip(word, word[1:], word[2:]):
                counts.update(
                    [
                        f"\0{char}\0",
                        f"{prev_char}{char}\0",
                        prev_char + char + next_char,
                    ]
                )
            counts[f"\0{word[-2:]}"] += 1
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]
        )
    }


def reference_detect_language(text: str | None, size: int) -> tuple[str, float]:
    doc_profile = build_ngram_profile(text or "", size)
    if not doc_profile:
        return "und", 0
    distances = {}
    for lang, sample in SAMPLES.items():
        ranks = build_ngram_profile(sample, size)
        distances[lang] = sum(
            abs(ranks[ngram] - rank) if ngram in ranks else size
            for ngram, rank in doc_profile.items()
        )
    best_lang = min(distances, key=distances.get)
    return best_lang, pytest.approx(
        1 - distances[best_lang] / (size * len(doc_profile))
    )


@pytest.mark.parametrize("size", [20, 400])
def test_predictions_match_brute_force(spark, size):
    texts = [
        *EDGE_CASE_TEXTS,
        *SAMPLES.values(),
        "the garden",
        "DIE STRASSE",
        "дети",
        "the " * 100 + "Kinder " * 200_000,
    ]
    profiles = learn_profiles(
        make_labelled_df(
            spark, [*SAMPLES.items(), (None, "zzz"), ("xx", None), ("yy", "123")]
        ),
        size,
    )
    predictions_df = with_language(
        with_conflicting_columns(make_corpus(spark, texts), "score", "lang"), profiles
    ).sort("doc_id")
    assert [(row.lang_pred, row.score) for row in predictions_df.collect()] == [
        reference_detect_language(text, size) for text in texts
    ]


def test_rejects_unknown_scripts_and_breaks_ties_alphabetically(spark):
    profiles = learn_profiles(
        make_labelled_df(
            spark, [("us", SAMPLES["en"]), ("en", SAMPLES["en"]), ("en", SAMPLES["en"])]
        )
    )
    documents_df = make_corpus(
        spark, [(1, "the house"), (1, "the house"), (None, "κήπος"), (2, None)]
    )
    assert to_multiset(
        with_language(documents_df, profiles), "doc_id", "lang_pred", "recognised"
    ) == {
        (1, "en", True): 2,
        (None, "en", False): 1,
        (2, "und", False): 1,
    }


def test_handles_empty_input(spark):
    profiles = learn_profiles(make_labelled_df(spark, []))
    assert to_multiset(
        with_language(make_corpus(spark, ["text"]), profiles), "lang_pred", "score"
    ) == {("und", 0.0): 1}
    assert with_language(make_corpus(spark, []), profiles).collect() == []
