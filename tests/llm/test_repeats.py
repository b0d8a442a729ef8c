import random

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from docketlake.llm.repeats import with_repeats_removed
from docketlake.operators.frames import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_random_words,
    get_physical_plan,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset


def reference_remove_repeats(texts: list, window_size: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        windows = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        removed_positions = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
        seen.update(windows)
    return deduplicated


@pytest.mark.parametrize("size", [13, 4, 1])
def test_repeat_removal_matches_brute_force(spark, size):
    rng = random.Random(size)
    source_words = generate_random_words(rng, 30_000)
    texts = [*EDGE_CASE_TEXTS, " ".join(source_words), *EDGE_CASE_TEXTS]
    for start in range(0, 29_900, 211):
        passage = source_words[
            start : start + rng.choice([size - 1, size, size + 1, 60])
        ]
        texts.append(
            " ".join(
                generate_random_words(rng, rng.randrange(9))
                + passage
                + generate_random_words(rng, rng.randrange(3))
            )
        )
    # With a two-word vocabulary, nearly every block is an anchor but most match extensions fail.
    texts += [
        "\n".join(generate_random_words(rng, rng.randrange(60), 2)) for _ in range(150)
    ]
    deduplicated_rows = (
        with_repeats_removed(make_corpus(spark, texts), size, bundle_bytes=20_000)
        .sort("doc_id")
        .collect()
    )
    assert [
        words_of(row.text) for row in deduplicated_rows
    ] == reference_remove_repeats(texts, size)
    for row, text in zip(deduplicated_rows, texts):
        assert (
            row.n_words
            == len(words_of(text))
            == row.n_removed + len(words_of(row.text))
        )
        assert row.n_removed == sum(
            repeat.end_word - repeat.first_word for repeat in row.repeats
        )
        assert row.n_removed or row.text == text


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    rows = [(-4, "a b c d e"), (6, "x\ty a  b\nc d e\n\nz "), (7, "A b c q c d e")]
    deduplicated_df = with_repeats_removed(
        with_conflicting_columns(
            make_corpus(spark, rows), "row", "bundle", "n_words", "a.b"
        ),
        3,
    )
    assert [
        (row.text, row.n_words, row.repeats, row.row)
        for row in deduplicated_df.sort("doc_id").collect()
    ] == [
        ("a b c d e", 5, [], "mine"),
        ("x\ty z ", 8, [(2, 7, -4)], "mine"),
        ("A b c q ", 7, [(4, 7, -4)], "mine"),
    ]


def test_equal_or_null_ids_do_not_count_as_earlier_occurrences(spark):
    rows = [
        (None, "p q r"),
        (1, "a b a b"),
        (1, "a b a b"),
        (None, "a b"),
        (2, "p q r"),
        (3, "b a"),
    ]
    deduplicated_df = with_repeats_removed(make_corpus(spark, rows), 2)
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        make_corpus(spark, [*rows[:-1], (3, "")])
    )


def test_heavily_duplicated_rows_are_searched_once_and_all_returned(spark):
    rare_rows = [(1, "a b c"), (3, "x y z"), (3, "x y z")]
    frequent_rows = [(2, "a b x y"), (None, "a b"), (None, None), (None, "")]
    documents_df = make_corpus(spark, rare_rows + frequent_rows * 500).withColumn(
        "place", monotonically_increasing_id()
    )
    deduplicated_df = with_repeats_removed(
        materialize(documents_df), 2, bundle_bytes=2000
    )
    expected = [(1, "a b c"), (3, "z"), (3, "z")] + [
        (2, "x y"),
        *frequent_rows[1:],
    ] * 500
    assert [
        (row.doc_id, row.text)
        for row in sorted(deduplicated_df.collect(), key=lambda row: row.place)
    ] == expected
    assert "LeftAnti" in get_physical_plan(deduplicated_df)


def test_columns_of_any_type_pass_through(spark):
    extra_exprs = "NULL AS nothing; map(1, array(2.5)) AS nested; timestamp'2024-03-10 01:30' AS at; struct(1 AS a) AS pair"
    documents_df = make_corpus(spark, ["a b", None]).selectExpr(
        "*", *extra_exprs.split("; ")
    )
    deduplicated_df = with_repeats_removed(documents_df).select(*documents_df.columns)
    assert (deduplicated_df.dtypes, deduplicated_df.sort("doc_id").collect()) == (
        documents_df.dtypes,
        documents_df.collect(),
    )


def test_texts_are_shuffled_once(spark):
    deduplicated_df = with_repeats_removed(make_corpus(spark, ["a b c", "a b c"]), 2)
    deduplicated_df.collect()
    assert (
        get_physical_plan(deduplicated_df)
        .partition("== Initial Plan ==")[0]
        .count("ReusedExchange")
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert with_repeats_removed(make_corpus(spark, [])).collect() == []
