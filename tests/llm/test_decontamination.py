import random

from hypothesis import given, settings
from hypothesis import strategies as st

from docketlake.llm.decontamination import (
    find_benchmark_items,
    find_nearest_passage,
    with_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import to_multiset


def items(spark, texts):
    return make_corpus(spark, texts).withColumnRenamed("doc_id", "item_id")


def reference_fuzzy_match(pattern: list, text: list) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    candidates = [(len(pattern), 0)]
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        candidates.append((column[-1], end))
    return min(candidates)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_nearest_passage(pattern, text) == reference_fuzzy_match(pattern, text)


def test_search_matches_brute_force_across_multiple_blocks(spark):
    rng = random.Random(5)
    questions = [
        generate_random_words(rng, length, 6)
        for length in (3, 5, 9, 10, 14, 15, 24, 40, 70)
    ]
    texts = [
        generate_random_words(rng, rng.randrange(12), 6)
        + apply_random_edits(rng, question, num_edits)
        + generate_random_words(rng, rng.randrange(3), 6)
        for question in questions
        for num_edits in [*range(len(question) // 5 + 3)] * 2
    ]
    expected = {
        (doc_id, item_id, len(question), *best_match): 1
        for doc_id, text in enumerate(texts)
        for item_id, question in enumerate(questions)
        if (best_match := reference_fuzzy_match(question, text))[0]
        <= len(question) // 5
    }
    documents_df = make_corpus(spark, list(map(" ".join, texts)))
    benchmark_df = items(spark, list(map(" ".join, questions)))
    assert (
        to_multiset(find_benchmark_items(documents_df, benchmark_df, block_bytes=200))
        == expected
    )


def test_handles_edge_cases_and_flags_contamination_at_end_of_long_text(spark):
    question = "Which river flows through the old town of Évora?"
    long_text = (
        " ".join(generate_random_words(random.Random(1), 200_000))
        + " WHICH river—flows\nthrough an old town of ÉVORA"
    )
    partial_rows = [(30, "which river flows through"), (31, "the old town of Évora")]
    documents_df = make_corpus(
        spark,
        [
            *EDGE_CASE_TEXTS,
            (20, long_text),
            (21, question),
            (21, question),
            (None, question),
            *partial_rows,
        ],
    )
    documents_df = with_conflicting_columns(
        documents_df, "item_id", "distance", "contaminated"
    )
    benchmark_df = items(
        spark, [None, "", "?!", (8, question), (8, question), (7, question)]
    )
    matches_df = find_benchmark_items(documents_df, benchmark_df)
    flagged_df = with_contamination(documents_df, matches_df)
    assert to_multiset(
        flagged_df.filter("contaminated"),
        "doc_id",
        "n_items",
        "nearest_item",
        "distance",
    ) == {
        (20, 2, 7, 1): 1,
        (21, 2, 7, 0): 2,
        (None, 2, 7, 0): 1,
    }
    assert to_multiset(
        flagged_df.filter("NOT contaminated"), "n_items", "distance"
    ) == {(0, None): len(EDGE_CASE_TEXTS) + 2}


def test_empty_input_returns_no_matches(spark):
    assert (
        find_benchmark_items(make_corpus(spark, ["a"]), items(spark, [])).collect()
        == []
    )
    assert (
        find_benchmark_items(make_corpus(spark, []), items(spark, ["a"])).collect()
        == []
    )
