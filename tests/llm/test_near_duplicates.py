import itertools
import random

import numpy as np
import pytest

from docketlake.llm import hyperminhash, near_duplicates
from docketlake.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    generate_random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset


def reference_near_duplicates(texts: list, threshold_pct: int) -> list[tuple]:
    tokenized = [words_of((text or "").encode().lower().decode()) for text in texts]
    shingles = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in tokenized
    ]
    components = list(range(len(shingles)))
    for a, b in itertools.combinations(range(len(shingles)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((components[a], components[b]))
            components = [low if label == high else label for label in components]
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in range(len(shingles))
    ]


def generate_near_duplicate_texts() -> list:
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Two Words", "two  words", "É", "é"]
    for length in (30, 60, 120, 120, 400):
        base_doc = generate_random_words(rng, length)
        texts += [
            " ".join(apply_random_edits(rng, base_doc, rng.randrange(4)))
            for _ in range(25)
        ]
    revision = generate_random_words(rng, 100)
    for _ in range(25):
        texts.append(" ".join(revision := apply_random_edits(rng, revision, 1)))
    boilerplate = generate_random_words(rng, 60)
    texts += [
        " ".join(boilerplate + generate_random_words(rng, rng.randrange(3, 20)))
        for _ in range(40)
    ]
    # Sharing 17 of 20 shingles exactly meets the 0.85 Jaccard threshold; 16 of 19 falls just below it.
    for length in (24, 23):
        words = generate_random_words(rng, length)
        texts += [" ".join(words), " ".join(words[:-3])]
    long_doc = generate_random_words(rng, 20_000)
    texts += [
        " ".join(long_doc),
        " ".join(apply_random_edits(rng, long_doc, 50)),
        " ".join(long_doc[:15_000] + generate_random_words(rng, 5000)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_bytes", [4 << 20, 4000], ids=["roomy", "crowded"])
def test_groups_match_brute_force(spark, block_bytes):
    texts = generate_near_duplicate_texts()
    groups_df = near_duplicate_groups(
        make_corpus(spark, texts), Similarity(0.85), block_bytes=block_bytes
    )
    assert sorted(map(tuple, groups_df.collect())) == reference_near_duplicates(
        texts, 85
    )


def test_verification_is_linear_for_large_cluster_and_shared_boilerplate(
    spark, monkeypatch
):
    rng = random.Random(11)
    original = generate_random_words(rng, 150)
    boilerplate = generate_random_words(rng, 100)
    texts = [" ".join(original), " ".join(boilerplate)]
    for _ in range(400):
        replacements = dict(
            zip(
                rng.sample(range(150), rng.randint(1, 4)), generate_random_words(rng, 4)
            )
        )
        texts.append(
            " ".join(
                replacements.get(index, word) for index, word in enumerate(original)
            )
        )
        texts.append(" ".join(boilerplate + generate_random_words(rng, 25)))
    rng.shuffle(texts)
    row_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_confirm(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    groups_df = near_duplicate_groups(
        make_corpus(spark, texts), Similarity(0.85), block_bytes=15_000
    )
    assert sorted(map(tuple, groups_df.collect())) == reference_near_duplicates(
        texts, 85
    )
    assert sum(row_counts) < 4 * len(texts)


def test_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (9, "A B"),
        (None, "c"),
        (7, None),
        (8, None),
        (2, "x"),
        (2, "y"),
        (3, "y"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_corpus(spark, rows), "kept", "row", "place")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "kept", "row", "place"]
    expected = [(5, "a b"), (7, None), (8, None), (2, "x")]
    assert to_multiset(deduplicated_df, "doc_id", "text", "kept") == {
        (*row, "mine"): 1 for row in expected
    }


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).collect() == []


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 7 << 56 | 0b0001_1000000011 << 42
    registers = hyperminhash.build_sketches(
        [np.array([min_hash, 7 << 56 | 1 << 55], np.uint64)]
    )[0]
    assert registers[7] == 4 << 10 | 0b1000000011
    assert np.count_nonzero(registers) == 1


def test_jaccard_estimate_corrects_for_expected_collisions():
    rng, size = np.random.default_rng(0), 2000
    sketches = hyperminhash.build_sketches(
        [np.sort(rng.integers(2**64, size=size, dtype=np.uint64)) for _ in range(400)]
    )
    sizes = np.full(200, size)
    mean_collisions = np.mean(
        [(sketches[200:] == sketch).sum(axis=1) for sketch in sketches[:200]]
    )
    estimates = [
        hyperminhash.estimate_jaccard(sketch, size, sketches[200:], sizes)[0]
        for sketch in sketches[:200]
    ]
    assert mean_collisions == pytest.approx(
        hyperminhash.expected_collisions(size, sizes)[0], rel=0.1
    )
    assert abs(np.mean(estimates)) < 0.1 * mean_collisions / hyperminhash.BUCKETS


@pytest.mark.parametrize("union", [20, 200, 2000])
def test_sets_at_threshold_share_lsh_band_and_pass_jaccard_filter(union):
    rng = np.random.default_rng(union)
    size = union * 85 // 100
    similarity = Similarity(0.85)
    hashes = rng.integers(2**64, size=(1000, union), dtype=np.uint64)
    full_sketches = hyperminhash.build_sketches(np.sort(hashes))
    subset_sketches = hyperminhash.build_sketches(np.sort(hashes[:, :size]))
    banding = hyperminhash.LshBanding.for_threshold(0.85, 1e-6)
    assert (
        (banding.keys(full_sketches) == banding.keys(subset_sketches)).any(axis=1).all()
    )
    for full_sketch, subset_sketch in zip(full_sketches, subset_sketches):
        assert similarity.may_be_reached(
            *hyperminhash.estimate_jaccard(
                full_sketch, union, subset_sketch[None], np.array([size])
            )
        )
