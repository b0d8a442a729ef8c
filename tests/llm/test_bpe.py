import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docketlake.llm import bpe
from docketlake.llm.arrays import sizes_to_offsets
from docketlake.llm.merge_tree import Merges, merge_words
from docketlake.llm.vocabulary import Vocabulary
from docketlake.operators.frames import constant_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import to_multiset, values

TEXT_FRAGMENTS = [
    "the",
    "Ing",
    "'s",
    "'LL",
    " ",
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "　",
    "é",
    "́",
    "ΟΣ",
    "İ",
    "42",
    "!",
]
TEXTS = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>", "<|ENDOFTEXT|>"])
    | st.text(max_size=3)
).map("".join)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request):
    return Vocabulary(get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


def assert_matches_reference_tokenizer(tokenizers, texts):
    vocabulary, reference = tokenizers
    encoded = bpe.encode(vocabulary, pa.array(texts, pa.string()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoded.to_pylist() == expected
    assert bpe.decode(vocabulary, encoded) == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, max_size=5))
def test_matches_reference_on_arbitrary_text(tokenizers, texts):
    assert_matches_reference_tokenizer(tokenizers, texts)


def test_matches_reference_on_single_characters_and_long_words(tokenizers):
    characters = map(
        chr, [*range(0x800), *range(0x800, 0xD800, 41), *range(0xE000, 0x110000, 499)]
    )
    long_words = ["a" * 5000, "".join(random.Random(0).choices("etaoinsh", k=5000))]
    assert_matches_reference_tokenizer(
        tokenizers, [f"A{c}b {c}  {c}'s 1{c}.\n{c}" for c in characters] + long_words
    )


def test_tokens_do_not_cross_text_boundaries(tokenizers):
    assert_matches_reference_tokenizer(
        tokenizers,
        ["a", "b!", "!", "", "\0", " \0 ", "it'", "s ", " ", "ΟΣ", "<|endof", "text|>"],
    )


def test_matches_reference_on_single_very_long_word(tokenizers):
    assert_matches_reference_tokenizer(
        tokenizers, ["".join(random.Random(1).choices("etaoinsh", k=200_000))]
    )


# Cover both code paths: small inputs are merged word by word, and large inputs as a batch.
@pytest.mark.parametrize("copies", [1, 5, 20])
@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=6), st.randoms())
def test_merges_leftmost_lowest_rank_pair_first(copies, words, rng):
    words = words * copies
    pairs = rng.sample([(left, right) for left in range(6) for right in range(6)], 20)
    merge_rules = {pair: rng.randrange(6) for pair in pairs}
    expected = []
    for word in map(list, words):
        while candidates := [
            (pairs.index(pair), i)
            for i, pair in enumerate(zip(word, word[1:]))
            if pair in merge_rules
        ]:
            rank, index = min(candidates)
            word[index : index + 2] = [merge_rules[pairs[rank]]]
        expected.append(word)
    merges = Merges((*pair, merge_rules[pair]) for pair in pairs)
    symbols, offsets = merge_words(
        np.array(sum(words, [])), sizes_to_offsets(list(map(len, words))), merges
    )
    assert [
        symbols[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_byte_level_bpe_round_trips_without_shuffle(spark):
    vocabulary = Vocabulary(get_tokenizer_path("byte_bpe_50k.json"))
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "long text\n" * 200_000]
    documents_df = with_conflicting_columns(
        make_corpus(spark, texts), "token_ids", "decoded"
    )
    decoded_df = bpe.with_decoded(
        bpe.with_token_ids(documents_df, vocabulary), vocabulary
    )
    assert to_multiset(decoded_df, "doc_id", "decoded") == to_multiset(
        make_corpus(spark, [text or "" for text in texts])
    )
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert bpe.with_round_trip(make_corpus(spark, []), vocabulary).collect() == []


def test_decoding_skips_invalid_token_ids(spark):
    tokens_df = constant_table(
        spark, [(None,), ([],), ([0, None, -1, 10**9, 1],)], "token_ids array<int>"
    )
    assert values(
        bpe.with_decoded(
            tokens_df, Vocabulary(get_tokenizer_path("word_bpe_49k.json"))
        ),
        "decoded",
    ) == ["", "", '! "']


def test_rejects_unsupported_normalizer(tmp_path):
    config = json.loads(Path(get_tokenizer_path("word_bpe_49k.json")).read_text()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="normalizer"):
        Vocabulary(str(tmp_path / "other.json"))
