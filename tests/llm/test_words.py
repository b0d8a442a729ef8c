import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from docketlake.llm.batches import slices
from docketlake.llm.words import Words, window_hashes
from tests.llm.support import words_of

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "\x00", "é", "a" * 7, "a" * 31, " ", "\n", "\x0b", "\xa0"]
)
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, window_size):
    words = Words([text.encode() for text in texts])
    expected = [
        tuple(doc_words[i : i + window_size])
        for doc_words in map(words_of, texts)
        for i in range(len(doc_words) - window_size + 1)
    ]
    hashes = window_hashes(words.hashes(), window_size)[
        words.begins_window(window_size)
    ].tolist()
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_normalization_lowercases_and_strips_punctuation():
    words = Words.folded(pa.array(["“Élan”—VITAL, no.1", "漢字x"]))
    decoded_words = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert decoded_words == ["élan", "vital", "no", "1", "漢", "字", "x"]


def test_slices_include_each_text_once_without_splitting():
    texts = ["", "abc", "x" * 50, "", "de", "fghij", "k"]
    batches = [texts[batch_slice] for batch_slice in slices(pa.array(texts), 5)]
    assert sum(batches, []) == texts
    assert all(sum(map(len, batch[1:])) <= 5 for batch in batches)
