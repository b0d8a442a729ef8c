"""Count-based text quality signals, computed over the full text of each document."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docketlake.llm.arrays import distinct, find_hashes, splitmix64, segment_sums
from docketlake.llm.batches import (
    Columns,
    as_bytes,
    text_or_empty,
    with_computed_columns,
)
from docketlake.llm.words import WHITESPACE, PUNCTUATION, Words, window_hashes

# Each of these signals counts the UTF-8 bytes of one class. Exactly one byte of a character lies outside 0x80-0xBF.
_BYTE_CLASSES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if byte not in WHITESPACE and not 0x80 <= byte <= 0xBF
    ),
    "n_symbols": b"#*$%&|<>",
    "n_marks": PUNCTUATION,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
}

SIGNALS = [
    "n_words",
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
    "n_plain_words",
]

_IS_SMALL_LETTER = np.array([byte > 127 or chr(byte).islower() for byte in range(256)])


def with_signals(documents: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` columns for each ``text``; all are 0 for null or empty text. Words are split on whitespace.

    - ``word_chars``: characters in words. ``n_symbols``, ``n_marks``, ``n_capitals``, ``n_digits`` and
      ``n_exclamations`` count the ASCII characters in each class.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in trigrams that occur more than once, including the first occurrence.
    - ``n_echo_words``: words identical to the next word.
    - ``n_plain_words``: words that start and end with a lowercase letter or non-ASCII character.
    """
    return with_computed_columns(
        documents,
        text_or_empty(),
        _compute_signals,
        ", ".join(f"{name} long" for name in SIGNALS),
    )


def _compute_signals(batch: pa.Array) -> Columns:
    texts = as_bytes(batch)
    words = Words(texts)
    data = np.frombuffer(words.data, np.uint8)
    hashes = words.hashes()
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    equals_next = (hashes == np.roll(hashes, -1)) & words.begins_window(2)
    is_plain = (
        _IS_SMALL_LETTER[data[words.starts]] & _IS_SMALL_LETTER[data[words.ends - 1]]
    )
    return {
        "n_words": words.counts,
        **{
            name: histograms[:, list(byte_class)].sum(axis=1)
            for name, byte_class in _BYTE_CLASSES.items()
        },
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": segment_sums(
            _in_repeated_window(words, hashes, 3), words.bounds
        ),
        "n_echo_words": segment_sums(equals_next, words.bounds),
        "n_plain_words": segment_sums(is_plain, words.bounds),
    }


def _in_repeated_window(
    words: Words, hashes: np.ndarray, window_size: int
) -> np.ndarray:
    starts = np.flatnonzero(words.begins_window(window_size))
    ngrams = (
        window_hashes(hashes, window_size)
        ^ words.per_word(splitmix64(np.arange(len(words.counts))))
    )[starts]
    sorted_ngrams = np.sort(ngrams)
    repeat_indices, _ = find_hashes(
        distinct(sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]), ngrams
    )
    is_covered = np.zeros(len(words), bool)
    for offset in range(window_size):
        is_covered[starts[repeat_indices] + offset] = True
    return is_covered
