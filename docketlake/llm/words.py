"""Vectorized word tokenization for batches of texts, using arrays of offsets and hashes."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from docketlake.llm.arrays import sizes_to_offsets, splitmix64
from docketlake.llm.batches import as_bytes

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = string.whitespace.encode()
PUNCTUATION = string.punctuation.encode()

# Two odd multipliers, which give each n-gram two independent hashes.
PRIMARY_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
SECONDARY_HASH_MULTIPLIER = 0xD1342543DE82EF95

_IS_WORD_BYTE = bytes(byte not in WHITESPACE for byte in range(256))
_NON_ALPHANUMERIC_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class Words:
    """The whitespace-delimited words in a batch of texts. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are the words' byte offsets in ``data``, where text ``i`` begins at ``origins[i]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        self.origins = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        is_in_word = np.frombuffer(self.data.translate(_IS_WORD_BYTE), bool)
        boundaries = np.flatnonzero(is_in_word[1:] != is_in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercase alphanumeric words. Each Chinese or Japanese character is a separate word."""
        texts = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        texts = pc.replace_substring_regex(
            texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
        )
        return cls(
            [text.translate(_NON_ALPHANUMERIC_TO_SPACE) for text in as_bytes(texts)]
        )

    def __len__(self) -> int:
        return len(self.starts)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once for each of its words."""
        return np.repeat(values, self.counts)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return self.per_word(np.arange(len(self.counts)))

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self)) - self.per_word(self.bounds[:-1])

    def begins_window(self, size: int) -> np.ndarray:
        """Return whether the window of ``size`` words starting at each word fits within a single text."""
        return np.arange(size, len(self) + size) <= self.per_word(self.bounds[1:])

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes. Vectorized in 8-byte blocks."""
        lengths = self.ends - self.starts
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        seeds = lengths.view(np.uint64) * PRIMARY_HASH_MULTIPLIER
        hashes = splitmix64(
            seeds
            ^ (uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        )
        pending_idx = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_idx] - offset
            blocks = uint64_view[
                self.starts[pending_idx] + offset
            ] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
            hashes[pending_idx] = splitmix64(hashes[pending_idx] ^ blocks)
            pending_idx = pending_idx[remaining_bytes > 8]
        for word_idx, start in zip(pending_idx, self.starts[pending_idx]):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[start : start + lengths[word_idx]]
            )
        return hashes


def window_hashes(
    hashes: np.ndarray, size: int, multiplier: int = PRIMARY_HASH_MULTIPLIER
) -> np.ndarray:
    """Hash the ``size``-word window starting at each word. ``Words.begins_window`` selects those within one text."""
    ngram_hashes = hashes.copy()
    for offset in range(1, size):
        ngram_hashes *= multiplier
        ngram_hashes[:-offset] += hashes[offset:]
    return splitmix64(ngram_hashes)
