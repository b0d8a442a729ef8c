"""Byte-pair encoding and decoding of whole texts, without a shuffle.

Each task splits its batch of texts into words and applies merges once per distinct word, using a segment tree.
The ids match the output of the ``tokenizers`` library for the same file when it adds no special tokens.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docketlake.llm.arrays import sizes_to_offsets
from docketlake.llm.batches import (
    Columns,
    as_bytes,
    text_or_empty,
    with_computed_columns,
)
from docketlake.llm.merge_tree import merge_words
from docketlake.llm.vocabulary import Vocabulary


def with_token_ids(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` for each ``text``. Null and empty texts have no tokens; special tokens map to their ids.

    Texts and words are never truncated, and duplicate rows are preserved. Ties between pairs merge leftmost
    first. An existing ``token_ids`` column is overwritten, and empty input produces empty output.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        return {"token_ids": encode(vocabulary, texts)}

    return with_computed_columns(
        documents, text_or_empty(), encode_batch, "token_ids array<int>", sliced=False
    )


def with_decoded(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``. Null arrays become empty strings; null and unknown ids are skipped."""

    def decode_batch(token_ids: pa.Array) -> Columns:
        return {"decoded": decode(vocabulary, token_ids)}

    return with_computed_columns(
        df, col("token_ids"), decode_batch, "decoded string", sliced=False
    )


def with_round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine ``with_token_ids`` and ``with_decoded`` in one pass, to show a text as a model will see it."""

    def round_trip_batch(texts: pa.Array) -> Columns:
        token_ids = encode(vocabulary, texts)
        return {"token_ids": token_ids, "decoded": decode(vocabulary, token_ids)}

    return with_computed_columns(
        documents,
        text_or_empty(),
        round_trip_batch,
        "token_ids array<int>, decoded string",
        sliced=False,
    )


def encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode a batch of non-null texts as token ids."""

    def encode_segments(segments: pa.Array) -> pa.ListArray:
        return _encode_deduplicated(
            vocabulary.words(segments), partial(_encode_words, vocabulary)
        )

    return _encode_deduplicated(_split_segments(as_bytes(texts)), encode_segments)


def decode(vocabulary: Vocabulary, token_ids: pa.ListArray) -> list[str]:
    """Decode a batch of token id lists. Invalid UTF-8 sequences become U+FFFD."""
    ids = pc.fill_null(token_ids.flatten(), -1).to_numpy()
    tokens = vocabulary.spellings.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    )
    offsets = sizes_to_offsets(pc.fill_null(token_ids.value_lengths(), 0).to_numpy())
    offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens.drop_null()), vocabulary.separator
    )
    return [text.decode(errors="replace") for text in joined.to_pylist()]


def _split_segments(texts: list[bytes]) -> pa.ListArray:
    """Split before each space or newline that follows a visible one- or two-byte character. Words are never split."""
    joined = b"".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    data = np.frombuffer(joined, np.uint8)
    lead_byte = data[:-2]
    prev_byte = data[1:-1]
    current_byte = data[2:]
    follows_visible = ((prev_byte > 32) & (prev_byte < 127)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = ((current_byte == 32) | (current_byte == 10)) & follows_visible
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(joined)
    )
    return pa.ListArray.from_arrays(np.searchsorted(offsets, text_offsets), segments)


def _encode_deduplicated(
    lists: pa.ListArray, encode_items: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct item once, then concatenate the token ids for each list."""
    items = lists.values.dictionary_encode()
    ids = encode_items(items.dictionary).take(items.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(lists.offsets), ids.values)


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.ListArray:
    special_indices = pc.index_in(
        words, pa.array(list(vocabulary.special_ids), pa.string())
    )
    # Replace each special token with a one-byte placeholder, which is assigned the token's id below.
    word_bytes = as_bytes(pc.if_else(special_indices.is_valid(), " ", words))
    data = np.frombuffer(b"".join(word_bytes), np.uint8)
    offsets = sizes_to_offsets([len(word) for word in word_bytes])
    symbols = vocabulary.byte_ids[data]
    last_indices = offsets[1:] - 1
    symbols[last_indices] = vocabulary.last_byte_ids[data[last_indices]]
    special_ids = np.array(list(vocabulary.special_ids.values()), np.int64)
    symbols[last_indices[np.flatnonzero(special_indices.is_valid())]] = special_ids[
        special_indices.drop_null().to_numpy()
    ]
    ids, offsets = merge_words(symbols, offsets, vocabulary.merges)
    return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
