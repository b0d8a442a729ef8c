"""Detect benchmark contamination in training documents with approximate string matching.

Texts are compared as sequences of lowercased words with punctuation removed. An item may differ from a
passage by up to k word insertions, deletions or substitutions. If the item is split into k + 1 pieces,
at least one must match exactly (pigeonhole principle), so an exact search for the pieces has no false
negatives. The window around each hit is then verified with Myers' bit-parallel edit distance (1999).
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from docketlake.llm.arrays import overlap_group_offsets, find_hashes, run_offsets
from docketlake.llm.batches import Columns, map_batches, slices, text_or_empty
from docketlake.llm.words import Words, window_hashes
from docketlake.operators.frames import (
    join_null_safe,
    materialize,
    materialize_measured,
    union_all,
)
from docketlake.operators.ranking import with_running_total

ERROR_RATE = 0.2
BLOCK_BYTES = 8 << 20

MATCH_FIELDS = "doc_id long, item_id long, item_words int, distance int, end_word long"


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document row and benchmark item (``item_id``, ``text``) found in it.

    An item of ``item_words`` words matches within ``floor(error_rate * item_words)`` edits. ``distance`` is
    the minimum edit distance, and ``end_word`` is the exclusive end offset, in words, of the first passage
    at that distance. Null texts and texts with no words never match, and benchmark rows are deduplicated.
    Very short items match wherever their words occur, so filter out any too short to indicate contamination.
    Texts are never truncated, other input columns are ignored, and empty inputs return no rows.

    The documents are not shuffled. The benchmark is sent to the executors in blocks of ``block_bytes`` plus
    at most one item, and the documents are scanned once per block.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1.")
    texts = documents.select(col("doc_id").cast("long"), text_or_empty())
    items = benchmark.select(col("item_id").cast("long"), text_or_empty()).distinct()
    items_with_offsets = with_running_total(
        items, ["item_id", xxhash64("text")], octet_length("text") + 8
    )
    blocks, metrics = materialize_measured(
        items_with_offsets.withColumn(
            "block", floor(col("total_before") / block_bytes)
        ),
        last=F.max("block"),
    )
    indexes = (
        PieceIndex(blocks.filter(col("block") == block).toArrow(), error_rate)
        for block in range((metrics["last"] or 0) + 1)
    )
    return union_all(
        materialize(map_batches(texts, index.search, MATCH_FIELDS)) for index in indexes
    )


def with_contamination(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the ``nearest_item`` with its ``distance`` (lowest id on ties).

    ``matches`` is the output of ``find_benchmark_items``. Rows with the same ``doc_id``, including null,
    get the same results.
    """
    nearest = F.min(struct("distance", "item_id"))
    match_summary = matches.groupBy("doc_id").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        nearest["item_id"].alias("nearest_item"),
        nearest["distance"].alias("distance"),
    )
    joined = join_null_safe(
        documents.drop(*match_summary.columns[1:]), match_summary, ["doc_id"], "left"
    )
    return joined.withColumns(
        {"contaminated": col("n_items").isNotNull(), "n_items": zeroifnull("n_items")}
    )


def find_nearest_passage(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the passage in ``text`` closest to ``pattern`` (first on ties).

    Each column of the distance matrix is stored as bit vectors of its positive and negative vertical deltas
    (``vp``, ``vn``). ``hp`` and ``hn`` are the horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    match_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vp, vn, distance = all_rows_mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = match_masks.get(symbol, 0)
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & last_row_mask) - bool(hn & last_row_mask)
        vp = (hn << 1 | ~(d0 | hp << 1)) & all_rows_mask
        vn = hp << 1 & d0 & all_rows_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class PieceIndex:
    """Hash index over one block of benchmark items. An item allowed k edits is split into k + 1 pieces."""

    def __init__(self, items: pa.Table, error_rate: float):
        words = Words.folded(items["text"])
        self.item_ids = items["item_id"].to_pylist()
        self.hashes = words.hashes()
        self.bounds = words.bounds
        self.budgets = [
            math.floor(round(error_rate * count, 9)) for count in words.counts.tolist()
        ]
        starts_by_size = defaultdict(list)
        for offset, count, max_edits in zip(
            words.bounds.tolist(), words.counts.tolist(), self.budgets
        ):
            for start, end in itertools.pairwise(
                offset + count * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                starts_by_size[end - start].append(start)
        starts_by_size.pop(0, None)
        # Piece length -> (sorted piece hashes, item indices, word offsets within the item).
        self.pieces = {}
        item_indices = words.owners()
        positions = words.positions()
        for size, starts in starts_by_size.items():
            keys = window_hashes(self.hashes, size)[starts]
            starts = np.array(starts)[np.argsort(keys)]
            self.pieces[size] = (np.sort(keys), item_indices[starts], positions[starts])

    def search(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the benchmark matches in a batch with ``doc_id`` and ``text`` columns."""
        column_names = ("doc_id", "item_id", "item_words", "distance", "end_word")
        matches = []
        for chunk in slices(batch["text"], 2 << 20):
            words = Words.folded(batch["text"][chunk])
            doc_ids = batch["doc_id"][chunk].to_pylist()
            hashes = words.hashes()
            for item, hits in self._piece_hits(hashes).items():
                pattern = self.hashes[
                    self.bounds[item] : self.bounds[item + 1]
                ].tolist()
                for row, nearest in _verify_candidates(
                    pattern, self.budgets[item], hits, hashes, words.bounds
                ).items():
                    matches.append(
                        (doc_ids[row], self.item_ids[item], len(pattern), *nearest)
                    )
        if matches:
            yield dict(zip(column_names, zip(*matches)))

    def _piece_hits(
        self, hashes: np.ndarray
    ) -> dict[int, list[tuple[np.ndarray, int]]]:
        """Map each item to its exact piece matches, as (word offsets in ``hashes``, piece offset in the item)."""
        hits = defaultdict(list)
        for size, (keys, item_indices, positions) in self.pieces.items():
            hit_offsets, pieces = find_hashes(keys, window_hashes(hashes, size))
            hit_offsets = hit_offsets[np.argsort(pieces)]
            pieces = np.sort(pieces)
            for start, end in itertools.pairwise(run_offsets(pieces).tolist()):
                for piece in range(
                    pieces[start], np.searchsorted(keys, keys[pieces[start]], "right")
                ):
                    hits[item_indices[piece]].append(
                        (hit_offsets[start:end], positions[piece])
                    )
        return hits


def _verify_candidates(
    pattern: list[int],
    max_edits: int,
    hits: list[tuple[np.ndarray, int]],
    hashes: np.ndarray,
    bounds: np.ndarray,
) -> dict[int, tuple[int, int]]:
    """Return the distance and end offset of the best match in each text that has one within ``max_edits``.

    Overlapping candidate windows are merged, so each word is scanned at most once per item.
    """
    text_indices = (
        np.searchsorted(
            bounds, np.concatenate([hit_offsets for hit_offsets, _ in hits]), "right"
        )
        - 1
    )
    aligned_starts = np.concatenate(
        [hit_offsets - position for hit_offsets, position in hits]
    )
    order = np.lexsort((aligned_starts, text_indices))
    text_indices = text_indices[order]
    aligned_starts = aligned_starts[order]
    starts = np.maximum(aligned_starts - max_edits, bounds[text_indices])
    ends = np.minimum(
        aligned_starts + len(pattern) + max_edits, bounds[text_indices + 1]
    )
    best_matches = {}
    for group_start, group_end in itertools.pairwise(
        overlap_group_offsets(starts, ends).tolist()
    ):
        text_index = text_indices[group_start]
        start = starts[group_start]
        if ends[group_end - 1] - start < len(pattern) - max_edits:
            continue
        distance, end = find_nearest_passage(
            pattern, hashes[start : ends[group_end - 1]].tolist()
        )
        if distance < best_matches.get(text_index, (max_edits + 1,))[0]:
            best_matches[text_index] = (distance, start + end - bounds[text_index])
    return best_matches
