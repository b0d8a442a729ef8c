"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Each leaf packs a pair's (rank, position) and each internal node stores the minimum of its children, so
the root is the leftmost pair with the lowest rank. A merge updates three leaves and their ancestors.
A word of n symbols therefore takes O(n log n) time in the worst case.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

import numpy as np

from docketlake.llm.arrays import sizes_to_offsets, lookup_indices, concat_ranges

# Sentinel that pads a word to its tree's width and replaces symbols consumed by a merge.
_GAP = (1 << 31) - 1
_POSITION_MASK = (1 << 32) - 1
# Target total number of leaves across the trees in one vectorised batch of words.
_LEAVES_PER_BATCH = 1 << 16
# At or below this many words, vectorisation overhead outweighs the speedup.
_SCALAR_FALLBACK_WORDS = 16


class Merges:
    """BPE merge rules (left id, right id, merged id) in priority order. A duplicate pair uses its last rank."""

    def __init__(self, rules: Iterable[tuple[int, int, int]]):
        rules = list(rules)
        pair_ranks = sorted(
            {
                left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
            }.items()
        )
        self.no_rank = len(rules)
        self._pairs = np.array([pair for pair, _ in pair_ranks], np.int64)
        self._ranks = np.array(
            [*(rank for _, rank in pair_ranks), self.no_rank], np.int64
        )
        self.merged = np.array([merged_id for _, _, merged_id in rules], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``no_rank`` if it has no merge rule."""
        return self._ranks[lookup_indices(self._pairs, left << 32 | right)]

    @cached_property
    def rank_by_pair(self) -> dict[int, int]:
        """Mapping from each mergeable pair (``left << 32 | right``) to its rank, for scalar lookups."""
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))


def merge_words(
    symbols: np.ndarray, bounds: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all possible merges to each word ``symbols[bounds[i]:bounds[i + 1]]`` and return new symbols and bounds."""
    symbols = symbols.astype(np.int64)
    lengths = np.diff(bounds)
    heights = np.frexp(lengths)[1]
    for height in np.unique(heights[lengths > 1]).tolist():
        word_indices = np.flatnonzero(heights == height)
        batch_size = max(1, _LEAVES_PER_BATCH >> height)
        for batch in np.split(
            word_indices, range(batch_size, len(word_indices), batch_size)
        ):
            symbol_indices = concat_ranges(bounds[batch], lengths[batch])
            leaf_indices = concat_ranges(
                np.arange(len(batch)) << height, lengths[batch]
            )
            leaves = np.full(len(batch) << height, _GAP, np.int64)
            leaves[leaf_indices] = symbols[symbol_indices]
            _merge_in_trees(leaves, height, merges)
            symbols[symbol_indices] = leaves[leaf_indices]
    keep_mask = symbols != _GAP
    return symbols[keep_mask], sizes_to_offsets(keep_mask)[bounds]


def _merge_in_trees(symbols: np.ndarray, height: int, merges: Merges) -> None:
    """Apply merges in place to words padded to ``2 ** height`` symbols, each ending in at least one ``_GAP``.

    All trees share one array in which node i has children 2i and 2i + 1. With w words, the roots are
    nodes w to 2w - 1. Each iteration applies one merge to every unfinished word. The last few words,
    which may be extremely long, fall back to a scalar loop.
    """
    size = len(symbols)
    num_words = len(symbols) >> height
    positions = np.arange(size)
    next_pos = np.roll(positions, -1)
    prev_pos = np.roll(positions, 1)

    def compute_leaf_keys(pos: np.ndarray) -> np.ndarray:
        return merges.rank(symbols[pos], symbols[next_pos[pos]]) << 32 | pos

    tree = np.empty(2 * size, np.int64)
    left_children = tree[::2]
    right_children = tree[1::2]
    tree[size:] = compute_leaf_keys(positions)
    for depth in range(height):
        level = slice(size >> depth + 1, size >> depth)
        tree[level] = np.minimum(left_children[level], right_children[level])

    roots = np.arange(num_words, 2 * num_words)
    while (
        len(roots := roots[tree[roots] < merges.no_rank << 32]) > _SCALAR_FALLBACK_WORDS
    ):
        best = tree[roots]
        left = best & _POSITION_MASK
        right = next_pos[left]
        symbols[left], symbols[right] = merges.merged[best >> 32], _GAP
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        changed = np.concatenate([prev_pos[left], left, right])
        nodes = changed + size
        tree[nodes] = compute_leaf_keys(changed)
        for _ in range(height):
            nodes >>= 1
            tree[nodes] = np.minimum(left_children[nodes], right_children[nodes])
    for root in roots.tolist():
        _finish_word(
            root, merges, *map(memoryview, (tree, symbols, next_pos, prev_pos))
        )


def _finish_word(
    root: int,
    merges: Merges,
    tree: memoryview,
    symbols: memoryview,
    next_pos: memoryview,
    prev_pos: memoryview,
) -> None:
    """Apply the remaining merges under one root. Updates stop propagating at the first unchanged node."""
    ranks = merges.rank_by_pair
    no_rank = merges.no_rank
    merged_ids = memoryview(merges.merged)
    while (best := tree[root]) < no_rank << 32:
        left = best & _POSITION_MASK
        right = next_pos[left]
        symbols[left], symbols[right] = merged_ids[best >> 32], _GAP
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for pos in (prev_pos[left], right, left):
            node = len(symbols) + pos
            key = (
                ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]], no_rank) << 32
                | pos
            )
            while node >= root and tree[node] != key:
                tree[node] = key
                node, key = node >> 1, min(key, tree[node ^ 1])
