"""Hashing, counting and lookup helpers for NumPy arrays."""

from __future__ import annotations

import numpy as np

# Larger key arrays do not fit in the CPU cache, so lookups are sorted first for locality.
_MAX_CACHED_KEYS = 1 << 16


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix in which each output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment ``values[offsets[i]:offsets[i + 1]]``. The last offset must equal ``len(values)``."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(
        (len(is_nonempty), *values.shape[1:]), np.result_type(values, np.int64)
    )
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def lookup_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or ``len(keys)`` if it is not found."""
    if len(keys) > _MAX_CACHED_KEYS:
        order = np.argsort(values)
        indices = np.empty(len(values), np.int64)
        indices[order] = np.searchsorted(keys, values[order])
    else:
        indices = np.searchsorted(keys, values)
    if len(keys):
        indices[keys.take(indices, mode="clip") != values] = len(keys)
    return indices


def find_hashes(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in ``hashes`` and in the sorted ``keys``. A bitmap prefilters most misses."""
    low_bits_mask = (16 << len(keys).bit_length()) - 1
    bitmap = np.zeros(low_bits_mask + 1, bool)
    bitmap[keys.view(np.int64) & low_bits_mask] = True
    candidates = np.flatnonzero(bitmap[hashes.view(np.int64) & low_bits_mask])
    key_indices = lookup_indices(keys, hashes[candidates])
    return candidates[key_indices < len(keys)], key_indices[key_indices < len(keys)]


def overlap_group_offsets(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the offsets of groups of overlapping intervals. Both starts and ends must be sorted ascending."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return np.flatnonzero(is_boundary)
