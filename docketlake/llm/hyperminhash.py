"""HyperMinHash sketches (Yu and Weber, 2020) and LSH banding for set similarity search.

The top bits of a hash select a bucket. Each bucket's minimum hash is stored in a 16-bit register as the
position of the leading one plus the next ten bits, like a floating-point number. An empty bucket is 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from docketlake.llm.arrays import run_offsets, splitmix64

BUCKET_BITS = 8
MANTISSA_BITS = 10
BUCKETS = 1 << BUCKET_BITS


def build_sketches(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one row of registers for each sorted set of 64-bit hashes."""
    hashes = np.concatenate(hash_sets)
    set_indices = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    register_indices = set_indices * BUCKETS + (hashes >> 64 - BUCKET_BITS).view(
        np.int64
    )
    min_indices = run_offsets(register_indices)[:-1]
    # Take the 52 bits after the bucket prefix, which a double represents exactly.
    fraction, exponent = np.frexp(
        np.maximum(hashes[min_indices] << BUCKET_BITS >> 12, 1)
    )
    leading_zeros = 52 - exponent
    mantissa = np.ldexp(2 * fraction - 1, MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(len(hash_sets) * BUCKETS, np.uint16)
    registers[register_indices[min_indices]] = (
        leading_zeros + 1 << MANTISSA_BITS | mantissa
    )
    return registers.reshape(-1, BUCKETS)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint, non-empty sets of these sizes.

    A bucket's minimum hash is approximately exponentially distributed. This sums, over the leading-zero
    counts, the probability that both minimum hashes have that count and the same mantissa.
    """
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    bin_edges = 0.5 ** np.arange(32)
    joint_survival = np.exp(-np.outer(rate + other_rates, bin_edges))
    overlap = (np.diff(joint_survival) * bin_edges[1:]).sum(axis=1) / (
        1 << MANTISSA_BITS
    )
    return BUCKETS * rate * other_rates / (rate + other_rates) * overlap


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between one set and each of the others.

    Returns the collision-corrected estimates and the number of occupied buckets used for each.
    """
    num_matches = np.count_nonzero(
        (other_registers == registers) & (registers > 0), axis=1
    )
    num_occupied = np.count_nonzero(other_registers | registers, axis=1)
    return (
        num_matches - expected_collisions(size, other_sizes)
    ) / num_occupied, num_occupied


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Two sets are a candidate pair if all ``rows`` registers match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> LshBanding:
        """Return the most selective banding whose false negative rate at ``threshold`` is at most ``miss_rate``."""
        for rows in range(32, 0, -1):
            bands = (
                math.ceil(math.log(miss_rate) / math.log1p(-(threshold**rows)))
                if threshold < 1
                else 1
            )
            if bands * rows <= BUCKETS:
                return cls(bands, rows)
        raise ValueError(
            f"{BUCKETS} registers cannot find a similarity of {threshold} that reliably."
        )

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit band keys per sketch. The sketches must be of non-empty sets."""
        banded = _densify(registers)[:, : self.bands * self.rows].reshape(
            -1, self.bands, self.rows
        )
        keys = splitmix64(np.arange(1, self.bands + 1))
        for row in range(self.rows):
            keys = splitmix64(keys + banded[:, :, row])
        return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first occupied one in its fixed random probe order (Shrivastava, 2017).

    Without densification, short texts would all collide on their empty bands.
    """
    probe_order = np.argsort(
        splitmix64(np.arange(BUCKETS * BUCKETS)).reshape(BUCKETS, BUCKETS), axis=0
    )
    densified = np.where(
        registers > 0, np.arange(BUCKETS, dtype=np.uint32) << 16 | registers, 0
    )
    original = densified.copy()
    sketch_indices, bucket_indices = np.nonzero(registers == 0)
    for probe in probe_order:
        densified[sketch_indices, bucket_indices] = fill_values = original[
            sketch_indices, probe[bucket_indices]
        ]
        sketch_indices = sketch_indices[fill_values == 0]
        bucket_indices = bucket_indices[fill_values == 0]
    return densified
