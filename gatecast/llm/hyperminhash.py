"""HyperMinHash sketches; see Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017).

A single hash partitions a set's elements into buckets. Each bucket's register stores its minimum
hash as a 16-bit floating-point number: six bits for the leading zero count and ten for the
mantissa. A larger register value represents a smaller hash, and 0 marks an empty bucket.
"""

from functools import cache, reduce

import numpy as np

from gatecast.llm.words import mix64

REGISTER_TYPE = np.dtype("<u2")
MANTISSA_BITS = 10

_FRACTION_BITS = 53


def compute_sketches(
    set_indices: np.ndarray, hashes: np.ndarray, n_sets: int, n_buckets: int
) -> np.ndarray:
    """Compute one row of registers per set from the 64-bit hashes of its elements."""
    buckets = ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)
    fractions = (
        (mix64(hashes) >> (64 - _FRACTION_BITS) | 1).view(np.int64).astype(float)
    )
    significand, exponent = np.frexp(fractions)
    leading_zeros = _FRACTION_BITS - exponent
    mantissa = (significand * (2 << MANTISSA_BITS)).astype(np.int32)
    values = (leading_zeros + 1) << MANTISSA_BITS | ~mantissa & (
        (1 << MANTISSA_BITS) - 1
    )
    registers = np.zeros(n_sets * n_buckets, REGISTER_TYPE)
    np.maximum.at(
        registers, set_indices * n_buckets + buckets, values.astype(REGISTER_TYPE)
    )
    return registers.reshape(n_sets, n_buckets)


def band_keys(registers: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute a signed 64-bit LSH key for each band of consecutive registers.

    Sketches are densified first: each empty bucket copies the first non-empty bucket in its own
    fixed random probe order. This gives small sets the same register match probability as large
    sets of equal similarity.
    """
    densified = registers.copy()
    set_indices, buckets = np.nonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for source_buckets in _densification_order(registers.shape[1]):
        if not len(set_indices):
            break
        densified[set_indices, buckets] = fill_values = registers[
            set_indices, source_buckets[buckets]
        ]
        set_indices = set_indices[fill_values == 0]
        buckets = buckets[fill_values == 0]
    band_rows = densified.reshape(len(densified), n_bands, -1).transpose(2, 0, 1)
    seeds = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    return reduce(lambda acc, row: mix64(acc + row), band_rows, seeds).view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return Jaccard similarity estimates and occupied bucket counts for pairs of non-empty sets."""
    n_occupied = np.count_nonzero(left | right, axis=1)
    n_matching = n_occupied - np.count_nonzero(left != right, axis=1)
    n_collisions = expected_collisions(left_sizes, right_sizes, left.shape[1])
    return (n_matching - n_collisions) / (n_occupied - n_collisions), n_occupied


def expected_collisions(
    left_sizes: np.ndarray, right_sizes: np.ndarray, n_buckets: int
):
    """Estimate how many registers of two disjoint sets collide due to lossy compression.

    A bucket's minimum hash is approximately exponentially distributed. For each leading zero
    count, this integrates the product of both densities, scaled by the width of one mantissa step.
    """
    left_rate = left_sizes / n_buckets
    right_rate = right_sizes / n_buckets
    bin_edges = 0.5 ** np.arange(32)
    mass = np.diff(np.exp(-np.outer(left_rate + right_rate, bin_edges)), axis=1)
    step_widths = bin_edges[1:] / (1 << MANTISSA_BITS)
    return (
        n_buckets
        * left_rate
        * right_rate
        / (left_rate + right_rate)
        * (mass * step_widths).sum(axis=1)
    )


@cache
def _densification_order(n_buckets: int) -> np.ndarray:
    sort_keys = mix64(np.arange(n_buckets * n_buckets, dtype=np.uint64))
    return sort_keys.reshape(n_buckets, n_buckets).argsort(axis=0)
