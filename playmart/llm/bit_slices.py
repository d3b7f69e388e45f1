"""Bit-sliced Hamming search among 64-bit fingerprints in the same bucket.

Fingerprints are stored transposed: word ``w`` of plane ``b`` holds bit ``b`` of 64 fingerprints,
one per lane. A few bitwise operations then update 64 distances at once in bit-sliced counters.
A block is pruned as soon as all of its lanes exceed the radius.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from playmart.llm import arrays

_ALL_LANES = np.uint64(2**64 - 1)
# Target number of fingerprint-to-block comparisons per batch.
_COMPARISONS = 1 << 14


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes, with one word per block of 64 fingerprints."""
    bits = _bits(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<u8")


def match_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of comparisons with a lane within ``radius`` of the probe.

    Counters are initialized to overflow as soon as the distance exceeds the radius.
    """
    width = max(radius.bit_length(), 1)
    initial = (1 << width) - 1 - radius
    counters = [
        np.full(len(lanes), _ALL_LANES * (initial >> bit & 1)) for bit in range(width)
    ]
    active = np.arange(len(lanes))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[i][blocks] ^ -(probes >> i & 1) for i in (bit, bit + 1)
        )
        # Add two planes to the lowest counter with a carry-save adder, then propagate the carry.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for level in range(1, width):
            counters[level], carry = counters[level] ^ carry, counters[level] & carry
        lanes = lanes & ~carry
        if bit % 8 == 6:
            keep = np.flatnonzero(lanes)
            active, probes, blocks, lanes = (
                active[keep],
                probes[keep],
                blocks[keep],
                lanes[keep],
            )
            counters = [counter[keep] for counter in counters]
    return active, lanes


def find_close_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs that share a bucket and are within ``radius``.

    ``buckets`` must be sorted.
    """
    planes = bit_planes(fingerprints)
    bounds = arrays.run_offsets(buckets)
    starts = np.arange(1, len(buckets) + 1)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    block_counts = np.where(starts < ends, (ends - 1) // 64 - starts // 64 + 1, 0)
    for low, high in pairwise(
        arrays.run_offsets(np.cumsum(block_counts) // _COMPARISONS)
    ):
        rows = np.repeat(np.arange(low, high), block_counts[low:high])
        blocks = arrays.concat_ranges(starts[low:high] // 64, block_counts[low:high])
        skipped_low = np.maximum(starts[rows] - 64 * blocks, 0).astype(np.uint64)
        skipped_high = np.maximum(64 * blocks + 64 - ends[rows], 0).astype(np.uint64)
        lanes = (_ALL_LANES << skipped_low) & (_ALL_LANES >> skipped_high)
        matches, lanes = match_lanes_within_radius(
            planes, fingerprints[rows], blocks, lanes, radius
        )
        hits, lane = np.nonzero(_bits(lanes))
        yield rows[matches[hits]], 64 * blocks[matches[hits]] + lane


def find_spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a forest with the same connected components as ``find_close_pairs``.

    Each non-root fingerprint links to its root, so there are fewer edges than fingerprints.
    """
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    for left, right in find_close_pairs(buckets, fingerprints.view(np.uint64), radius):
        left = roots[nodes[left]]
        right = roots[nodes[right]]
        while (needs_merge := left != right).any():
            left = left[needs_merge]
            right = right[needs_merge]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            left, right = roots[left], roots[right]
    has_parent = roots != np.arange(len(roots))
    return distinct[has_parent], distinct[roots[has_parent]]
