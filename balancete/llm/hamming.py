"""Bit-sliced search for 64-bit fingerprints within a Hamming radius, with 64 comparisons per machine word.

Fingerprints are stored as bit planes: in each block of 64, word `p` holds bit `p` of every fingerprint, one per lane.
A probe's distances to a whole block are accumulated with bitwise adders into counters that are also bit-sliced.
A lane is masked out when its count exceeds the radius, and a block is pruned once it has no active lanes.
"""

from collections.abc import Iterator

import numpy as np

from balancete.llm.arrays import lengths_to_bounds, concat_ranges, find_run_bounds

BITS = LANES = 64
ALL_LANES_MASK = np.uint64(2**LANES - 1)
PLANES_BETWEEN_CHECKS = 8
# Number of (probe, block) comparisons per batch.
BATCH_SIZE = 2**14


def _to_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: `planes[p, b]` holds bit `p` of fingerprint `64 * b + lane` at position `lane`."""
    bits = _to_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).reshape(
        -1, LANES, BITS
    )
    packed = np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")[:, :, 0]


def find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    active_mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's active lanes. Return the comparison indices and lanes within `radius`."""
    comparison_indices = np.arange(len(probes))
    counter_width = max(radius.bit_length(), 1)
    # Initialise the counters so that they overflow exactly when the distance exceeds the radius.
    initial_count = 2**counter_width - 1 - radius
    counter = [
        np.full(
            len(probes), ALL_LANES_MASK if initial_count >> bit & 1 else 0, np.uint64
        )
        for bit in range(counter_width)
    ]
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ (probes >> bit & 1) * ALL_LANES_MASK
            for bit in (plane, plane + 1)
        )
        # A carry-save adder consumes two planes per step; only its carry propagates to the higher bits.
        partial_sum = diff_a ^ diff_b
        counter[0], carry = (
            counter[0] ^ partial_sum,
            diff_a & diff_b | counter[0] & partial_sum,
        )
        for bit in range(1, counter_width):
            counter[bit], carry = counter[bit] ^ carry, counter[bit] & carry
        active_mask = active_mask & ~carry
        if (plane + 2) % PLANES_BETWEEN_CHECKS == 0:
            remaining = np.flatnonzero(active_mask)
            comparison_indices, probes, blocks, active_mask = (
                comparison_indices[remaining],
                probes[remaining],
                blocks[remaining],
                active_mask[remaining],
            )
            counter = [bits[remaining] for bits in counter]
    rows, lanes = np.nonzero(_to_bits(active_mask))
    return comparison_indices[rows], lanes


def find_near_pairs(
    fingerprints: np.ndarray, bounds: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of same-bucket fingerprints within `radius`, in batches of bounded size."""
    planes = to_bit_planes(fingerprints)
    bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
    probes = np.flatnonzero(bucket_ends > np.arange(1, len(bucket_ends) + 1))
    first_blocks = (probes + 1) // LANES
    block_counts = (bucket_ends[probes] - 1) // LANES - first_blocks + 1
    batch_bounds = find_run_bounds(lengths_to_bounds(block_counts)[:-1] // BATCH_SIZE)
    for batch in map(slice, batch_bounds[:-1], batch_bounds[1:]):
        probe_indices = np.repeat(probes[batch], block_counts[batch])
        block_indices = concat_ranges(first_blocks[batch], block_counts[batch])
        lanes_through_probe = np.maximum(
            probe_indices + 1 - block_indices * LANES, 0
        ).astype(np.uint64)
        lanes_past_bucket = np.maximum(
            (block_indices + 1) * LANES - bucket_ends[probe_indices], 0
        ).astype(np.uint64)
        active_mask = (
            ALL_LANES_MASK << lanes_through_probe & ALL_LANES_MASK >> lanes_past_bucket
        )
        matches, lanes = find_lanes_within_radius(
            planes, fingerprints[probe_indices], block_indices, active_mask, radius
        )
        yield probe_indices[matches], block_indices[matches] * LANES + lanes


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so that every node points to the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def find_spanning_edges(
    fingerprints: np.ndarray, bounds: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per fingerprint, preserving the connected components of the buckets' near pairs."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in find_near_pairs(fingerprints.view(np.uint64), bounds, radius):
        _union_sets(roots, node_indices[left], node_indices[right])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]
