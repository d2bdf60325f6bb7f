"""Bit-sliced search for 64-bit fingerprints within a Hamming distance of one another.

Fingerprints are stored as bit planes: word ``w`` of plane ``b`` holds bit ``b`` of the 64 fingerprints
in block ``w``. One XOR then compares a bit of a probe with a whole block, and the 64 distances are
kept in vertical counters updated by carry-save adders. A block is pruned as soon as all of its
distances exceed the radius.
"""

import numpy as np

from tillcast.llm.batches import ranges, chunk_ranges_by_size
from tillcast.llm.components import union_edges

BITS = 64

_PLANES_PER_STEP = 8
_COMPARISON_BATCH_SIZE = 1 << 14
_ALL_LANES = np.uint64(2**BITS - 1)


def to_bit_matrix(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def cluster_fingerprints(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> np.ndarray:
    """Transitively cluster fingerprints within ``radius``, returning the smallest index in each one's cluster.

    Fingerprint ``i`` is compared with ``fingerprints[i + 1:ends[i]]``. Matches are merged as they
    are found, so memory stays bounded even if all fingerprints match.
    """
    planes = _to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    probe_indices = np.flatnonzero(ends > roots + 1)
    first_block = (probe_indices + 1) // BITS
    n_blocks = (ends[probe_indices] - 1) // BITS - first_block + 1
    for start, end in chunk_ranges_by_size(n_blocks, _COMPARISON_BATCH_SIZE):
        batch_probes = np.repeat(probe_indices[start:end], n_blocks[start:end])
        blocks = ranges(first_block[start:end], n_blocks[start:end])
        lane_masks = _lane_mask_from(
            batch_probes + 1 - blocks * BITS
        ) & ~_lane_mask_from(ends[batch_probes] - blocks * BITS)
        matched, lane_masks = _match_within_radius(
            planes, fingerprints[batch_probes], blocks, lane_masks, radius
        )
        match_rows, match_lanes = np.nonzero(to_bit_matrix(lane_masks))
        roots = union_edges(
            roots,
            batch_probes[matched][match_rows],
            blocks[matched][match_rows] * BITS + match_lanes,
        )
    return roots


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    return np.ascontiguousarray(
        np.packbits(to_bit_matrix(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < BITS,
        _ALL_LANES << first_lane.clip(0, BITS - 1).astype(np.uint64),
        np.uint64(0),
    )


def _match_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block. Return the matching indices and lane masks."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    n_digits = radius.bit_length()
    bias = 2**n_digits - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES * (bias >> digit & 1))
        for digit in range(n_digits)
    ]
    candidates = np.arange(len(probes))
    for first_bit in range(0, BITS, _PLANES_PER_STEP):
        carries = [
            planes[bit][blocks] ^ -(probes >> bit & 1)
            for bit in range(first_bit, first_bit + _PLANES_PER_STEP)
        ]
        for digit in range(n_digits):
            counters[digit], carries = _carry_save_add(counters[digit], carries)
        lane_masks = lane_masks & ~np.bitwise_or.reduce(carries)
        remaining = np.flatnonzero(lane_masks)
        candidates, probes, blocks, lane_masks, *counters = (
            values[remaining]
            for values in (candidates, probes, blocks, lane_masks, *counters)
        )
        if not len(candidates):
            break
    return candidates, lane_masks


def _carry_save_add(
    digit: np.ndarray, addends: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add planes to a counter digit of the same weight, two at a time. Carries have twice that weight."""
    carries = []
    for a, b in zip(addends[::2], [*addends[1::2], np.uint64(0)]):
        partial_sum = a ^ b
        carries.append(a & b | digit & partial_sum)
        digit = digit ^ partial_sum
    return digit, carries
