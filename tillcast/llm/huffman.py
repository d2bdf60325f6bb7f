"""Length-limited canonical Huffman coding, vectorized over batches of token ids.

A document's codes are concatenated, most significant bit first, and its last byte is zero-padded.
A checkpoint records the bit offset of every ``block_size``-th id. Decoding can start at any
checkpoint, so all blocks of a batch are decoded in lockstep, with one table lookup per id.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from tillcast.llm.batches import sizes_to_offsets, ranges

# A code must fit in a four-byte window when it starts at any bit of the first byte.
MAX_CODE_BITS = 24


class EncodedBatch(NamedTuple):
    """Encoded documents as flat arrays. Checkpoints are bit offsets from their document's first byte."""

    n_tokens: np.ndarray
    payload: np.ndarray
    payload_offsets: np.ndarray
    checkpoints: np.ndarray


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` for positive counts, using package-merge.

    See Larmore and Hirschberg, "A fast algorithm for optimal length-limited Huffman codes" (1990).
    """
    n = len(counts)
    if n <= 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = weights = counts[order].astype(np.int64)
    leaf_masks = [np.ones(n, bool)]
    for _ in range(max_bits - 1):
        merged = np.concatenate(
            [leaves, weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)]
        )
        merged_order = np.argsort(merged, kind="stable")
        weights = merged[merged_order]
        leaf_masks.append(merged_order < n)
    lengths = np.zeros(n, np.int64)
    n_selected = 2 * n - 2
    for leaf_mask in reversed(leaf_masks):
        n_leaves = np.count_nonzero(leaf_mask[:n_selected])
        lengths[order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code for the given code lengths. Codes are assigned in order of length, then id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, block_size: int):
        order = np.lexsort((ids, lengths))
        self.ids = ids[order].astype(np.int64)
        self.lengths = lengths[order].astype(np.int64)
        self.block_size = block_size
        self._table_bits = int(self.lengths.max(initial=1))
        self._table_rows = 1 << (self._table_bits - self.lengths)

    def n_blocks(self, n_tokens: np.ndarray) -> np.ndarray:
        """Return the number of blocks, and therefore checkpoints, for each document's token count."""
        return -(-n_tokens // self.block_size)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedBatch:
        """Encode the documents ``ids[offsets[i]:offsets[i + 1]]``, which must all be non-empty."""
        code_by_id, length_by_id = self._encoding_tables
        bit_lengths = length_by_id[ids]
        bit_lengths[offsets[1:] - 1] += (
            -np.add.reduceat(bit_lengths, offsets[:-1], dtype=np.uint8) & 7
        )
        bit_offsets = sizes_to_offsets(bit_lengths)
        word_indices = bit_offsets[:-1] >> 5
        shifts = bit_offsets[:-1].astype(np.uint8) & 31

        # Merge codes that start in the same 32-bit word into 64 bits; the low half overflows into the next word.
        word_starts = np.concatenate(
            [[0], np.flatnonzero(word_indices[1:] != word_indices[:-1]) + 1]
        )
        merged = np.bitwise_or.reduceat(code_by_id[ids] >> shifts, word_starts)
        words = np.append(merged >> np.uint64(32), np.uint64(0)).astype(np.uint32)
        words[1:] |= merged.astype(np.uint32)

        n_tokens = np.diff(offsets)
        doc_indices, block_indices = self._blocks(n_tokens)
        checkpoints = (
            bit_offsets[offsets[doc_indices] + block_indices * self.block_size]
            - bit_offsets[offsets[doc_indices]]
        )
        return EncodedBatch(
            n_tokens,
            words.astype(">u4").view(np.uint8),
            bit_offsets[offsets] >> 3,
            checkpoints,
        )

    def decode(self, batch: EncodedBatch) -> np.ndarray:
        """Decode all documents in a batch into one flat array of token ids."""
        doc_indices, block_indices = self._blocks(batch.n_tokens)
        sizes = np.minimum(
            batch.n_tokens[doc_indices] - block_indices * self.block_size,
            self.block_size,
        )
        return self.decode_blocks(
            batch.payload,
            batch.payload_offsets[doc_indices] * 8 + batch.checkpoints,
            sizes,
        )

    def decode_blocks(
        self, payload: np.ndarray, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode ``sizes[i]`` ids starting at each checkpoint, without decoding the preceding data."""
        id_by_prefix, length_by_prefix = self._decoding_tables
        padded = np.concatenate([payload, np.zeros(3, np.uint8)])
        windows = np.ndarray(len(payload), ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        positions = bit_offsets.astype(np.int64)
        decoded = np.empty((sizes.max(initial=0), len(sizes)), np.uint32)
        for row in decoded:
            window = windows.take(positions >> 3, mode="clip") << (
                positions.astype(np.uint32) & 7
            )
            prefix = window >> (32 - self._table_bits)
            row[:] = id_by_prefix[prefix]
            positions += length_by_prefix[prefix]
        return decoded.T[np.arange(len(decoded)) < sizes[:, None]]

    def _blocks(self, n_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's document index and its index within that document."""
        n_blocks = self.n_blocks(n_tokens)
        return np.repeat(np.arange(len(n_blocks)), n_blocks), ranges(
            np.zeros_like(n_blocks), n_blocks
        )

    @cached_property
    def _encoding_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from token id to its code (left-aligned in 64 bits) and code length."""
        size = self.ids.max(initial=0) + 1
        code_by_id = np.zeros(size, np.uint64)
        length_by_id = np.zeros(size, np.uint8)
        code_by_id[self.ids] = sizes_to_offsets(self._table_rows)[:-1].astype(
            np.uint64
        ) << (64 - self._table_bits)
        length_by_id[self.ids] = self.lengths
        return code_by_id, length_by_id

    @cached_property
    def _decoding_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from the next bits of the stream to the matching token id and its code length."""
        rows_per_code = self._table_rows
        return np.repeat(self.ids.astype(np.uint32), rows_per_code), np.repeat(
            self.lengths.astype(np.uint8), rows_per_code
        )
