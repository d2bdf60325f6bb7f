"""Tokenize full documents using a vocabulary file from the ``tokenizers`` library.

Token ids are packed into binary values as little-endian unsigned integers, so Spark can slice,
concatenate and checksum them without processing individual elements.
"""

import json
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from tillcast.errors import SettingsError
from tillcast.llm.batches import (
    to_binary_array,
    flatten_bytes,
    map_values,
    sizes_to_offsets,
    ranges,
)
from tillcast.llm.documents import document_id, sanitize_text

ID_TYPE = np.dtype("<u4")

_SLOT_BITS = 21
_KEY_BYTES = 15
_MAX_CACHED_IDS = 1 << 24
_WORDS_PER_CALL = 256
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
# The separator cannot occur inside a word, because text is split at the space it contains.
_SEPARATOR = "\x7f \x7f"


class Vocabulary:
    """A tokenizer definition, loaded on the driver so that executors don't need the file.

    Args:
        name: File name within ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
        end_id: End-of-text token id appended to every text.
        by_words: Encode each distinct word once per worker, which is several times faster. The ids
            are identical provided that no token spans a visible character and following whitespace,
            or a letter and a following full stop or comma, and the tokenizer adds no prefix.
    """

    def __init__(
        self, name: str, end_id: int, by_words: bool = False, folder: str | None = None
    ):
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise SettingsError(f"set TOKENIZER_DIR to the folder that holds {name}")
        self.definition = Path(folder, name).read_text(encoding="utf-8")
        self.end_id, self.by_words = end_id, by_words
        config = json.loads(self.definition)
        vocab = config["model"]["vocab"]
        vocab_ids = vocab.values() if isinstance(vocab, dict) else range(len(vocab))
        self.n_ids = 1 + max(
            end_id, *vocab_ids, *(token["id"] for token in config["added_tokens"])
        )


def tokenize(
    documents: DataFrame, vocabulary: Vocabulary, id_type: np.dtype = ID_TYPE
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and binary ``ids`` per row. The end id is the only special token added.

    Null or empty text yields only the end id.
    """
    # Workers reuse broadcast values across tasks, so the encoder and its word cache are reused too.
    worker_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )
    encoder_type = _WordEncoder if vocabulary.by_words else _TextEncoder
    end_id = vocabulary.end_id

    def encode(texts):
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = encoder_type(
                worker_state.value["definition"]
            )
        ids, offsets = worker_state.value["encoder"].encode(texts)
        terminated_ids = np.insert(ids.astype(id_type, copy=False), offsets[1:], end_id)
        return np.diff(offsets) + 1, to_binary_array(
            terminated_ids, offsets + np.arange(len(offsets))
        )

    return map_values(
        documents.select(document_id(), sanitize_text()),
        "text",
        "n_tokens long, ids binary",
        encode,
    )


class _TextEncoder:
    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        return self._encode_each(texts.to_pylist())

    def _encode_each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        id_arrays = [
            np.array(encode([text], add_special_tokens=False)[0].ids, ID_TYPE)
            for text in texts
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *id_arrays]), sizes_to_offsets(
            [len(ids) for ids in id_arrays]
        )


class _WordEncoder(_TextEncoder):
    """Encoder with a fixed-size word cache that calls the tokenizer only on cache misses.

    Each slot stores the word's bytes and length, so hits are exact, plus the location of its ids in a pool.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._slots = np.zeros((1 << _SLOT_BITS, 3), np.uint64)
        self._pool = np.empty(_MAX_CACHED_IDS, ID_TYPE)
        self._n_pooled = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._n_pooled >= _MAX_CACHED_IDS:
            self._slots[:], self._n_pooled = 0, 0
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _find_word_offsets(data, text_offsets)
        lengths = np.diff(word_offsets)
        head, tail = _build_cache_keys(data, word_offsets[:-1], lengths)
        slot = (
            (head * 0x9E3779B97F4A7C15 ^ head >> 29 ^ tail) * 0xBF58476D1CE4E5B9
            >> 64 - _SLOT_BITS
        ).view(np.int64)
        cached_head, cached_tail, pool_refs = self._slots.take(slot, axis=0).T

        misses = np.flatnonzero((cached_head != head) | (cached_tail != tail))
        uncached_words = (
            to_binary_array(data, word_offsets).take(misses).dictionary_encode()
        )
        pool_refs[misses] = self._learn(uncached_words.dictionary)[
            uncached_words.indices.to_numpy()
        ]
        cacheable = misses[lengths[misses] <= _KEY_BYTES]
        self._slots[slot[cacheable]] = np.column_stack(
            [head[cacheable], tail[cacheable], pool_refs[cacheable]]
        )

        starts = (pool_refs >> 32).view(np.int64)
        sizes = (pool_refs & 0xFFFFFFFF).view(np.int64)
        return (
            self._pool[ranges(starts, sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Append the words' token ids to the pool and return ``offset << 32 | token_count`` for each word.

        Words are batched into each tokenizer call. The separator is its own token, so no token spans two words.
        """
        words = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        ids, _ = self._encode_each(
            [
                _SEPARATOR.join([*words[i : i + _WORDS_PER_CALL], ""])
                for i in batch_starts
            ]
        )
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        sizes = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        starts = self._n_pooled + sizes_to_offsets(sizes)
        self._n_pooled = starts[-1]
        if self._n_pooled > len(self._pool):
            self._pool = np.resize(self._pool, self._n_pooled)
        self._pool[starts[0] : starts[-1]] = ids[~is_separator]
        return (starts[:-1] << 32 | sizes).view(np.uint64)


def _build_cache_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word into two uint64 values: its first eight bytes, and its next seven bytes plus its length."""
    uint64_windows = np.ndarray(
        len(data) + 8, "<u8", np.pad(data, (0, 16)), strides=(1,)
    )
    key_lengths = np.minimum(lengths, _KEY_BYTES + 1)
    head = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(key_lengths, 8)]
    return (
        head,
        uint64_windows[starts + 8] & _LOW_BYTE_MASKS[(key_lengths - 8).clip(0, 7)]
        | key_lengths.view(np.uint64) << 56,
    )


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find UTF-8 word boundaries: between a visible character and a space or newline, or a letter and ``.,``."""
    padded = np.pad(data, (2, 1))
    second_prev_byte = padded[:-2]
    prev_byte = padded[1:-1]
    next_byte = padded[2:]
    # Every non-ASCII whitespace character has one of these values as its second-to-last byte.
    maybe_space = np.logical_or.reduce(
        [second_prev_byte == byte for byte in (0x80, 0x81, 0x9A, 0xA0, 0xC2)]
    )
    after_visible = (prev_byte > ord(" ")) & ((prev_byte < 0x80) | ~maybe_space)
    after_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = after_visible & ((next_byte == ord(" ")) | (next_byte == ord("\n")))
    is_boundary |= after_letter & ((next_byte == ord(".")) | (next_byte == ord(",")))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
