"""Token IDs match the reference tokenizer after sequence packing and token file round trips."""

import heapq
import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tillcast.errors import SettingsError
from tillcast.llm import packing, queries, recipe, tokens
from tillcast.llm.batches import sizes_to_offsets
from tillcast.llm.huffman import HuffmanCode, compute_code_lengths
from tillcast.llm.token_files import read_token_files, write_token_files
from tillcast.sources.tables import load

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def make_reference_encoder(vocab_name: str, end_id: int):
    tokenizer = Tokenizer.from_str(tokens.Vocabulary(vocab_name, end_id).definition)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_word_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 8)
    monkeypatch.setattr(tokens, "_MAX_CACHED_IDS", 9000)
    rng = random.Random(0)
    fragments = [*set("".join(filter(None, EDGE_CASE_TEXTS))), *"    \n\n..,,aS"]
    fragments += ["'s", "'ll", "<|endoftext|>", "overlongwordstem"]
    encoder = tokens._WordEncoder(tokens.Vocabulary(name, 0).definition)
    reference = make_reference_encoder(name, 0)
    for _ in range(12):
        texts = [
            "".join(rng.choices(sorted(fragments), k=rng.randrange(30)))
            for _ in range(200)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == [
            reference(text)[:-1].tolist() for text in texts
        ]


def get_sequence_sizes(placements) -> list[int]:
    """Assert that each sequence is contiguous and return the sequence sizes."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


def get_planned_sequence_sizes(histogram: dict, capacity: int) -> list[int]:
    placements, ranks = [], defaultdict(list)
    for (
        size,
        first_rank,
        n_pieces,
        first_seq,
        per_sequence,
        offset,
    ) in packing.plan_packing(histogram, capacity):
        ranks[size] += range(first_rank, first_rank + n_pieces)
        placements += [
            (first_seq + n // per_sequence, offset + n % per_sequence * size, size)
            for n in range(n_pieces)
        ]
    assert ranks == {size: list(range(n)) for size, n in histogram.items()}
    return get_sequence_sizes(placements)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)))
def test_packing_plan_places_each_piece_once(histogram):
    sizes = get_planned_sequence_sizes(histogram, 40)
    assert all(size <= 40 for size in sizes) and sum(size <= 20 for size in sizes) <= 1


def test_exact_fit_packing_outperforms_best_fit():
    assert get_planned_sequence_sizes({51: 6, 27: 6, 26: 6, 23: 12}, 100) == [100] * 9


def test_packing_plan_size_stays_bounded_for_large_piece_counts():
    rng = random.Random(0)
    histogram = Counter(
        min(int(rng.lognormvariate(6, 1)) + 1, 2048) for _ in range(20_000)
    )
    plan = packing.plan_packing(
        {size: n * 10**9 for size, n in histogram.items()}, 2048
    )
    n_sequences = max(
        entry.first_sequence + entry.n_pieces // entry.per_sequence for entry in plan
    )
    assert (
        len(plan) < 20_000
        and n_sequences <= 1.002 * 10**9 * sum(histogram.elements()) / 2048
    )


def test_packed_pieces_match_tokenizer_with_near_optimal_sequence_count(spark, folders):
    packed = queries.packed_pieces(spark, folders["small"]).collect()
    encode = make_reference_encoder(WORDS, 0)
    expected = []
    for row in load(spark, folders["small"], "documents").collect():
        ids = encode(row.text)
        chunks = [ids[start : start + 2048] for start in range(0, len(ids), 2048)]
        expected += [
            (row.doc_id, n, n * 2048, len(chunk), zlib.crc32(chunk))
            for n, chunk in enumerate(chunks)
        ]
    assert_same_rows([row[:5] for row in packed], expected)
    sizes = get_sequence_sizes(
        (row.sequence_id, row.offset, row.length) for row in packed
    )
    assert max(sizes) == 2048 and len(sizes) <= math.ceil(sum(sizes) / 2048) + 2


def test_packs_and_assembles_edge_case_rows_and_duplicate_ids(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(0, 4000), "a " * 2047]),
        (3, "one"),
        (None, "no id"),
    ]
    packed = packing.pack(
        with_conflicting_columns(recipe.build_training_chunks(documents(spark, rows)))
    )
    assembled = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    assert all(
        assembled[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids
        for row in packed.collect()
    )
    encode = make_reference_encoder(WORDS, 0)
    assert sum(map(len, assembled.values())) == sum(
        encode(text).nbytes for _, text in rows
    )
    with pytest.raises(SettingsError):
        packing.pack(packed, capacity=100)


@given(st.lists(st.integers(1, 10**4), min_size=2, max_size=6))
@settings(deadline=None, max_examples=40)
def test_code_lengths_are_optimal_under_length_limit(counts):
    codes = (
        lengths
        for lengths in product((1, 2, 3), repeat=len(counts))
        if sum(2.0**-n for n in lengths) <= 1
    )
    assert compute_code_lengths(np.array(counts), 3) @ counts == min(
        np.dot(lengths, counts) for lengths in codes
    )
    heap, unconstrained_cost = sorted(counts), 0
    while len(heap) > 1:
        heapq.heappush(heap, merged := heapq.heappop(heap) + heapq.heappop(heap))
        unconstrained_cost += merged
    assert compute_code_lengths(np.array(counts), 10) @ counts == unconstrained_cost


def test_blocks_decode_independently():
    rng = np.random.default_rng(0)
    code = HuffmanCode(
        np.arange(40) * 3, compute_code_lengths(2 ** np.arange(40), 24), block_size=16
    )
    sizes = [1, 16, 17, 400, 1]
    ids = rng.integers(40, size=sum(sizes)) * 3
    encoded = code.encode(ids, sizes_to_offsets(sizes))
    assert code.lengths.max() == 24 and np.array_equal(code.decode(encoded), ids)
    start_bit = encoded.payload_offsets[3] * 8 + encoded.checkpoints[4 + 5]
    corrupted = np.where(
        np.arange(len(encoded.payload)) < start_bit // 8, 255, encoded.payload
    )
    assert np.array_equal(
        code.decode_blocks(corrupted, np.array([start_bit]), np.array([16])),
        ids[34 + 80 :][:16],
    )


def test_token_files_round_trip_all_rows_sorted_by_doc_id(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, prose(0, 30_000), *(prose(n, n) for n in range(60))]
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *((n**3, text) for n, text in enumerate(texts)),
    ]
    out_dir = str(tmp_path / "tokens")
    encode = make_reference_encoder(BYTES, 2)
    write_token_files(
        with_conflicting_columns(documents(spark, rows[::-1])),
        recipe.load_archive_vocabulary(),
        out_dir,
    )

    encoded = [encode(text) for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), ids.tobytes())
        for (doc_id, _), start, ids in zip(rows, starts, encoded)
    ]
    assert_same_rows(read_token_files(spark, out_dir), expected)
    assert_same_rows(read_token_files(spark, out_dir, range(8, 28)), expected[5:7])
    tables = [
        pq.read_table(path)
        for path in sorted(Path(out_dir, "documents").glob("*.parquet"))
    ]
    stored = pa.concat_tables(tables)
    assert len(tables) > 1 and stored["doc_id"].to_pylist() == [
        doc_id for doc_id, _ in rows
    ]
    assert sum(map(len, stored["payload"].to_pylist())) < sum(map(len, encoded))


@pytest.mark.parametrize("texts", [[], [None]])
def test_token_files_handle_empty_input_and_null_text(spark, tmp_path, texts):
    write_token_files(
        documents(spark, texts), recipe.load_archive_vocabulary(), str(tmp_path)
    )
    assert [row.ids for row in read_token_files(spark, str(tmp_path)).collect()] == [
        b"\2\0\0\0"
    ] * len(texts)


def test_token_file_index_matches_tokenizer(spark, folders):
    encode = make_reference_encoder(BYTES, 2)
    start = 0
    expected = []
    for row in sorted(load(spark, folders["small"], "documents").collect()):
        ids = encode(row.text)
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_file_index(spark, folders["small"]), expected)
