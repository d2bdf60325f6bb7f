"""Test SimHash fingerprints and connected components against a brute-force all-pairs reference."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tillcast.llm import queries, simhash
from tillcast.llm.components import find_connected_components
from tillcast.llm.hamming import cluster_fingerprints
from tillcast.sources.tables import load


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(fingerprints: list[int], radius: int = 4) -> list[int]:
    array = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(array[:, None] ^ array) <= radius
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def make_clustered_fingerprints(n: int) -> list[int]:
    """Generate fingerprints: a third in one cluster, a third chained near the Hamming radius, and a third random."""
    rng = random.Random(n)
    fingerprints = [rng.getrandbits(64)]
    for index in range(1, n):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        fingerprints.append(
            [fingerprints[0], fingerprints[max(index - 3, 0)], rng.getrandbits(64)][
                index % 3
            ]
            ^ flip_mask
        )
    return rng.sample(fingerprints, n)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 18])
def test_bit_sliced_comparison_matches_popcount(radius):
    fingerprints = make_clustered_fingerprints(700)
    group_ends = np.where(np.arange(700) < 333, 333, 700)
    expected = reference_components(fingerprints[:333], radius) + [
        333 + n for n in reference_components(fingerprints[333:], radius)
    ]
    assert (
        cluster_fingerprints(
            np.array(fingerprints, np.uint64), group_ends, radius
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("n_fingerprints", [10, 10**8, 10**10, 10**13])
def test_bucket_masks_tolerate_any_four_bit_flips(n_fingerprints):
    rng = random.Random(0)
    masks = simhash._build_bucket_masks(n_fingerprints, 4)
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)


def test_tiling_oversized_cells_preserves_components(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(simhash, "CELL_ROWS", 24)
    fingerprints = make_clustered_fingerprints(1200)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    components_df = simhash.link_fingerprints(
        spark.createDataFrame(enumerate(signed), "doc_id long, fingerprint long")
    )
    assert_same_rows(
        components_df.select("doc_id", "component_id"),
        enumerate(reference_components(fingerprints)),
    )


def test_long_shuffled_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(100), 100)
    edges_df = spark.createDataFrame(
        [sorted(pair) for pair in zip(nodes, nodes[1:])], "parent long, node long"
    )
    assert_same_rows(
        find_connected_components(edges_df), [(node, 0) for node in range(1, 100)]
    )


def test_query_matches_all_pairs_reference(spark, folders):
    rows = sorted(load(spark, folders["medium"], "documents").collect())
    fingerprints = [plain_fingerprint(row.text) for row in rows]
    expected = zip(rows, fingerprints, reference_components(fingerprints))
    actual_df = queries.simhash_components(spark, folders["medium"])
    assert_same_rows(
        actual_df,
        [
            (row.doc_id, f"{value:016x}", rows[root].doc_id)
            for row, value, root in expected
        ],
    )


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, prose(0, 140_000), "same " * 70_000]
    actual = sorted(simhash.compute_fingerprints(documents(spark, texts)).collect())
    assert [row.fingerprint % 2**64 for row in actual] == list(
        map(plain_fingerprint, texts)
    )


def test_deduplication_keeps_one_document_per_cluster(spark):
    text = prose(1, 3000)
    rows = [
        (7, text),
        (3, text.upper()),
        (9, text + " more"),
        (4, None),
        (5, " "),
        (6, "alone"),
        (6, "alone"),
    ]
    df = with_conflicting_columns(documents(spark, [*rows, (None, "no id")]))
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, text.upper()), (4, None), (6, "alone"), (None, "no id")],
    )


def test_links_rows_by_fingerprint_regardless_of_id(spark):
    distant_fingerprint = 0xFFFF << 32
    rows = [
        (1, 0),
        (None, 0xF),
        (8, 0xFF),
        (5, 1),
        (5, distant_fingerprint),
        (9, distant_fingerprint + 1),
        (None, -1),
        (2, None),
    ]
    components_df = simhash.link_fingerprints(
        spark.createDataFrame(rows, "doc_id long, fingerprint long")
    )
    assert_same_rows(
        components_df,
        [
            (*row, component_id)
            for row, component_id in zip(rows, [1, 1, 1, 1, 5, 5, None, None])
        ],
    )


def test_deduplication_keeps_distinct_texts_with_same_id(spark, as_if_large):
    text_a, text_b, text_c = (prose(seed, 200) for seed in range(3))
    rows = [
        (5, text_a, "en"),
        (5, text_a, "de"),
        (5, text_b, "en"),
        (6, text_b, "en"),
        (None, text_a, "en"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, [*rows, *[(None, text_c, "en")] * 2])
    )
    assert_same_rows(
        deduplicated_df.drop("source"),
        [(5, text_a, "de"), (5, text_b, "en"), (None, text_c, "en")],
    )
