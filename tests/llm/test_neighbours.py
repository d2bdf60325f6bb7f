"""Test that approximate nearest neighbour search has high recall against brute force and returns exact scores."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tillcast.llm import queries
from tillcast.llm.neighbours import SearchSettings, find_nearest_neighbours
from tillcast.llm.projected_search import Shard, chi_square_quantile
from tillcast.sources.tables import load

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def recall(neighbours_df, vectors: np.ndarray, k: int = 20) -> float:
    by_query, n_hits = defaultdict(list), 0
    for row in sorted(neighbours_df.collect()):
        by_query[row.query_id].append(row)
    assert sorted(by_query) == list(range(0, len(vectors), 20))
    for query_id, rows in by_query.items():
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, k + 1)) and len(
            set(ids) - {query_id}
        ) == k
        assert [row.score for row in rows] == pytest.approx(scores[ids], rel=1e-12)
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        scores[query_id] = -math.inf
        n_hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k].tolist()))
    return n_hits / k / len(by_query)


def test_chi_square_quantiles():
    assert [
        chi_square_quantile(0.95, 2),
        chi_square_quantile(0.99, 12),
    ] == pytest.approx([5.991, 26.217], abs=1e-3)


def test_tree_yields_all_points_by_distance_and_search_terminates_early():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((40, 32)).repeat(
        200, axis=0
    ) + 0.1 * rng.standard_normal((8000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    points = vectors @ rng.standard_normal((32, 12))
    shard = Shard(np.arange(8000), vectors, points)
    batches = list(shard.nearest_first(points[0]))
    expected = np.sort(((points - points[0]) ** 2).sum(axis=1))
    assert np.concatenate([distances for _, distances, _ in batches]) == pytest.approx(
        expected, abs=1e-9
    )

    remaining_batches = iter(batches)
    shard.nearest_first = lambda _: remaining_batches
    ids, _ = shard.search(
        0, vectors[0], points[0], 1.0, -math.inf, 5, chi_square_quantile(0.999, 12)
    )
    assert ids.tolist() == np.argsort(-vectors @ vectors[0])[1:6].tolist() and list(
        remaining_batches
    )


def test_query_recall(spark, folders):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(load(spark, folders["large"], "embeddings").collect())
        ]
    )
    assert (
        recall(queries.embedding_neighbours(spark, folders["large"]), vectors) >= 0.97
    )


def test_recall_across_cells_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24)) * rng.lognormal(0, 0.4, (3000, 1))
    vectors[::3] = 2 * vectors[0]
    vectors[::6] += 0.01 * rng.standard_normal((500, 24))
    vectors = vectors.astype(np.float32)
    df = spark.createDataFrame(enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    settings = SearchSettings(shard_rows=200, block_queries=60, sample_rows=100)
    assert (
        recall(
            find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 20, settings),
            vectors,
        )
        >= 0.97
    )


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (12, [2.0]),
        (11, [2.0, 5.0]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([*rows, (13, [-1.0, 0.0])], EMBEDDINGS_SCHEMA)
    )
    actual = sorted(find_nearest_neighbours(df, df.filter("vec_id <= 10")).collect())
    assert list(map(tuple, actual)) == [
        (10, 1, 11, 2.0),
        (10, 2, 12, 2.0),
        (10, 3, 13, -1.0),
    ]
    assert find_nearest_neighbours(df.limit(0), df).count() == 0
