"""Approximate maximum inner product search using stable random projections and a distributed kd-tree.

An extra coordinate maps all vectors onto a sphere, reducing the problem to nearest-neighbour search.
The top levels of the kd-tree are fitted on a sample of the projected points and assign every vector
to a cell. Each query probes its own (primary) cell first, then only the cells that the chi-square
test can't prune. Large cells are split into shards and their queries into blocks, so every task
holds a bounded number of vectors and queries. ``projected_search`` runs the search within each task.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.errors import SettingsError
from tillcast.functions.columns import alias_columns
from tillcast.llm.projected_search import (
    KdTree,
    Shard,
    chi_square_quantile,
    stopping_radius,
)
from tillcast.sources.workspace import materialize, sized

_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_MIN_SAMPLE_PER_CELL = 16
_MAX_SAMPLE_PER_CELL = 256


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the index.

    Attributes:
        confidence: Probability of finding each true neighbour.
        dimensions: Number of projections. Must be even.
        shard_rows: Number of vectors indexed per task.
        block_queries: Number of queries processed per task.
        sample_rows: Maximum sample size for fitting the top levels of the tree. Also bounds
            the number of cells. All vectors are indexed regardless of the sample.
    """

    confidence: float = 0.98
    dimensions: int = 12
    shard_rows: int = 16_384
    block_queries: int = 2_048
    sample_rows: int = 262_144
    seed: int = 0


class _Projection:
    def __init__(self, width: int, max_norm: float, settings: SearchSettings):
        self.width, self.longest = width, max_norm
        self._matrix = np.random.default_rng(settings.seed).standard_normal(
            (width + 1, settings.dimensions)
        )

    def matrix_of(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix = np.zeros((len(vectors), self.width))
        mask = np.arange(self.width) < pc.list_value_length(vectors).to_numpy()[:, None]
        matrix[mask] = pc.list_flatten(vectors).to_numpy()
        return matrix

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        extra_coord = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
        return np.column_stack([scaled, extra_coord]) @ self._matrix

    def of_queries(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the projected queries and the factors that convert cosines on the sphere to inner products."""
        norms = np.linalg.norm(queries, axis=1)
        return queries / norms[:, None] @ self._matrix[:-1], norms * self.longest


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the inner product of the original
    vectors in double precision, and ties go to the smaller id. A query never matches its own id.

    Rows are dropped if the id or vector is null, or if the vector is zero or contains a null or
    non-finite value. Short vectors are zero-padded. Rows are deduplicated by id, keeping the vector
    that sorts first. Other columns are ignored. If either input is empty, no rows are returned.
    """
    if k < 1 or settings.dimensions % 2 or not 0 < settings.confidence < 1:
        raise SettingsError(
            "k must be positive, dimensions even, and confidence between 0 and 1"
        )
    # Among identical vectors only the k + 1 smallest ids can be returned, so skip indexing the rest.
    dup_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    vectors = (
        _get_valid_vectors(embeddings)
        .withColumn("nth", dup_rank)
        .filter(F.col("nth") <= k + 1)
        .drop("nth")
    )
    vectors = materialize(vectors)
    queries = materialize(_get_valid_vectors(queries))

    sq_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    n_vectors, width, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(sq_norm))
    ).first()
    n_queries, query_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    projection = _Projection(
        max(width or 1, query_width or 1), max_norm or 1.0, settings
    )
    index = _Index(vectors, n_vectors, projection, k, settings)

    top_k = materialize(
        _select_top_k(
            index.search(materialize(index.home_visits(queries), n_queries)), k
        ),
        n_queries,
    )
    kth_scores = top_k.filter(F.col("rank") == k).select(
        *alias_columns(vec_id=F.col("query_id"), floor=F.col("score"))
    )
    extra_hits = index.search(
        materialize(
            index.further_visits(queries.join(kth_scores, "vec_id", "left")), n_queries
        )
    )
    return _select_top_k(top_k.drop("rank").unionByName(extra_hits), k)


class _Index:
    """A distributed index: the top levels of the kd-tree, and all vectors with their cells and shards."""

    def __init__(
        self,
        vectors: DataFrame,
        n_vectors: int,
        projection: _Projection,
        k: int,
        settings: SearchSettings,
    ):
        self._projection = projection
        self._k = k
        self._block_queries = settings.block_queries
        self._quantile = chi_square_quantile(settings.confidence, settings.dimensions)
        self._tree = tree = _fit_top_tree(vectors, n_vectors, projection, settings)

        def assign_cell(values: pa.Array) -> pa.Array:
            return pa.array(
                tree.leaves_of(projection.of_vectors(projection.matrix_of(values)))
            )

        self._vectors = materialize(
            vectors.withColumn("cell", F.arrow_udf(assign_cell, "long")("vector")),
            n_vectors,
        )
        self._shards = materialize(
            _count_partitions_per_cell(self._vectors, settings.shard_rows, "n_shards"),
            2**tree.depth,
        )

    def home_visits(self, queries: DataFrame) -> DataFrame:
        """Add ``cells``, containing only each query's primary cell, and a null ``floor`` (minimum score)."""
        tree, projection = self._tree, self._projection

        def find_cells(values: pa.Array) -> pa.Array:
            points, _ = projection.of_queries(projection.matrix_of(values))
            return pa.array(
                tree.leaves_of(points)[:, None].tolist(), pa.list_(pa.int64())
            )

        min_score = F.lit(None).cast("double")
        return queries.withColumns(
            {
                "floor": min_score,
                "cells": F.arrow_udf(find_cells, "array<long>")("vector"),
            }
        )

    def further_visits(self, queries: DataFrame) -> DataFrame:
        """Add ``cells``, the non-primary cells within the stopping radius for each query's ``floor`` score."""
        tree = self._tree
        projection = self._projection
        quantile = self._quantile

        def find_cells(values: pa.Array, min_scores: pa.Array) -> pa.Array:
            points, scales = projection.of_queries(projection.matrix_of(values))
            radii = stopping_radius(
                min_scores.fill_null(-np.inf).to_numpy(), scales, quantile
            )
            nearby = (
                np.flatnonzero(tree.distances_to_leaves(point) <= radius)
                for point, radius in zip(points, radii)
            )
            other_cells = [
                cells[cells != primary]
                for cells, primary in zip(nearby, tree.leaves_of(points))
            ]
            return pa.array(other_cells, pa.list_(pa.int64()))

        return queries.withColumn(
            "cells", F.arrow_udf(find_cells, "array<long>")("vector", "floor")
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Search all shards of each query's ``cells``. Expects ``queries`` to be materialized.

        The per-cell counts are safe to broadcast because the sample size bounds the number of cells.
        """
        probes = queries.withColumn("cell", F.explode("cells")).drop("cells")
        grid = F.broadcast(
            _count_partitions_per_cell(probes, self._block_queries, "n_blocks").join(
                self._shards, "cell"
            )
        )

        def group_by_tile(
            df: DataFrame, hashed_axis: str, replicated_axis: str
        ) -> DataFrame:
            return (
                df.join(grid, "cell")
                .select(
                    *df.columns,
                    F.pmod(F.xxhash64("vec_id"), f"n_{hashed_axis}s").alias(
                        hashed_axis
                    ),
                    F.explode(
                        F.sequence(F.lit(0), F.col(f"n_{replicated_axis}s") - 1)
                    ).alias(replicated_axis),
                )
                .groupBy("cell", "shard", "block")
            )

        projection = self._projection
        k = self._k
        quantile = self._quantile

        def search_tile(rows: pa.Table, block: pa.Table) -> pa.Table:
            if not rows.num_rows or not block.num_rows:
                return _MATCHES_SCHEMA.empty_table()
            vectors = projection.matrix_of(rows["vector"])
            query_vectors = projection.matrix_of(block["vector"])
            shard = Shard(
                rows["vec_id"].to_numpy(), vectors, projection.of_vectors(vectors)
            )
            query_ids = block["vec_id"].to_numpy()
            min_scores = block["floor"].fill_null(-np.inf).to_numpy()
            query_args = zip(
                query_ids,
                query_vectors,
                *projection.of_queries(query_vectors),
                min_scores,
            )
            ids, scores = zip(
                *(shard.search(*args, k, quantile) for args in query_args)
            )
            columns = [
                np.repeat(query_ids, [len(hits) for hits in ids]),
                np.concatenate(ids),
                np.concatenate(scores),
            ]
            return pa.table(columns, schema=_MATCHES_SCHEMA)

        tiles = group_by_tile(self._vectors, "shard", "block").cogroup(
            group_by_tile(probes, "block", "shard")
        )
        return tiles.applyInArrow(
            search_tile, "query_id long, vec_id long, score double"
        )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    rows = df.select(
        F.col("vec_id").cast("long"), vector.alias("vector"), is_finite.alias("finite")
    )
    valid_df = rows.filter(
        F.col("vec_id").isNotNull()
        & F.col("finite")
        & F.exists("vector", lambda value: value != 0)
    )
    row_number = F.row_number().over(Window.partitionBy("vec_id").orderBy("vector"))
    return (
        valid_df.withColumn("nth", row_number)
        .filter(F.col("nth") == 1)
        .select("vec_id", "vector")
    )


def _fit_top_tree(
    vectors: DataFrame,
    n_vectors: int,
    projection: _Projection,
    settings: SearchSettings,
) -> KdTree:
    def project(values: pa.Array) -> pa.Array:
        return pa.array(
            projection.of_vectors(projection.matrix_of(values)).tolist(),
            pa.list_(pa.float64()),
        )

    n_cells = math.ceil(n_vectors / settings.shard_rows)
    n_sampled = min(settings.sample_rows, _MAX_SAMPLE_PER_CELL * n_cells)
    sampled = sized(vectors, n_vectors).filter(
        F.pmod(F.xxhash64("vec_id"), F.lit(max(n_vectors, 1))) < n_sampled
    )
    sample = sampled.select(
        "vec_id", F.arrow_udf(project, "array<double>")("vector").alias("point")
    ).toArrow()
    points = (
        pc.list_flatten(sample.sort_by("vec_id")["point"])
        .to_numpy()
        .reshape(-1, settings.dimensions)
    )
    n_cells = min(n_cells, len(points) // _MIN_SAMPLE_PER_CELL)
    return KdTree(points, max(n_cells - 1, 0).bit_length())


def _count_partitions_per_cell(
    df: DataFrame, rows_per_partition: int, output_col: str
) -> DataFrame:
    return df.groupBy("cell").agg(
        F.ceil(F.count("*") / rows_per_partition).alias(output_col)
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
