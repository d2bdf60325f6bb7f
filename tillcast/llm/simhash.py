"""Near-duplicate detection with SimHash fingerprints.

When split into blocks, fingerprints within Hamming distance ``r`` differ in at most ``r`` blocks
(Manku, Jain and Das Sarma, 2007). Each distinct fingerprint is therefore assigned to one bucket per
block combination, so no near-duplicate pair is missed. Buckets are hash-partitioned into evenly
sized cells and compared by ``hamming``. Cells skewed by many similar texts are split into chunks,
with one task per pair of chunks. Tasks emit a spanning forest of their matches, never all pairs.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillcast.errors import SettingsError
from tillcast.functions.columns import alias_columns
from tillcast.llm.batches import map_values
from tillcast.llm.components import find_connected_components
from tillcast.llm.documents import (
    ROW_COLUMN,
    nest_columns,
    document_id,
    unnest_columns,
    version,
    sanitize_text,
)
from tillcast.llm.hamming import BITS, to_bit_matrix, cluster_fingerprints
from tillcast.scaling.lookup import lookup, salted_join
from tillcast.sources.workspace import materialize, sized

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CELL_ROWS = 4096

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1
_MEAN_BUCKET_ROWS = 1024


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint`` (as a long) for each row.

    ASCII letters are lowercased and text is split on ASCII whitespace. A bit is set if it is set in
    the XXH64 of more than half of the shingles, counting duplicates. Text shorter than a shingle is
    treated as a single shingle. Null or blank text has fingerprint 0.
    """
    return _with_fingerprint(
        documents.select(document_id(), sanitize_text()), shingle_words
    )


def link_fingerprints(rows: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` reachable via edges of Hamming distance <= ``max_distance``.

    Returns one row per input (``doc_id``, ``fingerprint``) row, including duplicates. Rows are linked
    only by fingerprint, so rows with the same ``doc_id`` may belong to different components.
    ``component_id`` is null if the fingerprint is null or no row in the component has a ``doc_id``.
    """
    return _with_components(rows.select("doc_id", "fingerprint"), max_distance).drop(
        "root"
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row. Other columns are ignored."""
    return link_fingerprints(
        compute_fingerprints(documents, shingle_words), max_distance
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` (nulls last) in each component, preserving all columns.

    Ties are broken by text hash, then by the remaining columns. Full rows are ranked only when both
    id and hash are tied; all other rows are resolved from their ids and hashes alone.
    """
    keys = ["doc_id", "version"]
    texts = documents.select(document_id(), version("text"), sanitize_text())
    components = _with_components(_with_fingerprint(texts, shingle_words), max_distance)
    candidates = (
        components.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("root", *keys)
        .count()
    )
    agg_exprs = alias_columns(
        version=F.min("version"), is_repeated=F.min_by("count", "version") > 1
    )
    canonical_keys = materialize(
        candidates.groupBy("root", "doc_id").agg(*agg_exprs).drop("root")
    )

    def filter_by_keys(selected_keys: DataFrame) -> DataFrame:
        rows = nest_columns(documents, document_id(), version("text"))
        return lookup(
            rows, selected_keys.select(*keys), keys, None, "left_semi", stored=True
        )

    deduped = filter_by_keys(canonical_keys.filter("NOT is_repeated"))
    duplicate_keys = canonical_keys.filter("is_repeated")
    if duplicate_keys.count():
        row_num = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.to_json(ROW_COLUMN))
        )
        deduped = deduped.unionByName(
            filter_by_keys(duplicate_keys)
            .withColumn("nth", row_num)
            .filter(F.col("nth") == 1)
            .drop("nth")
        )
    return unnest_columns(deduped)


def _with_fingerprint(texts: DataFrame, shingle_words: int) -> DataFrame:
    def hash_batch(batch):
        fingerprints = [
            _compute_simhash(text, shingle_words)
            for text in batch.cast(pa.binary()).to_pylist()
        ]
        return [np.frombuffer(b"".join(fingerprints), "<i8")]

    return map_values(texts, "text", "fingerprint long", hash_batch)


def _with_components(rows: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root`` (the minimum fingerprint in the row's connected component) and ``component_id``."""
    if not 0 <= max_distance < BITS // 2:
        raise SettingsError(f"max_distance must be from 0 to {BITS // 2 - 1}")
    rows = materialize(rows)
    n_rows = rows.count()
    fingerprints = (
        rows.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
    )
    fingerprints = materialize(fingerprints, n_rows)
    roots = find_connected_components(
        _find_near_duplicate_edges(
            fingerprints.select("fingerprint"), n_rows, max_distance
        ),
        n_rows,
    )
    members = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(
        members.withColumn("root", F.coalesce("parent", "fingerprint")).drop("parent"),
        n_rows,
    )
    component_ids = sized(
        members.groupBy("root").agg(F.min("first_id").alias("component_id")), n_rows
    )
    assignments = salted_join(
        members.drop("first_id"), component_ids, ["root"], "fingerprint"
    )
    return salted_join(
        rows, sized(assignments, n_rows), ["fingerprint"], "doc_id", "left"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return bytes(BITS // 8)
    boundaries = np.concatenate(
        [
            [-1],
            np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")),
            [len(normalized)],
        ]
    )
    width = min(shingle_words, len(boundaries) - 1)
    starts = boundaries[:-width] + 1
    ends = boundaries[width:]
    bit_counts = np.zeros(BITS, np.int64)
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        hashes = np.array(
            [
                xxh64_intdigest(normalized[start:end], _HASH_SEED)
                for start, end in spans
            ],
            np.uint64,
        )
        bit_counts += to_bit_matrix(hashes).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(starts), bitorder="little").tobytes()


def _build_bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bit masks such that fingerprints within ``max_distance`` match under at least one.

    Larger inputs use more blocks, and therefore more and wider masks, to limit bucket collisions.
    """
    n_blocks, n_buckets = max_distance + 1, n_fingerprints / _MEAN_BUCKET_ROWS
    while (
        n_blocks < 2 * max_distance
        and 2 ** (BITS * (1 - max_distance / n_blocks)) < n_buckets
    ):
        n_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_near_duplicate_edges(
    fingerprints: DataFrame, n_fingerprints: int, max_distance: int
) -> DataFrame:
    """Return edges from a ``node`` fingerprint to a smaller ``parent``, preserving near-duplicate connectivity."""
    masks = _build_bucket_masks(n_fingerprints, max_distance)
    n_cells = math.ceil(max(n_fingerprints, 1) * len(masks) / CELL_ROWS)
    buckets = F.expr(
        f"array({', '.join(f'xxhash64({mask}L, fingerprint & {mask}L)' for mask in masks)})"
    )
    entries = fingerprints.withColumn("bucket", F.explode(buckets)).withColumn(
        "cell", F.pmod("bucket", F.lit(n_cells))
    )

    chunk_counts = entries.groupBy("cell").agg(
        F.ceil(F.count("*") / (2 * CELL_ROWS)).alias("n_chunks")
    )
    skewed_cells = sized(chunk_counts.filter(F.col("n_chunks") > 2), n_cells)
    entries = lookup(entries, skewed_cells, ["cell"], "fingerprint", "left").fillna(
        1, "n_chunks"
    )
    chunk = F.pmod(F.xxhash64("fingerprint"), "n_chunks")
    other_chunks = F.array_remove(F.sequence(F.lit(0), F.col("n_chunks") - 1), chunk)
    return (
        entries.withColumn("partner", F.explode_outer(other_chunks))
        .groupBy("cell", F.least(chunk, "partner"), F.greatest(chunk, "partner"))
        .applyInArrow(
            lambda group: _build_spanning_forest(group, max_distance),
            "node long, parent long",
        )
    )


def _build_spanning_forest(entries: pa.Table, max_distance: int) -> pa.Table:
    entries = entries.sort_by([("bucket", "ascending"), ("fingerprint", "ascending")])
    buckets = entries["bucket"].to_numpy()
    nodes = entries["fingerprint"].to_numpy()
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    parents = nodes[
        cluster_fingerprints(nodes.view(np.uint64), bucket_ends, max_distance)
    ]
    has_parent = parents != nodes
    return pa.table({"node": nodes[has_parent], "parent": parents[has_parent]})
