"""Store a corpus as Huffman-encoded token ids with block-level random access.

A token folder contains two Parquet tables, so Spark's commit protocol handles task retries and any
file system is supported:

- ``documents``: one row per document with ``doc_id``, ``start`` (its global token offset),
  ``n_tokens``, the encoded ``payload`` and its ``checkpoints``. Files and rows are sorted by ``doc_id``.
- ``codebook``: one row per observed token ``id`` with its count ``n``, canonical code length ``bits``
  and the ``block_size``. It is written last, so its presence marks the folder as complete.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.errors import SettingsError
from tillcast.llm.batches import (
    to_binary_array,
    flatten_bytes,
    map_batches,
    sizes_to_offsets,
)
from tillcast.llm.huffman import (
    MAX_CODE_BITS,
    EncodedBatch,
    HuffmanCode,
    compute_code_lengths,
)
from tillcast.llm.tokens import ID_TYPE, Vocabulary, tokenize
from tillcast.session import get_shuffle_partitions
from tillcast.sources.files import join_path, require_input
from tillcast.sources.workspace import spool

_ENCODED_SCHEMA = "n_tokens long, checkpoints array<long>, payload binary"
_DECODE_BATCH_BYTES = 2 << 20


def write_token_files(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    max_bits: int = 20,
    block_size: int = 256,
) -> None:
    """Tokenize all documents and write a new token folder, failing if one already exists.

    The Huffman code is built from corpus-wide token counts, with ties broken by token id. Null or
    empty text is encoded as just the end id. Null ``doc_id`` values sort first, and rows with duplicate
    ids are all written, ordered by payload. Empty input produces a folder that reads back empty.

    Args:
        max_bits: Maximum code length. The decoding table has at most ``2 ** max_bits`` entries.
        block_size: Number of tokens between checkpoints.
    """
    if (
        not (vocabulary.n_ids - 1).bit_length() <= max_bits <= MAX_CODE_BITS
        or block_size < 1
    ):
        raise SettingsError(
            f"max_bits must cover {vocabulary.n_ids} ids within {MAX_CODE_BITS}, and blocks hold ids"
        )
    spark = documents.sparkSession
    id_type = np.min_scalar_type(vocabulary.n_ids - 1).newbyteorder("<")
    tokens = spool(tokenize(documents, vocabulary, id_type), "token-ids")

    boundaries = _compute_shard_boundaries(tokens)
    id_counts, shard_sizes = _count_tokens(
        tokens, id_type, vocabulary.n_ids, boundaries
    )
    ids = np.flatnonzero(id_counts)
    code = HuffmanCode(ids, compute_code_lengths(id_counts[ids], max_bits), block_size)

    # Encode before sorting so that the only shuffle moves about one byte per token.
    shard_window = Window.partitionBy("shard").orderBy("doc_id", "payload")
    running_total = F.sum("n_tokens").over(
        shard_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = (F.col("shard_start") + running_total - F.col("n_tokens")).alias("start")
    (
        _encode_tokens(tokens, id_type, code, boundaries, sizes_to_offsets(shard_sizes))
        .repartitionById(len(boundaries) + 1, "shard")
        .select("doc_id", start, "n_tokens", "checkpoints", "payload")
        .write.option("parquet.enable.dictionary", "false")
        .parquet(join_path(folder, "documents"), compression="none")
    )
    codebook = pa.table(
        {"id": code.ids, "n": id_counts[code.ids], "bits": code.lengths}
    )
    codebook_df = spark.createDataFrame(codebook).withColumn(
        "block_size", F.lit(block_size)
    )
    codebook_df.coalesce(1).write.parquet(join_path(folder, "codebook"))


def read_codebook(spark: SparkSession, folder: str) -> HuffmanCode:
    """Load the Huffman code from a token folder."""
    table = spark.read.parquet(
        require_input(spark, join_path(folder, "codebook"), "the codebook")
    ).toArrow()
    block_size = int(table["block_size"].to_numpy().max(initial=1))
    return HuffmanCode(table["id"].to_numpy(), table["bits"].to_numpy(), block_size)


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: range | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    If ``doc_ids`` is given, files and row groups outside its bounds are pruned.
    """
    code = read_codebook(spark, folder)
    encoded_df = spark.read.schema(
        f"doc_id long, start long, {_ENCODED_SCHEMA}"
    ).parquet(join_path(folder, "documents"))
    if doc_ids is not None:
        encoded_df = encoded_df.filter(
            F.col("doc_id").between(doc_ids.start, doc_ids.stop - 1)
        )

    def decode(batches):
        for batch in batches:
            n_tokens = batch["n_tokens"].to_numpy()
            encoded = EncodedBatch(
                n_tokens,
                *flatten_bytes(batch["payload"]),
                batch["checkpoints"].flatten().to_numpy(),
            )
            ids = to_binary_array(
                code.decode(encoded).astype(ID_TYPE, copy=False),
                sizes_to_offsets(n_tokens),
            )
            yield batch.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", ids
            )

    return map_batches(
        encoded_df,
        "payload",
        "doc_id long, start long, n_tokens long, ids binary",
        decode,
        _DECODE_BATCH_BYTES,
    )


def _compute_shard_boundaries(tokens: DataFrame) -> np.ndarray:
    """Return the maximum ``doc_id`` of each shard except the last. Fixed boundaries keep retries deterministic."""
    n_shards = get_shuffle_partitions(tokens.sparkSession)
    quantiles = ", ".join(f"{index / n_shards}D" for index in range(1, n_shards + 1))
    boundaries = tokens.agg(
        F.percentile_approx("doc_id", F.expr(f"array({quantiles})"), 100 * n_shards)
    ).first()[0]
    return np.unique(np.array(boundaries or [], np.int64))[:-1]


def _shards(batch: pa.RecordBatch, boundaries: np.ndarray) -> np.ndarray:
    return np.searchsorted(
        boundaries, batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    )


def _count_tokens(
    tokens: DataFrame, id_type: np.dtype, n_ids: int, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count tokens per id and per shard. Each task emits one partial sum per counter."""
    n_counters = n_ids + len(boundaries) + 1

    def compute_partial_counts(batches):
        totals = np.zeros(n_counters, np.int64)
        for batch in batches:
            totals[:n_ids] += np.bincount(
                flatten_bytes(batch["ids"])[0].view(id_type), minlength=n_ids
            )
            np.add.at(
                totals, n_ids + _shards(batch, boundaries), batch["n_tokens"].to_numpy()
            )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"counter": nonzero_indices, "n": totals[nonzero_indices]}
        )

    counts = (
        map_batches(tokens, "ids", "counter long, n long", compute_partial_counts)
        .groupBy("counter")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(n_counters, np.int64)
    totals[counts.column(0).to_numpy()] = counts.column(1).to_numpy()
    return totals[:n_ids], totals[n_ids:]


def _encode_tokens(
    tokens: DataFrame,
    id_type: np.dtype,
    code: HuffmanCode,
    boundaries: np.ndarray,
    shard_starts: np.ndarray,
) -> DataFrame:
    def encode(batches):
        for batch in batches:
            data, offsets = flatten_bytes(batch["ids"])
            encoded = code.encode(data.view(id_type), offsets // id_type.itemsize)
            shards = _shards(batch, boundaries)
            block_offsets = sizes_to_offsets(code.n_blocks(encoded.n_tokens)).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "shard": shards.astype(np.int32),
                    "shard_start": shard_starts[shards],
                    "doc_id": batch["doc_id"],
                    "n_tokens": encoded.n_tokens,
                    "checkpoints": pa.ListArray.from_arrays(
                        block_offsets, encoded.checkpoints
                    ),
                    "payload": to_binary_array(
                        encoded.payload, encoded.payload_offsets
                    ),
                }
            )

    return map_batches(
        tokens,
        "ids",
        f"shard int, shard_start long, doc_id long, {_ENCODED_SCHEMA}",
        encode,
    )
