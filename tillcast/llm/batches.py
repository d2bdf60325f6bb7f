"""Helpers for running NumPy code over a string or binary column in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20

_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 << 20


def map_values(
    df: DataFrame,
    col_name: str,
    output_ddl: str,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
) -> DataFrame:
    """Replace a non-null string or binary column with derived columns, one output row per input row.

    Args:
        output_ddl: The names and types of the new columns, as a DDL string.
        func: Takes a batch of complete values and returns one array per new column.
    """
    schema = StructType(
        [*df.drop(col_name).schema.toNullable(), *StructType.fromDDL(output_ddl)]
    )
    output_cols = schema.names

    def transform_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                [*batch.drop_columns(col_name).columns, *func(batch[col_name])],
                output_cols,
            )

    return map_batches(df, col_name, schema, transform_batches)


def map_batches(
    df: DataFrame,
    col_name: str,
    schema: StructType | str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run ``mapInArrow``, using :func:`split_batches` to limit each batch by the size of ``col_name``.

    By default Spark sends up to 64 MB per batch, and both the JVM and the Python worker hold several
    off-heap copies of it. This sets a lower limit on the session unless one is already configured.
    """
    if df.sparkSession.conf.get(_TRANSFER_SETTING, None) is None:
        df.sparkSession.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    return df.mapInArrow(
        lambda batches: func(split_batches(batches, col_name, batch_bytes)), schema
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], col_name: str, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each has at most ``batch_bytes`` of ``col_name``, plus one value."""
    for batch in batches:
        for start, end in chunk_ranges_by_size(
            pc.binary_length(batch[col_name]).to_numpy(), batch_bytes
        ):
            yield batch.slice(start, end - start)


def chunk_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into consecutive index ranges, each summing to at most ``limit`` plus one item."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every ``(start, size)`` pair."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null string or binary values into a byte array and the values' offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose values are the bytes of ``items[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode the values and return the zero-based code of each."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
