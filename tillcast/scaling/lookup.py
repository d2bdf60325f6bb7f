"""Skew-aware joins between a large table and a lookup table with one row per key."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillcast.functions.money import total_count
from tillcast.session import get_shuffle_partitions
from tillcast.sources.workspace import materialize, spool

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

_FIELD_BYTES = 16
_SKETCH_ITEMS_PER_KEY = 10
_MAX_SKETCH_ITEMS = 1_000_000
_SALTS_PER_TASK = 8
_MIN_ROWS_PER_KEY_TO_SPLIT = 8
_LEVELS_PER_DOUBLING = 4
_RANKS_PER_LEVEL = 256
_ID_BUCKETS = 4096
_MAX_ID_RANGES = 32
_KEY_HASH = "_key_hash"
_SALT = "_salt"
_KEY_FREQUENCY = "_uses"
_FREQUENCY_RANK = "_use_rank"


class _KeySketch(NamedTuple):
    """A table's row count, approximate distinct key count and salt count (``ways``) per key hash."""

    n_rows: int
    n_keys: int
    ways: Column


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str | None,
    how: str = "inner",
    stored: bool = False,
    like: DataFrame | None = None,
    uses: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` using null-safe equality.

    The lookup table is computed once and its size estimated. If it is small, it is broadcast and ``df``
    isn't shuffled. If it is larger and ``df`` has many rows per key, the most frequent keys are broadcast
    up to the size limit, and a second scan of ``df`` shuffles only the rows of the remaining keys. In a
    shuffle join, each hot key is salted across many tasks, and only the lookup rows for those keys
    are replicated.

    Args:
        spread_by: Column to derive the salt from, which should vary within a key; None if there are no hot keys.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        stored: Whether the lookup table is already cheap to re-read and needs no checkpoint.
        like: See :func:`salted_join`. Avoids recomputing upstream joins in a chain of lookups.
        uses: Precomputed row counts per key of ``df``, as the ``keys`` columns followed by the count.
            Affects only whether a row takes the broadcast or shuffle join, never the result.
    """
    if not stored:
        lookup_df = materialize(lookup_df)
    if is_broadcastable(lookup_df):
        return _join(df, F.broadcast(lookup_df), keys, how)
    if spread_by is None:
        return _join(df, lookup_df, keys, how)

    like = df if like is None else like
    sketch = _sketch_keys(like, _key_hash(df, keys))
    # With few rows per key, counting them would shuffle about as much data as the broadcast saves.
    if sketch.n_rows <= _MIN_ROWS_PER_KEY_TO_SPLIT * max(
        sketch.n_keys, lookup_df.count()
    ):
        return _join_with_salts(df, lookup_df, keys, spread_by, how, sketch.ways)

    frequent_df, remaining_df = _split_by_key_frequency(
        lookup_df, keys, like.groupBy(*keys).count() if uses is None else uses
    )
    shuffled = _join_with_salts(
        _get_unmatched_rows(df, frequent_df, keys),
        remaining_df,
        keys,
        spread_by,
        how,
        sketch.ways,
    )
    if how == "left_anti":
        return shuffled
    return _join(df, frequent_df, keys, "inner" if how == "left" else how).union(
        shuffled
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run the shuffle-only variant of :func:`lookup`. Scans ``df`` twice, first to detect hot keys.

    A key is hot if it would fill half of an average shuffle partition, so the threshold adapts to
    the cluster size. Keys with more rows get more salts.

    Args:
        like: A cheaper-to-read DataFrame with the same key values as ``df``, used to count key frequencies.
    """
    sketch = _sketch_keys(df if like is None else like, _key_hash(df, keys))
    return _join_with_salts(df, lookup_df, keys, spread_by, how, sketch.ways)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a stored or materialized table's estimated size is within the broadcast limit."""
    return _estimate_table_bytes(df) <= BROADCAST_LIMIT_BYTES


class IdSet:
    """The values of a numeric key in a stored or materialized table.

    Attributes:
        ranges: A predicate covering all the IDs with a few ranges. It is pushed down to skip row groups
            outside those ranges, so a single old ID doesn't force a scan of all later history.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        self._ids, self._key = df.select(key), key
        min_id, max_id, self._n_ids = self._ids.agg(
            F.min(key), F.max(key), F.count(key)
        ).first()
        self.ranges = F.lit(False)
        if self._n_ids:
            bucket = F.floor(
                (F.col(key).cast("double") - min_id)
                / (float(max_id - min_id + 1) / _ID_BUCKETS)
            )
            bucket_bounds = (
                self._ids.dropna()
                .groupBy(bucket)
                .agg(F.array(F.min(key), F.max(key)).alias("ids"))
            )
            id_ranges = sorted(bucket_bounds.agg(F.collect_list("ids")).first()[0])
            largest_gaps = sorted(
                pairwise(id_ranges), key=lambda pair: pair[0][1] - pair[1][0]
            )[: _MAX_ID_RANGES - 1]
            bounds = sorted(
                [
                    min_id,
                    max_id,
                    *(
                        bound
                        for left, right in largest_gaps
                        for bound in (left[1], right[0])
                    ),
                ]
            )
            predicates = (
                f"`{key}` BETWEEN {first}L AND {last}L"
                for first, last in zip(bounds[::2], bounds[1::2])
            )
            self.ranges = F.expr(" OR ".join(predicates))

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows whose key is in this set."""
        can_broadcast = self._n_ids * _FIELD_BYTES <= BROADCAST_LIMIT_BYTES
        ids_df = F.broadcast(self._ids) if can_broadcast else self._ids.distinct()
        return df.filter(self.ranges).join(ids_df, self._key, "left_semi")


def filter_by_ids(df: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose numeric, nearly unique ``key`` is in the stored or materialized ``ids_df``."""
    return IdSet(ids_df, key).rows_of(df)


def _join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_table_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _join_with_salts(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str,
    n_salts: Column,
) -> DataFrame:
    key_hash = _key_hash(df, keys)
    df = df.withColumn(_KEY_HASH, key_hash)
    lookup_df = lookup_df.withColumn(_KEY_HASH, key_hash)
    salted = df.withColumn(_SALT, F.pmod(F.hash(spread_by), n_salts)).drop(_KEY_HASH)
    replicated = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).drop(_KEY_HASH)
    return _join(salted, replicated, [*keys, _SALT], how).drop(_SALT)


def _split_by_key_frequency(
    lookup_df: DataFrame, keys: Sequence[str], uses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the lookup table into the most frequent keys that fit a broadcast and the rest, with join hints.

    An all-null key is never broadcast, so :func:`_get_unmatched_rows` can distinguish matched from unmatched rows.
    """
    # The log scale limits the number of ranks. The hash breaks ties between similarly frequent keys that may not all fit.
    level = F.floor(F.log2(_KEY_FREQUENCY) * _LEVELS_PER_DOUBLING)
    rank = F.when(
        ~_all_null(keys),
        level * _RANKS_PER_LEVEL + F.pmod(F.xxhash64(*keys), _RANKS_PER_LEVEL),
    )
    # Force a sort-merge join: stored counts compress so well that Spark would wrongly broadcast them.
    with_counts = _join(
        lookup_df, uses.toDF(*keys, _KEY_FREQUENCY).hint("merge"), keys, "left"
    )
    ranked = spool(
        with_counts.withColumn(_FREQUENCY_RANK, rank).drop(_KEY_FREQUENCY),
        "ranked-keys",
    )

    rank_sizes = ranked.groupBy(_FREQUENCY_RANK).agg(
        F.sum(_estimate_row_bytes(lookup_df)).alias("bytes")
    )
    fits_broadcast = (
        F.sum("bytes").over(Window.orderBy(F.desc(_FREQUENCY_RANK)))
        <= BROADCAST_LIMIT_BYTES
    )
    rank_sizes = rank_sizes.withColumn(
        "fitting_rank", F.when(fits_broadcast, F.col(_FREQUENCY_RANK))
    )
    min_rank, n_bytes = rank_sizes.agg(
        F.min("fitting_rank"), total_count("bytes")
    ).first()

    is_frequent = F.coalesce(F.col(_FREQUENCY_RANK) >= F.lit(min_rank), F.lit(False))
    frequent_df = ranked.filter(is_frequent).drop(_FREQUENCY_RANK)
    remaining_df = ranked.filter(~is_frequent).drop(_FREQUENCY_RANK)
    # If each lookup partition fits in task memory, a shuffle hash join avoids sorting and spilling the large side.
    if n_bytes <= BROADCAST_LIMIT_BYTES * get_shuffle_partitions(
        lookup_df.sparkSession
    ):
        remaining_df = remaining_df.hint("shuffle_hash")
    return F.broadcast(frequent_df), remaining_df


def _get_unmatched_rows(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows with no match in ``lookup_df``, which must not contain an all-null key.

    An anti join would broadcast the keys separately. Null-checking every column reuses the full table's broadcast.
    """
    aliases = {name: f"_table_{name}" for name in lookup_df.columns}
    conditions = [F.col(key).eqNullSafe(F.col(aliases[key])) for key in keys]
    joined = df.join(lookup_df.withColumnsRenamed(aliases), conditions, "left")
    return joined.filter(_all_null(aliases.values())).drop(*aliases.values())


def _all_null(columns: Iterable[str]) -> Column:
    return reduce(and_, (F.col(name).isNull() for name in columns))


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))


def _estimate_table_bytes(df: DataFrame) -> int:
    return df.agg(total_count(_estimate_row_bytes(df))).first()[0]


def _estimate_row_bytes(df: DataFrame) -> Column:
    def estimate_field_bytes(field: StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = F.to_json(value)
        elif not isinstance(field.dataType, (BinaryType, StringType)):
            return F.lit(_FIELD_BYTES)
        return F.zeroifnull(F.octet_length(value)).cast("long") + _FIELD_BYTES

    return sum(map(estimate_field_bytes, df.schema))


def _sketch_keys(df: DataFrame, hash_expr: Column) -> _KeySketch:
    """Compute key statistics in one pass, detecting hot keys with a top-k sketch sized by the partition count."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    sketch_size = min(
        max(2 * n_partitions * _SKETCH_ITEMS_PER_KEY, 1000), _MAX_SKETCH_ITEMS
    )
    top_k = F.expr(
        f"approx_top_k({_KEY_HASH}, {min(2 * n_partitions, sketch_size)}, {sketch_size})"
    )
    hashes = df.select(hash_expr.alias(_KEY_HASH))
    candidates, n_rows, n_keys = hashes.agg(
        top_k, F.count("*"), F.approx_count_distinct(_KEY_HASH)
    ).first()
    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in candidates:
        partitions_filled = count * n_partitions / n_rows
        if count > _SALTS_PER_TASK and partitions_filled >= 0.5:
            hashes_by_salt_count[
                2 ** math.ceil(math.log2(_SALTS_PER_TASK * partitions_filled))
            ].append(f"{key_hash}L")
    n_salts_expr = F.lit(1)
    for n_salts, hashes in hashes_by_salt_count.items():
        n_salts_expr = F.when(
            F.expr(f"{_KEY_HASH} IN ({', '.join(hashes)})"), n_salts
        ).otherwise(n_salts_expr)
    return _KeySketch(n_rows, n_keys, n_salts_expr)
