"""Bin-pack documents into as few training sequences as possible, without splitting those that fit.

Pieces of equal length are interchangeable, so the packing is planned on a corpus-wide length
histogram, whose size is bounded by the capacity. The planner first uses an index of length sums to
find combinations that fill a sequence exactly, then places the rest with best-fit decreasing.
Spark ranks the pieces of each length, and the rank determines each piece's position in the plan.
Token ids are stored once and are excluded from the ranking.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import SettingsError
from tillcast.functions.arrays import let
from tillcast.functions.columns import alias_columns
from tillcast.llm.documents import ROW_COLUMN, nest_columns
from tillcast.llm.tokens import ID_TYPE
from tillcast.scaling.lookup import lookup
from tillcast.scaling.ordered import add_row_numbers
from tillcast.sources.workspace import spool

SEQUENCE_CAPACITY = 2048


class Placement(NamedTuple):
    """An assignment of consecutive equal-length pieces to adjacent positions in consecutive sequences."""

    size: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    tokens: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Split the output of ``tokenize`` into pieces of ``capacity`` tokens; a document's last piece may be shorter.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``.
    """
    id_bytes = ID_TYPE.itemsize
    starts = F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(capacity))

    def split_ids(ids: Column) -> Column:
        return F.transform(
            starts,
            lambda start: F.substring(ids, start * id_bytes + 1, capacity * id_bytes),
        )

    # Reading a binary column copies it, so read it once rather than once per piece.
    parts = let(F.col("ids"), split_ids)
    return tokens.select("doc_id", F.posexplode(parts).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        *alias_columns(
            start=F.col("piece").cast("long") * capacity,
            length=(F.length("ids") / id_bytes).cast("long"),
        ),
        "ids",
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, starting at 0 with no gaps.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``; any other length
    raises ``SettingsError``. Other columns pass through, but existing ``sequence_id`` and ``offset``
    columns are overwritten. Ties in length are broken by ``doc_id`` (nulls first) and ``piece``, so the
    result is deterministic. Duplicate rows are packed as separate pieces. Empty input returns no rows.
    """
    input_df = pieces.drop("sequence_id", "offset")
    row_id = F.monotonically_increasing_id().alias("number")
    stored = spool(
        nest_columns(input_df, row_id, *map(F.col, ("length", "doc_id", "piece"))),
        "pieces",
    )
    metadata = stored.drop(ROW_COLUMN)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(metadata.groupBy(valid_length).count().collect())
    if None in histogram:
        raise SettingsError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}"
        )

    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = pieces.sparkSession.createDataFrame(
        plan_packing(histogram, capacity), schema
    )
    relative_rank = F.col("position") - 1 - F.col("first_rank")
    placed = add_row_numbers(
        metadata, ["length"], ["doc_id", "piece", "number"], sum(histogram.values())
    ).join(
        F.broadcast(plan),
        (F.col("length") == F.col("size"))
        & relative_rank.between(0, F.col("n_pieces") - 1),
    )
    assignments = placed.select(
        "number",
        *alias_columns(
            sequence_id=F.col("first_sequence")
            + F.call_function("div", relative_rank, F.col("per_sequence")),
            offset=F.col("first_offset")
            + relative_rank % F.col("per_sequence") * F.col("size"),
        ),
    )
    return lookup(stored, assignments, ["number"], spread_by=None).select(
        f"{ROW_COLUMN}.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(F.col("parts.ids"), F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            *alias_columns(
                ids=ids, doc_ids=F.col("parts.doc_id"), offsets=F.col("parts.offset")
            ),
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements for ``histogram[length]`` pieces of each length.

    Each step handles equal-length pieces and equally full sequences in bulk, so the running time
    and the number of placements depend on the capacity, not on the number of pieces.
    """
    state = _PackingState(histogram, capacity)
    index = _SumIndex(state.available)
    for longest in range(capacity, 0, -1):
        while (
            state.available[longest]
            and (complement := index.complement(capacity - longest, longest))
            is not None
        ):
            state.fill_exactly(Counter([longest, *complement]))
    for size in range(capacity, 0, -1):
        while state.available[size]:
            state.fit_best(size)
    return state.placements


class _SumIndex:
    """An index for finding one, two or three available lengths that add up to a given sum.

    Pairs are cached by sum on first use. Triples combine their longest length with a pair for the
    remainder. The most balanced combination is preferred, which saves short pieces for small gaps.
    """

    def __init__(self, available: np.ndarray):
        self._available = available
        self._pairs: dict[int, list[int]] = {}

    def complement(self, gap: int, reserved_size: int) -> tuple[int, ...] | None:
        """Return up to three lengths that sum to ``gap`` after reserving one piece of ``reserved_size``, or None."""
        if gap == 0:
            return ()
        if self._in_stock(reserved_size, gap):
            return (gap,)
        if pair := self._pair(gap, reserved_size):
            return pair
        lower_bound = -(-gap // 3)
        for longest in (
            lower_bound + np.flatnonzero(self._available[lower_bound:gap])
        ).tolist():
            if pair := self._pair(gap - longest, reserved_size, longest):
                return longest, *pair
        return None

    def _pair(self, total: int, *reserved_sizes: int) -> tuple[int, int] | None:
        if total not in self._pairs:
            candidates = np.arange(1, total // 2 + 1)
            both_available = (self._available[candidates] > 0) & (
                self._available[total - candidates] > 0
            )
            self._pairs[total] = candidates[both_available].tolist()
        shorter_sizes = self._pairs[total]
        while shorter_sizes and not self._in_stock(
            shorter_sizes[-1], total - shorter_sizes[-1]
        ):
            shorter_sizes.pop()
        pairs = ((total - size, size) for size in reversed(shorter_sizes))
        return next(
            (pair for pair in pairs if self._in_stock(*reserved_sizes, *pair)), None
        )

    def _in_stock(self, *sizes: int) -> bool:
        return all(self._available[size] >= sizes.count(size) for size in sizes)


class _PackingState:
    """Tracks placements, unplaced pieces and sequences with free space."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.available = np.array(
            [histogram.get(size, 0) for size in range(capacity + 1)], np.int64
        )
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._n_sequences = 0
        self._open: list[tuple[int, int, int]] = []

    def fill_exactly(self, combination: Counter) -> None:
        """Create as many sequences with this combination of lengths as the available pieces allow."""
        n_sequences = min(
            int(self.available[size]) // per_sequence
            for size, per_sequence in combination.items()
        )
        first_id = self._new_sequences(n_sequences)
        free_space = self._capacity
        for size, per_sequence in combination.items():
            free_space = self._place(
                size, per_sequence, first_id, n_sequences, free_space
            )

    def fit_best(self, size: int) -> None:
        """Place pieces of this size in the run of sequences with the least free space that still fits one."""
        n_remaining = int(self.available[size])
        best_index = bisect_left(self._open, (size,))
        if best_index < len(self._open):
            free_space, first_id, n_sequences = self._open.pop(best_index)
        else:
            n_sequences = -(-n_remaining // (self._capacity // size))
            free_space = self._capacity
            first_id = self._new_sequences(n_sequences)
        per_sequence = min(free_space // size, n_remaining)
        n_filled = min(n_sequences, n_remaining // per_sequence)
        insort(
            self._open,
            (
                self._place(size, per_sequence, first_id, n_filled, free_space),
                first_id,
                n_filled,
            ),
        )
        if n_filled < n_sequences:
            insort(
                self._open, (free_space, first_id + n_filled, n_sequences - n_filled)
            )

    def _new_sequences(self, n: int) -> int:
        self._n_sequences += n
        return self._n_sequences - n

    def _place(
        self,
        size: int,
        per_sequence: int,
        first_id: int,
        n_sequences: int,
        free_space: int,
    ) -> int:
        rank = self._histogram[size] - int(self.available[size])
        self.placements.append(
            Placement(
                size,
                rank,
                per_sequence * n_sequences,
                first_id,
                per_sequence,
                self._capacity - free_space,
            )
        )
        self.available[size] -= per_sequence * n_sequences
        return free_space - per_sequence * size
