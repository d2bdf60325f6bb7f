"""Merge job that upserts batches of changes into a stored table of sales lines."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import MissingInputError
from tillcast.operators import changes as versions
from tillcast.scaling.batches import split_into_range_batches
from tillcast.session import run_concurrently
from tillcast.sources.store import TableStore, get_partition_values

VERSIONS = "versions"
QUARANTINE = "invalid_changes"

_RANGE_COLUMN = "id_range"
_MAX_RANGES = 4096
_MAX_FILES_PER_TASK = 16


class LineTable:
    """Table holding the latest version of each line, range-partitioned by ``line_id``.

    A batch rewrites only the affected partitions. Most changes target recent lines, whose IDs are
    close together, and unlike a date an ID never moves to another partition. Each batch is
    committed atomically, so an interrupted batch leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = TableStore(spark, root)

    def exists(self) -> bool:
        """Return whether the table has been loaded."""
        return VERSIONS in self.store

    def load(self, lines: DataFrame, lines_per_range: int = 4_000_000) -> None:
        """Overwrite the table with the booked lines, in range partitions of roughly equal size."""
        n_lines = lines.count()
        n_ranges = min(math.ceil(n_lines / lines_per_range), _MAX_RANGES)
        boundaries = []
        if n_ranges > 1:
            probabilities = [index / n_ranges for index in range(1, n_ranges)]
            boundaries = sorted(
                set(lines.approxQuantile("line_id", probabilities, 0.25 / n_ranges))
            )
        bucketed = _with_id_range(versions.booked_versions(lines), boundaries)
        if n_ranges > _MAX_FILES_PER_TASK:
            bucketed = bucketed.hint("rebalance", _RANGE_COLUMN)
        with self.store.release() as snapshot:
            snapshot.clear(VERSIONS, bucketed.schema)
            snapshot.append_parts(VERSIONS, bucketed, F.col(_RANGE_COLUMN))
            snapshot.notes["cuts"] = boundaries

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of changes and quarantine the invalid ones. This operation is idempotent."""
        if not self.exists():
            raise MissingInputError(f"no lines have been loaded into {self.store.root}")
        batch = _with_id_range(
            versions.changes_to_versions(changes), self.store.notes["cuts"]
        )
        affected_partitions = get_partition_values(batch, F.col(_RANGE_COLUMN))
        candidates = self.store.read(VERSIONS, affected_partitions).unionByName(
            versions.get_latest_versions(batch)
        )
        if len(affected_partitions) > _MAX_FILES_PER_TASK:
            # A single shuffle co-locates both versions of a line and limits the partitions each task writes.
            candidates = candidates.repartitionByRange("line_id")
        with self.store.release() as snapshot:
            writes = [
                lambda: snapshot.replace_parts(
                    VERSIONS,
                    versions.get_latest_versions(candidates),
                    F.col(_RANGE_COLUMN),
                    affected_partitions,
                ),
                lambda: snapshot.append_new(
                    QUARANTINE, versions.invalid_changes(changes), "change_id"
                ),
            ]
            run_concurrently(snapshot.spark, writes)

    def merge_in_batches(self, changes: DataFrame, batches: int) -> None:
        """Merge a backlog in ``change_id`` order, so an interruption loses at most one batch."""
        for batch in split_into_range_batches(changes, "change_id", batches):
            self.merge(batch)

    def lines(self) -> DataFrame:
        """Return the active lines with their ``last_change_id``."""
        return versions.get_active_lines(self.store.read(VERSIONS).drop(_RANGE_COLUMN))


def _with_id_range(df: DataFrame, boundaries: list[float]) -> DataFrame:
    if not boundaries:
        return df.withColumn(_RANGE_COLUMN, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="line_id",
        outputCol=_RANGE_COLUMN,
    )
    return bucketizer.transform(df).withColumn(
        _RANGE_COLUMN, F.col(_RANGE_COLUMN).cast("int")
    )
