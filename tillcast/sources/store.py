"""A table store with atomic multi-table commits and snapshot isolation for readers.

Spark's overwrite deletes the old files before the new ones are complete, and only covers one
table. Jobs that must recover from interruption write to new directories instead, then commit a
release: a small, versioned JSON manifest that lists the current directories of every table::

    <root>/releases/000000007.json
    <root>/data/<table>/<write id>[/part=<value>]

Committed directories are never modified or deleted, so a reader keeps a consistent view for as long
as it needs one. A store supports only one writer at a time.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from posixpath import basename
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.errors import MissingInputError
from tillcast.sources import files
from tillcast.sources.tables import empty_table
from tillcast.sources.workspace import materialize

_PARTITION_COLUMN = "part"


class Snapshot:
    """A consistent view of a set of tables, with writer-supplied metadata in ``notes``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: dict[str, Any],
        notes: dict[str, Any],
    ) -> None:
        self.spark = spark
        self.root = root
        self.notes = notes
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(
        self, name: str, partitions: Iterable[int | str] | None = None
    ) -> list[str]:
        """Return a table's data directories, optionally limited to the given partitions."""
        if name not in self:
            raise MissingInputError(
                f"{name} is absent: nothing has published it in {self.root}"
            )
        listing = self._tables[name]["folders"]
        partition_dirs = (
            None
            if partitions is None
            else {f"{_PARTITION_COLUMN}={value}" for value in partitions}
        )
        matches = (
            folder
            for folder in listing.values()
            if partition_dirs is None or basename(folder) in partition_dirs
        )
        return [files.join_path(self.root, folder) for folder in matches]

    def folder(self, name: str) -> str:
        """Return the single directory registered by :meth:`PendingSnapshot.new_folder`."""
        (path,) = self.folders(name)
        return path

    def read(
        self, name: str, partitions: Iterable[int | str] | None = None
    ) -> DataFrame:
        """Read a Parquet table, or selected partitions of it, using its stored schema."""
        folders = self.folders(name, partitions)
        schema = StructType.fromJson(self._tables[name]["schema"])
        if not folders:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders)


class PendingSnapshot(Snapshot):
    """An uncommitted snapshot that stages writes for the next release.

    Unmodified tables carry over. Different tables may be written from different threads.
    """

    def new_folder(self, name: str) -> str:
        """Register a new directory that replaces ``name``, and return its path for the caller to write to."""
        folder = _new_data_path(name)
        self._tables[name] = {"folders": {folder: folder}}
        return files.join_path(self.root, folder)

    def clear(self, name: str, schema: StructType) -> None:
        """Reset a table to empty. Its files are retained for readers of earlier releases."""
        self._tables[name] = {"schema": schema.jsonValue(), "folders": {}}

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        self.clear(name, df.schema)
        return self.append(name, df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the appended rows read back from storage."""
        folder = _new_data_path(name)
        path = files.join_path(self.root, folder)
        df.write.parquet(path)
        self._listing(name, df.schema)[folder] = folder
        return self.spark.read.schema(df.schema).parquet(path)

    def append_new(
        self, name: str, df: DataFrame, key: str, pruning_filter: Column | None = None
    ) -> DataFrame:
        """Append rows whose key is not yet in the table. ``pruning_filter`` limits the existing rows checked."""
        if name in self:
            existing_df = (
                self.read(name)
                if pruning_filter is None
                else self.read(name).filter(pruning_filter)
            )
            df = df.join(existing_df, key, "left_anti").select(*df.columns)
        return self.append(name, df)

    def append_parts(self, name: str, df: DataFrame, partition_expr: Column) -> None:
        """Append ``df`` to a partitioned table; ``partition_expr`` gives each row's partition number."""
        folder = _new_data_path(name)
        path = files.join_path(self.root, folder)
        df.withColumn(_PARTITION_COLUMN, partition_expr).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)
        new_dirs = [
            files.join_path(folder, subdir)
            for subdir in files.list_subfolders(
                self.spark, path, f"{_PARTITION_COLUMN}=*"
            )
        ]
        self._listing(name, df.schema).update(zip(new_dirs, new_dirs))

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        partitions: Iterable[int],
    ) -> None:
        """Overwrite the given partitions with ``df``."""
        listing = self._listing(name, df.schema)
        replaced_dirs = {f"{_PARTITION_COLUMN}={value}" for value in partitions}
        for key in [
            key for key, folder in listing.items() if basename(folder) in replaced_dirs
        ]:
            del listing[key]
        self.append_parts(name, df, partition_expr)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_expr: Column,
        delete_where: Column | None = None,
    ) -> None:
        """Upsert rows by their non-null keys, rewriting only the affected partitions.

        ``partition_expr`` must depend only on the keys. Rows matching ``delete_where`` delete their
        key from the table instead.
        """
        df = materialize(df)
        affected_partitions = get_partition_values(df, partition_expr)
        merged_df = df if delete_where is None else df.filter(~delete_where)
        if name in self:
            unchanged_df = self.read(name, affected_partitions).join(
                df, list(keys), "left_anti"
            )
            merged_df = merged_df.unionByName(unchanged_df)
        self.replace_parts(
            name, merged_df.hint("rebalance"), partition_expr, affected_partitions
        )

    def _listing(self, name: str, schema: StructType) -> dict[str, str]:
        if name not in self:
            self.clear(name, schema)
        return self._tables[name]["folders"]


class TableStore(Snapshot):
    """The tables under a root path, as of the latest release when the store was opened or last committed."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, tables={}, notes={})
        self.version = self._latest_version()
        if self.version:
            manifest = self._content(self.version)
            self._tables = manifest["tables"]
            self.notes = manifest["notes"]

    @contextmanager
    def release(self) -> Iterator[PendingSnapshot]:
        """Stage writes and commit them atomically on exit. Nothing is committed if the block raises."""
        tables, notes = deepcopy((self._tables, self.notes))
        yield PendingSnapshot(self.spark, self.root, tables, notes)
        manifest_json = json.dumps({"tables": tables, "notes": notes})
        files.create_text(
            self.spark, self._release_file(self.version + 1), manifest_json
        )
        self.version += 1
        self._tables, self.notes = tables, notes

    def superseded_folders(self, name: str) -> list[str]:
        """Return the table's directories that are referenced by earlier releases but not by the latest."""
        previous_entries = (
            self._content(version)["tables"].get(name)
            for version in range(1, self.version)
        )
        previous_dirs = {
            folder
            for entry in previous_entries
            if entry
            for folder in entry["folders"].values()
        }
        return sorted(
            {files.join_path(self.root, folder) for folder in previous_dirs}
            - set(self.folders(name))
        )

    def _content(self, version: int) -> dict[str, Any]:
        return json.loads(files.read_text(self.spark, self._release_file(version)))

    def _release_file(self, version: int) -> str:
        return files.join_path(self.root, "releases", f"{version:09d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, relying on consecutive release numbers."""
        version, stride = 0, 1
        while stride:
            if files.exists(self.spark, self._release_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


def get_partition_values(df: DataFrame, partition_expr: Column) -> list[int]:
    """Collect the distinct partition values. ``partition_expr`` must have low cardinality, such as a year."""
    return df.agg(F.collect_set(partition_expr)).first()[0]


def _new_data_path(name: str) -> str:
    return files.join_path("data", name, uuid4().hex)
