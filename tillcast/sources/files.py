"""File utilities built on the session's Hadoop FileSystem API."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from tillcast.errors import (
    ConcurrentWriteError,
    MissingInputError,
    UnmanagedOutputError,
)

_OWN_TABLE_MARKER = "_TILLCAST"
# Staging directories that Spark leaves behind after an interrupted write.
_INCOMPLETE_WRITE_GLOB = "{_temporary,.spark-staging-*}"


def join_path(folder: str, *names: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return posixpath.join(folder, *names)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files in a directory."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def require_input(spark: SparkSession, location: str, what: str) -> str:
    """Return ``location`` (a path or glob), or raise ``MissingInputError`` naming ``what`` if nothing matches."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    if not filesystem.globStatus(path):
        raise MissingInputError(f"{what} is absent: there is nothing at {location}")
    return location


def list_subfolders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names of the entries in ``folder`` that match a glob pattern."""
    filesystem, path = _resolve_hadoop_path(spark, join_path(folder, pattern))
    return [status.getPath().getName() for status in filesystem.globStatus(path) or ()]


@contextmanager
def own_table(spark: SparkSession, location: str) -> Iterator[str]:
    """Guard a table overwrite so that a mistyped path can't delete unrelated data.

    The location must be unused or have an ownership marker from an earlier guarded write. It is marked
    before any data is written, so a failed write can be retried. An overwrite deletes the marker inside
    the directory, so a sidecar file next to it records ownership until the marker is recreated.

    Yields:
        The save mode to use to replace the table.
    """
    filesystem, path = _resolve_hadoop_path(spark, location)
    _, marker_path = _resolve_hadoop_path(spark, join_path(location, _OWN_TABLE_MARKER))
    if not filesystem.exists(path):
        filesystem.createNewFile(marker_path)
        yield "append"
        return

    parent, name = posixpath.split(location.rstrip("/"))
    _, sidecar_path = _resolve_hadoop_path(
        spark, join_path(parent, f".{name}{_OWN_TABLE_MARKER}")
    )
    has_pending_overwrite = (
        filesystem.exists(sidecar_path)
        and filesystem.getFileStatus(sidecar_path).getLen() > 0
    )
    if not has_pending_overwrite and not filesystem.exists(marker_path):
        if len(filesystem.listStatus(path)) > len(
            list_subfolders(spark, location, _INCOMPLETE_WRITE_GLOB)
        ):
            raise UnmanagedOutputError(
                f"{location} holds files that no job wrote; choose another output"
            )
    _write(filesystem, sidecar_path, "being replaced")
    yield "overwrite"
    filesystem.createNewFile(marker_path)
    _write(filesystem, sidecar_path, "")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. Raise ``ConcurrentWriteError`` if it already exists."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    _, temp_path = _resolve_hadoop_path(
        spark, join_path(posixpath.dirname(location), f".{uuid4().hex}.draft")
    )
    _write(filesystem, temp_path, text)
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise ConcurrentWriteError(f"another run has already written {location}")


def _write(filesystem, path, text: str) -> None:
    stream = filesystem.create(path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
