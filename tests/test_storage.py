"""Test CSV round trips, atomic snapshot commits and the shared checkpoint directory."""

from datetime import UTC, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, rows_of
from tests.support.datasets import (
    EDGE_CASE_TEXTS,
    HEADER,
    csv_text,
    make_dataframe,
    make_raw_row,
)
from tillcast.errors import (
    ConcurrentWriteError,
    MissingInputError,
    UnmanagedOutputError,
    SchemaError,
    SettingsError,
)
from tillcast.schemas import EXPORT_FILES, RAW_LINES
from tillcast.session import overridden
from tillcast.sources import workspace
from tillcast.sources.csv_files import read_csv, read_raw_csv, write_csv
from tillcast.sources.files import own_table
from tillcast.sources.store import TableStore
from tillcast.sources.tables import read_table, save_table


def test_csv_round_trip_preserves_strings_and_distinguishes_empty_from_null(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, "", None, "N/A", "nul\0", 'nul\0"\0', "﷐", 'a,﷑"b']
    texts += [
        "".join(parts)
        for parts in product(["", '"', ",", "\0", "\\", "\n", "a"], repeat=4)
    ]
    rows = [(text, n, text) for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "a string, n int, z string")
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_raw_csv_read_preserves_values_across_multiple_files(spark, tmp_path, line_end):
    rows = [
        make_raw_row(n, note=text, region=text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "\ufdd0", 'a,\ufdd1"b'])
    ]
    (tmp_path / "a.csv").write_bytes(
        csv_text(rows, line_end=line_end).encode("utf-8-sig")
    )
    (tmp_path / "b.csv").write_bytes(
        csv_text([make_raw_row(99, sales="N/A")], line_end=line_end).encode()
    )
    expected = make_dataframe(spark, "raw_lines", [*rows, make_raw_row(99, sales=None)])
    assert_same_rows(read_raw_csv(spark, str(tmp_path), RAW_LINES), expected)


@pytest.mark.parametrize(
    ("header", "message"),
    [(HEADER.replace("Sales", "Amount"), "expected"), (f"{HEADER},row-id", "collide")],
)
def test_invalid_header_raises_schema_error(spark, tmp_path, header, message):
    (tmp_path / "a.csv").write_text(f"{header}\n")
    with pytest.raises(SchemaError, match=message):
        read_raw_csv(spark, str(tmp_path), RAW_LINES)


def test_read_fails_if_any_file_has_invalid_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(csv_text([make_raw_row(n) for n in range(50)]))
    (tmp_path / "b.csv").write_text(
        csv_text([make_raw_row(1)], HEADER.replace("Sales", "Amount").split(","))
    )
    with pytest.raises(Exception, match="(?i)amount"):
        read_raw_csv(spark, str(tmp_path), RAW_LINES).collect()


@pytest.mark.parametrize("write", [write_csv, save_table])
def test_write_overwrites_only_managed_output(spark, tmp_path, write):
    (tmp_path / "cut_off" / "_temporary").mkdir(parents=True)
    for _ in range(2):
        write(spark.range(3), str(tmp_path / "cut_off"))

    unmanaged_file = tmp_path / "notes.txt"
    unmanaged_file.write_text("keep")
    for unmanaged_path in (tmp_path, unmanaged_file):
        with pytest.raises(UnmanagedOutputError):
            write(spark.range(3), str(unmanaged_path))
    assert unmanaged_file.read_text() == "keep"


@pytest.mark.parametrize("is_first", [True, False])
def test_failed_write_can_be_retried(spark, tmp_path, is_first):
    path = str(tmp_path / "table")
    if not is_first:
        save_table(spark.range(1), path)
    with pytest.raises(InterruptedError), own_table(spark, path) as mode:
        spark.range(2).write.parquet(path, mode=mode)
        raise InterruptedError
    assert save_table(spark.range(3), path).count() == 3


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("last_note", "splits"), [("plain", True), ("two\r\nlines", False)]
)
def test_large_csv_is_split_unless_it_has_multiline_values(
    spark, tmp_path, line_end, last_note, splits
):
    notes = [text for text in EDGE_CASE_TEXTS if "\n" not in text] * 4 + [last_note]
    rows = [make_raw_row(n, note=note) for n, note in enumerate(notes)]
    (tmp_path / "a.csv").write_bytes(
        csv_text(rows, line_end=line_end).encode("utf-8-sig")
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        df = read_raw_csv(spark, str(tmp_path), RAW_LINES)
        assert (df.rdd.getNumPartitions() >= 4) == splits
        assert_same_rows(df, make_dataframe(spark, "raw_lines", rows))


def test_narrower_stored_types_are_cast_to_declared_schema(spark, tmp_path):
    delivered_at = datetime(2024, 1, 1, 1, 30, tzinfo=UTC)
    stored_df = spark.createDataFrame(
        [(1, "a.csv", delivered_at, "")],
        "file_id int, file_name string, delivered_at timestamp, csv_text string",
    )
    save_table(stored_df, str(tmp_path))
    assert read_table(spark, str(tmp_path), EXPORT_FILES).first()[::2] == (
        1,
        datetime(2024, 1, 1, 1, 30),
    )


def test_appended_rows_can_be_read_by_partition(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for start in (0, 4):
        with store.release() as snapshot:
            snapshot.append_parts(
                "numbers",
                spark.range(start, start + 4, numPartitions=1),
                F.col("id") % 3,
            )
    assert rows_of(store.read("numbers", [1, 5])) == [(1,), (4,), (7,)]
    assert (
        store.read("numbers").count() == 8 and store.superseded_folders("numbers") == []
    )


def test_interrupted_snapshot_is_not_committed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.release() as snapshot:
        snapshot.replace("numbers", spark.range(2))
    initial_df = store.read("numbers")

    with pytest.raises(InterruptedError), store.release() as snapshot:
        snapshot.replace("numbers", spark.range(5))
        snapshot.append("more", spark.range(5))
        snapshot.notes["done"] = True
        raise InterruptedError
    for reader in (store, TableStore(spark, str(tmp_path))):
        assert (reader.read("numbers").count(), reader.notes) == (2, {})
        with pytest.raises(MissingInputError, match="more"):
            reader.read("more")

    with store.release() as snapshot:
        snapshot.replace("numbers", spark.range(7))
    assert (initial_df.count(), store.read("numbers").count()) == (2, 7)


def test_store_loads_latest_snapshot_and_rejects_concurrent_writer(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    stale_store = TableStore(spark, str(tmp_path))
    for version in range(1, 20):
        with store.release() as snapshot:
            snapshot.notes["number"] = version
        assert TableStore(spark, str(tmp_path)).notes == {"number": version}
    with pytest.raises(ConcurrentWriteError), stale_store.release():
        pass


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))

    def upsert(*rows):
        with store.release() as snapshot:
            updates_df = spark.createDataFrame(rows, "key int, n int")
            snapshot.upsert(
                "t",
                updates_df,
                ["key"],
                F.floor(F.col("key") / 10),
                delete_where=F.col("n") == 0,
            )

    upsert((1, 1), (11, 1), (12, 1), (21, 1))
    unaffected_dirs = store.folders("t", [0])
    upsert((11, 5), (21, 0), (31, 1))
    assert_same_rows(store.read("t"), [(1, 1), (11, 5), (12, 1), (31, 1)])
    assert (store.folders("t", [0]), store.folders("t", [2])) == (unaffected_dirs, [])


def test_checkpoint_dir_uses_session_config_with_no_local_fallback_on_cluster():
    def make_fake_session(master, **conf):
        dirs = []
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: next(iter(dirs), None),
            setCheckpointDir=dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    configured_session = make_fake_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.new_folder(configured_session, "job").startswith("hdfs:///shared/")
    assert Path(workspace.get_checkpoint_dir(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_fake_session("yarn"))
