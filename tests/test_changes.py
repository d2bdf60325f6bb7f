"""CDC merges are order-independent, idempotent and atomic, and rewrite only affected partitions."""

from datetime import date

import pytest

from tests.support.compare import assert_matches_sql, assert_same_rows, rows_of
from tests.support.datasets import change, make_dataframe, line
from tillcast.errors import MissingInputError
from tillcast.plans.line_table import LineTable
from tillcast.plans.restatement import refresh_timeline
from tillcast.queries.catalog import load_sql_definitions
from tillcast.sources.store import TableStore
from tillcast.sources.tables import load


def test_merge_handles_out_of_order_replayed_and_interrupted_batches(
    spark, folders, tmp_path, stop_before_release
):
    lines, changes = (
        load(spark, folders["awkward"], name)
        for name in ("order_lines", "line_changes")
    )
    early_batch = changes.filter("change_id < 300")
    late_batch = changes.filter("change_id >= 300")
    table = LineTable(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        table.merge(early_batch)

    table.load(lines, lines_per_range=400)
    table.merge(late_batch)
    rows_before_failure = table.lines().collect()
    with stop_before_release(1):
        table.merge(early_batch)
    table = LineTable(spark, str(tmp_path))
    assert_same_rows(table.lines(), rows_before_failure)

    table.merge(early_batch)
    table.merge(changes)
    assert_matches_sql(
        table.lines(), load_sql_definitions()["merge_line_changes"], folders["awkward"]
    )
    quarantined = [
        row.change_id for row in table.store.read("invalid_changes").collect()
    ]
    assert len(quarantined) == len(set(quarantined)) > 0


def test_stale_upsert_does_not_restore_deleted_row_or_rewrite_other_partitions(
    spark, tmp_path
):
    table = LineTable(spark, str(tmp_path))
    table.load(
        make_dataframe(
            spark, "order_lines", [line(n, "2024-01-01") for n in range(40)]
        ),
        lines_per_range=10,
    )
    initial_dirs = set(table.store.folders("versions"))

    table.merge(
        make_dataframe(spark, "line_changes", [change(1, 39, "2024-02-02", "delete")])
    )
    table.merge(make_dataframe(spark, "line_changes", [change(2, 39, "2024-02-01")]))
    assert sorted(row.line_id for row in table.lines().collect()) == list(range(39))
    assert (
        len(initial_dirs),
        len(initial_dirs - set(table.store.folders("versions"))),
    ) == (4, 1)


def test_batch_spanning_multiple_ranges_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillcast.plans.line_table._MAX_FILES_PER_TASK", 1)
    table = LineTable(spark, str(tmp_path))
    table.load(
        make_dataframe(
            spark, "order_lines", [line(n, "2024-01-01") for n in range(40)]
        ),
        lines_per_range=10,
    )
    changed_ids = [0, 1, 2, 39]
    unaffected_dirs = table.store.folders("versions", [1, 2])
    table.merge(
        make_dataframe(
            spark, "line_changes", [change(n, n, "2024-02-02") for n in changed_ids]
        )
    )
    assert (
        sorted(
            row.line_id
            for row in table.lines().dropna(subset="last_change_id").collect()
        )
        == changed_ids
    )
    assert table.store.folders("versions", [1, 2]) == unaffected_dirs
    assert sorted(path[-6:] for path in table.store.superseded_folders("versions")) == [
        "part=0",
        "part=3",
    ]


def test_refresh_can_move_anchor_date_back_and_is_idempotent(spark, tmp_path):
    days = ["2022-06-01", "2023-08-01", "2024-01-10", "2024-03-01"]
    lines = make_dataframe(
        spark, "order_lines", [line(n, day) for n, day in enumerate(days)]
    )
    rows = [
        change(1, 3, "2024-04-01", day="2024-01-10", sales=5),
        change(2, 2, "2024-04-01", "touch"),
    ]
    changes = make_dataframe(spark, "line_changes", rows)

    def refresh(batch):
        return refresh_timeline(lines, batch, str(tmp_path)), TableStore(
            spark, str(tmp_path)
        )

    _, initial_store = refresh(changes.limit(0))
    restated, first_store = refresh(changes)
    history = restated.filter("data_type = 'Historical'").select(
        "date", "actual_revenue", "previous_revenue"
    )
    assert rows_of(history) == [
        (date(2023, 8, 1), 10, None),
        (date(2024, 1, 10), 15, 10),
    ]
    assert first_store.read("day_totals").count() == 3
    assert first_store.folders("day_totals", [2022, 2023]) == initial_store.folders(
        "day_totals", [2022, 2023]
    )

    replayed, second_store = refresh(changes)
    assert_same_rows(replayed, restated)
    assert all(
        second_store.folders(name) == first_store.folders(name)
        for name in ("day_totals", "report")
    )
    quarantined = second_store.read("invalid_changes").select("change_id", "reason")
    assert rows_of(quarantined) == [(2, "unknown_change_type")]
