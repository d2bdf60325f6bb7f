"""Test that incremental star schema loads preserve existing surrogate keys and published facts."""

from datetime import date, datetime, timedelta

from tests.support.compare import assert_matches_sql, rows_of
from tests.support.datasets import line, write_parquet_file, write_data_dir
from tests.support.scans import get_stage_row_counts
from tillcast.cli import main
from tillcast.plans.star_schema import CALENDAR, FACTS, StarSchema
from tillcast.queries.catalog import load_sql_definitions
from tillcast.queries.loading import publish_star_schema
from tillcast.session import overridden
from tillcast.sources.store import PendingSnapshot

# The session time zone has a one-hour DST gap after this midnight, which must not reorder the bookings.
MIDNIGHT = datetime(2023, 9, 3)
INITIAL_LINES = [
    line(
        2**62, "2023-09-01", customer_id=7, booked_at=MIDNIGHT + timedelta(minutes=50)
    ),
    line(
        -5, "2023-09-02", customer_id=None, booked_at=MIDNIGHT + timedelta(minutes=70)
    ),
    line(3, "2023-09-02", customer_id=1, booked_at=MIDNIGHT + timedelta(minutes=70)),
]
INCREMENTAL_LINES = [
    line(4, "2023-08-20", customer_id=None, booked_at=datetime(2023, 10, 1)),
    line(5, "2023-10-01", customer_id=0, booked_at=datetime(2023, 10, 2)),
]


def test_incremental_load_adds_only_new_rows_after_interruption(
    spark, tmp_path, stop_before_release, capsys
):
    def write_input(filename, rows):
        write_parquet_file(tmp_path / filename, "order_lines", rows)
        return str(tmp_path / filename)

    root = str(tmp_path / "star")
    star = StarSchema(spark, root)
    inserted_counts = star.load(
        spark.read.parquet(write_input("first.parquet", INITIAL_LINES))
    )
    assert inserted_counts == {FACTS: 3, "customer": 3, "product": 1, "delivery": 1}
    initial_fact_dirs = set(star.store.folders(FACTS))

    with stop_before_release(1):
        star.load(spark.read.parquet(write_input("later.parquet", INCREMENTAL_LINES)))
    assert StarSchema(spark, root).store.read("customer").count() == 3

    assert (
        main(
            [
                "star",
                write_input("all.parquet", INITIAL_LINES + INCREMENTAL_LINES),
                root,
            ]
        )
        == 0
    )
    assert (
        '{"facts": 2, "customer": 1, "product": 0, "delivery": 0}'
        in capsys.readouterr().out
    )

    star = StarSchema(spark, root)
    assert initial_fact_dirs < set(star.store.folders(FACTS))
    assert dict(rows_of(star.lines().select("line_id", "customer_key"))) == {
        2**62: 1,
        -5: 2,
        3: 3,
        4: 2,
        5: 4,
    }
    days = sorted(star.store.read(CALENDAR).collect())
    assert [day.date for day in days] == [
        date(2023, 8, 20) + timedelta(n) for n in range(42 + 61)
    ]
    assert days[0] == (
        20230820,
        date(2023, 8, 20),
        2023,
        8,
        3,
        33,
        "Aug",
        "Q3",
        "Sunday",
        "Aug 2023",
        True,
    )


def test_surrogate_keys_match_sql_on_large_data_path(spark, folders, as_if_large):
    published_df = publish_star_schema(spark, folders["awkward"])
    assert_matches_sql(
        published_df, load_sql_definitions()["publish_star_schema"], folders["awkward"]
    )


def test_dimensions_over_broadcast_limit_shuffle_only_lines_with_rare_keys(
    spark, tmp_path, monkeypatch
):
    rare_lines = [
        line(n, "2023-08-01", customer_id=100 + n, product_id=100 + n)
        for n in range(60)
    ]
    hot_lines = [
        line(n, "2023-08-02", customer_id=n % 20 or None, product_id=n % 10)
        for n in range(60, 4000)
    ]
    folder = write_data_dir(
        tmp_path,
        order_lines=[
            *rare_lines,
            *hot_lines,
            line(4000, "2023-09-01", customer_id=100),
        ],
    )
    fact_batches = []
    original_append = PendingSnapshot.append

    def spy_append(snapshot, name, rows):
        if name == FACTS:
            fact_batches.append(rows)
        return original_append(snapshot, name, rows)

    monkeypatch.setattr(PendingSnapshot, "append", spy_append)
    monkeypatch.setattr("tillcast.scaling.lookup.BROADCAST_LIMIT_BYTES", 3200)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        published_df = publish_star_schema(spark, folder)
        assert_matches_sql(
            published_df, load_sql_definitions()["publish_star_schema"], folder
        )
        for joined_df in (fact_batches[0], published_df):
            assert 0 < sum(get_stage_row_counts(joined_df, "Shuffle")) < 400
