"""Test that dates round-trip correctly when their format is inferred."""

from datetime import date, timedelta

from tests.support.compare import assert_matches_sql, rows_of
from tillcast.operators.date_formats import (
    count_date_format_matches,
    infer_formats,
    parse_inferred_dates,
)
from tillcast.queries.catalog import load_sql_definitions
from tillcast.queries.profiling import infer_date_formats

STRFTIME_FORMATS = (
    "%d/%m/%Y",
    "%m/%d/%Y",
    "%Y-%m-%d",
    "%d.%m.%y",
    "%d %b %Y",
    "%B %d, %Y",
    "%Y%m%d",
    " %Y/%m/%d 09:30",
)


def test_dates_round_trip_across_formats(spark):
    days = [date(2023, 1, 1) + timedelta(n * 7) for n in range(60)]
    columns = [f"style_{n}" for n in range(len(STRFTIME_FORMATS))]
    df = spark.createDataFrame(
        [(day, *map(day.strftime, STRFTIME_FORMATS)) for day in days], ["day", *columns]
    )
    for row in parse_inferred_dates(df, columns).collect():
        assert {row[name] for name in columns} == {row.day}


def test_infers_most_frequent_format_and_prefers_day_first_on_ties(spark):
    rows = [
        ("03/04/2023", "03/04/2023", "TBD"),
        ("1/2/2023", "04/13/2023", None),
        ("N/A", "x", ""),
    ]
    df = spark.createDataFrame(rows, "ambiguous string, american string, words string")
    assert infer_formats(df, df.columns) == {
        "ambiguous": "d/M/yyyy",
        "american": "M/d/yyyy",
    }
    assert rows_of(count_date_format_matches(df, ["american"])) == [
        ("american", "M/d/yyyy", 3, 2, True),
        ("american", "d/M/yyyy", 3, 1, False),
    ]
    parsed_df = parse_inferred_dates(df, df.columns)
    assert rows_of(
        parsed_df.select("american_text", "american", "american_unreadable", "words")
    ) == [
        ("03/04/2023", date(2023, 3, 4), False, None),
        ("04/13/2023", date(2023, 4, 13), False, None),
        ("x", None, True, None),
    ]


def test_infers_day_first_format_for_raw_export(spark, folders):
    inferred_df = infer_date_formats(spark, folders["medium"]).select(
        "row_id", "order_date", "ship_date"
    )
    expected_sql = f"SELECT row_id, order_date, ship_date FROM ({load_sql_definitions()['parse_dayfirst_dates']})"
    assert_matches_sql(inferred_df, expected_sql, folders["medium"])
