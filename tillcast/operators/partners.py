"""Profile, clean and forecast many exports in a single DataFrame, each independently of the others.

No export is collected into a single task, so skewed export sizes are safe. Rows are deduplicated on
all columns, and every per-export computation uses partial aggregation or a series of daily totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.functions import raw_text
from tillcast.functions.columns import column, evaluate_once
from tillcast.functions.dates import Period
from tillcast.operators import cleaning, reports, timeline
from tillcast.operators.date_formats import parse_date_by_format, infer_formats_by_key
from tillcast.operators.series import day_totals
from tillcast.scaling.lookup import lookup
from tillcast.schemas import DATE_COLUMNS
from tillcast.settings import DEFAULT_SETTINGS, ForecastSettings
from tillcast.sources.workspace import materialize

EXPORT_ID = "export_id"

_FORMAT_COLUMNS = {name: f"_{name}_format" for name in DATE_COLUMNS}
_PARSED_DATE_COLUMNS = {name: f"_{name}_read" for name in DATE_COLUMNS}


class DateParsedExports:
    """Raw rows with an ``export_id``, with dates parsed using the best-matching format per export and column.

    Values in any other format are treated as unparseable: in a mostly month-first column, there is no
    way to tell whether an outlier such as ``13/04/2023`` is the only day-first value.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._fields = [name for name in rows.columns if name != EXPORT_ID]
        formats = infer_formats_by_key(rows, DATE_COLUMNS, EXPORT_ID).toDF(
            EXPORT_ID, *_FORMAT_COLUMNS.values()
        )
        parsed_dates = {
            _PARSED_DATE_COLUMNS[name]: parse_date_by_format(
                F.col(name).cast("string"), F.col(_FORMAT_COLUMNS[name])
            )
            for name in DATE_COLUMNS
        }
        hashed = rows.withColumn("_row_hash", F.xxhash64(*map(column, self._fields)))
        self._rows = lookup(hashed, formats, [EXPORT_ID], "_row_hash", "left").select(
            EXPORT_ID,
            *map(column, self._fields),
            *_FORMAT_COLUMNS.values(),
            evaluate_once(**parsed_dates),
        )

    def profiles(self) -> DataFrame:
        """Return each export's column names and types, date formats and order date range."""
        export_stats = self._rows.groupBy(EXPORT_ID, *_FORMAT_COLUMNS.values()).agg(
            F.array(*map(_infer_data_type, self._fields)).alias("column_types"),
            F.min(_PARSED_DATE_COLUMNS["order_date"]).alias("first_date"),
            F.max(_PARSED_DATE_COLUMNS["order_date"]).alias("last_date"),
        )
        return export_stats.select(
            EXPORT_ID,
            F.lit(self._fields).alias("column_names"),
            "column_types",
            F.col(_FORMAT_COLUMNS["order_date"]).alias("order_format"),
            F.col(_FORMAT_COLUMNS["ship_date"]).alias("ship_format"),
            "first_date",
            "last_date",
        )

    def unreadable_rows(self) -> DataFrame:
        """Return the raw rows with a date that is present but unparseable, adding ``faulty_columns``."""
        parse_failures = (
            F.when(
                raw_text.present(F.col(name)).isNotNull()
                & F.col(_PARSED_DATE_COLUMNS[name]).isNull(),
                name,
            )
            for name in DATE_COLUMNS
        )
        failed_names = F.concat_ws(",", *parse_failures)
        raw_columns = map(column, self._fields)
        return self._rows.filter(failed_names != "").select(
            EXPORT_ID, *raw_columns, failed_names.alias("faulty_columns")
        )

    def count_copies(self) -> DataFrame:
        """Apply :func:`cleaning.count_copies`. Identical rows in different exports are not duplicates."""
        duplicate_counts = cleaning.count_copies(
            self._rows.drop(*_FORMAT_COLUMNS.values()),
            {
                name: F.col(parsed_col)
                for name, parsed_col in _PARSED_DATE_COLUMNS.items()
            },
        )
        return duplicate_counts.drop(*_PARSED_DATE_COLUMNS.values())


def compute_window_totals(
    lines: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute daily totals by export, region and category over the window ending on each export's latest date."""
    anchor_dates = lines.groupBy(EXPORT_ID).agg(F.max("order_date").alias("anchor"))
    totals = lookup(
        day_totals(lines, [EXPORT_ID, *schemas.REGION_AND_CATEGORY]),
        anchor_dates,
        [EXPORT_ID],
        "date",
    )
    return totals.filter(
        Period.months_to(F.col("anchor"), settings.window_months).holds("date")
    ).drop("anchor")


def build_reports_by_export(
    totals: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """Build the forecast job's five reports per ``export_id`` from materialized :func:`compute_window_totals`."""
    keys = [EXPORT_ID]
    daily_revenue = timeline.aggregate_daily_revenue(totals, keys)
    full_timeline = materialize(
        timeline.build_timeline_from_daily(
            daily_revenue, settings, keys, own_anchors=True
        )
    )
    history, forecast = timeline.split_timeline(full_timeline)
    return {
        "history": history.select(EXPORT_ID, *schemas.HISTORY.names),
        "forecast": forecast.select(EXPORT_ID, *schemas.FORECAST.names),
        "timeline": full_timeline,
        "monthly_category_sales": reports.monthly_category_sales(totals, keys),
        "region_summary": reports.region_summary(totals, keys=keys),
    }


def summarize_exports(
    totals: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize each export's window, daily baseline and projection from :func:`compute_window_totals`."""
    window = Period.months_to(F.max("date"), settings.window_months)
    return timeline.summarize_totals(totals, window, settings, [EXPORT_ID]).drop(
        "n_rows", "n_days"
    )


def _infer_data_type(name: str) -> Column:
    """Infer a column's type using the same rules as :func:`profiling.profile_columns`.

    Any missing value widens an integer column to ``float``; any non-numeric value makes it ``text``.
    """
    value = raw_text.present(column(name).cast("string"))
    type_index = (
        F.when(~raw_text.is_number(value), 2)
        .when(raw_text.is_integer(value), 0)
        .otherwise(1)
    )
    return F.lit(["integer", "float", "text"])[F.max(type_index)]
