"""Streaming revenue aggregations over booked order lines. State holds a few aggregates per day and dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.money import total, total_count
from tillcast.operators.series import day_totals
from tillcast.operators.timeline import timeline_of_totals
from tillcast.settings import DEFAULT_SETTINGS, ForecastSettings
from tillcast.sources.store import PendingSnapshot
from tillcast.sources.workspace import materialize
from tillcast.streaming.job import StreamJob


class DailyRevenueStream(StreamJob):
    """Maintain ``daily_revenue`` per region, aggregating lines booked over ``open_days`` days late separately.

    Lateness is based on each line's order and booking dates rather than processing time, so replays
    are deterministic. Late order lines are also appended to ``late_lines``.
    """

    def start(self, lines: DataFrame, open_days: int = 7) -> list[StreamingQuery]:
        is_late = F.datediff(F.col("booked_at").cast("date"), "order_date") > open_days
        daily_df = lines.groupBy(F.col("order_date").alias("date"), "region").agg(
            total(F.when(~is_late, F.col("sales"))).alias("actual_revenue"),
            F.count(F.when(~is_late, F.col("order_id"))).alias("order_count"),
            F.count_if(is_late).alias("late_lines"),
            total(F.when(is_late, F.col("sales"))).alias("late_revenue"),
        )

        def write_batch(snapshot: PendingSnapshot, updates_df: DataFrame) -> None:
            snapshot.upsert(
                "daily_revenue", updates_df, ["date", "region"], F.year("date")
            )

        return [
            self._publish_totals("daily_revenue", daily_df, "update", write_batch),
            self._append("late_lines", lines.filter(is_late)),
        ]

    def result(self) -> DataFrame:
        return self.table("daily_revenue")


class ForecastStream(StreamJob):
    """Rebuild ``timeline`` after each micro-batch from the daily totals of all order lines received so far."""

    def start(
        self, lines: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
    ) -> list[StreamingQuery]:
        def write_batch(snapshot: PendingSnapshot, totals_df: DataFrame) -> None:
            snapshot.replace(
                "timeline", timeline_of_totals(materialize(totals_df), settings)
            )

        return [
            self._publish_totals("timeline", day_totals(lines), "complete", write_batch)
        ]

    def result(self) -> DataFrame:
        return self.table("timeline")


class SlidingRevenueStream(StreamJob):
    """Maintain ``windows``: bookings per category over windows of ``window_days`` days, sliding by one day.

    Order lines are pre-aggregated by day and then rolled up into windows, which is much cheaper
    than aggregating every line into each of its overlapping windows.
    """

    def start(self, lines: DataFrame, window_days: int = 7) -> list[StreamingQuery]:
        daily_df = lines.groupBy(
            F.col("booked_at").cast("date").alias("day"), "category"
        ).agg(
            F.count("*").alias("n_lines"),
            total("sales").alias("revenue"),
            F.max("sales").alias("largest_sale"),
        )
        window_starts = F.sequence(F.date_sub("day", window_days - 1), "day")

        def write_batch(snapshot: PendingSnapshot, totals_df: DataFrame) -> None:
            windows_df = (
                totals_df.withColumn("window_start", F.explode(window_starts))
                .groupBy("window_start", "category")
                .agg(
                    total_count("n_lines").alias("n_lines"),
                    total("revenue").alias("revenue"),
                    F.max("largest_sale").alias("largest_sale"),
                )
            )
            snapshot.replace("windows", windows_df)

        return [self._publish_totals("windows", daily_df, "complete", write_batch)]

    def result(self) -> DataFrame:
        return self.table("windows")
