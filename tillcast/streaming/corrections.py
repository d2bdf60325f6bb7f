"""Streaming jobs for order line corrections and cancellations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.dates import month_start
from tillcast.functions.money import total, total_count
from tillcast.operators.changes import (
    select_booked_amounts,
    select_changed_amounts,
    early_corrections,
)
from tillcast.plans.restatement import REPORT, IncrementalReport
from tillcast.scaling.lookup import IdSet, lookup, filter_by_ids
from tillcast.schemas import REGION_AND_CATEGORY
from tillcast.session import run_concurrently
from tillcast.sources.store import PendingSnapshot
from tillcast.sources.workspace import materialize
from tillcast.streaming.job import StreamJob


class ChangeMergeStream(StreamJob):
    """Maintain monthly sales by region and category by applying a change stream to stored lines."""

    def start(self, lines: DataFrame, changes: DataFrame) -> list[StreamingQuery]:
        monthly_report = IncrementalReport(
            lines, self.output_dir, REGION_AND_CATEGORY, _aggregate_monthly_sales
        )
        monthly_report.initialize()
        writer = changes.writeStream.foreachBatch(
            lambda batch_df, _: monthly_report.apply(batch_df)
        )
        return [self._launch("changes", writer)]

    def result(self) -> DataFrame:
        return self.table(REPORT)


class EarlyCorrectionStream(StreamJob):
    """Join the line and change streams, and append early corrections to ``corrections``.

    Either side can arrive arbitrarily late, so a stream-stream join would have to keep every line
    in the state store indefinitely. Instead, lines are stored in the narrow ``booked`` table, and
    changes that arrive before their line are buffered in ``waiting``. Both tables are append-only,
    and each micro-batch reads only the line ID ranges that it affects.
    """

    def start(
        self, lines: DataFrame, changes: DataFrame, days: int = 30
    ) -> list[StreamingQuery]:
        booked_df = select_booked_amounts(lines)
        changed_df = select_changed_amounts(changes)
        is_change = F.col("change_id").isNotNull()

        def write_batch(snapshot: PendingSnapshot, batch_df: DataFrame) -> None:
            batch_lines_df = batch_df.filter(~is_change).select(*booked_df.columns)
            new_lines_df = snapshot.append(
                "booked", batch_lines_df.sortWithinPartitions("line_id")
            )
            pending_df = batch_df.filter(is_change).select(*changed_df.columns)
            if "waiting" in snapshot:
                pending_df = pending_df.unionByName(
                    filter_by_ids(snapshot.read("waiting"), new_lines_df, "line_id")
                )
            pending_df = materialize(pending_df.distinct())
            line_ids = IdSet(pending_df, "line_id")
            matching_lines_df = line_ids.rows_of(snapshot.read("booked"))
            joined_df = materialize(
                lookup(
                    pending_df,
                    matching_lines_df,
                    ["line_id"],
                    spread_by="change_id",
                    how="left",
                )
            )
            unmatched_df = joined_df.filter(F.col("booked_at").isNull()).select(
                *changed_df.columns
            )
            writes = [
                lambda: snapshot.append_new(
                    "corrections",
                    early_corrections(joined_df, days),
                    "change_id",
                    line_ids.ranges,
                ),
                lambda: snapshot.append(
                    "waiting", unmatched_df.sortWithinPartitions("line_id")
                ),
            ]
            run_concurrently(snapshot.spark, writes)

        return [
            self._publish(
                "corrections",
                booked_df.unionByName(changed_df, allowMissingColumns=True),
                write_batch,
            )
        ]

    def result(self) -> DataFrame:
        return self.table("corrections")


def _aggregate_monthly_sales(totals: DataFrame) -> DataFrame:
    return totals.groupBy(month_start("date").alias("month"), *REGION_AND_CATEGORY).agg(
        total_count("n_lines").alias("n_lines"), total("revenue").alias("monthly_sales")
    )
