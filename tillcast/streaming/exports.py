"""Streaming jobs that clean raw rows and monitor delivered files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators import cleaning, deliveries
from tillcast.plans.ingestion import CLEAN, FINGERPRINT, append_new_lines
from tillcast.session import run_concurrently
from tillcast.sources.store import PendingSnapshot
from tillcast.streaming.job import StreamJob


class CleaningStream(StreamJob):
    """Deduplicate raw rows into ``clean``, and append rows with invalid dates to ``quarantine``.

    Duplicates can arrive at any time, so the clean table itself serves as the deduplication state.
    Each micro-batch commits both tables atomically.
    """

    def start(self, raw_df: DataFrame) -> list[StreamingQuery]:
        def write_batch(snapshot: PendingSnapshot, batch_df: DataFrame) -> None:
            writes = [
                lambda: append_new_lines(snapshot, batch_df),
                lambda: snapshot.append(
                    "quarantine", batch_df.filter(cleaning.has_bad_date())
                ),
            ]
            run_concurrently(snapshot.spark, writes)

        return [
            self._publish(CLEAN, cleaning.validate_export_schema(raw_df), write_batch)
        ]

    def result(self) -> DataFrame:
        return self.table(CLEAN).drop(FINGERPRINT)


class ExportMonitor(StreamJob):
    """Maintain counts of rejected files and invalid records per delivery date in ``daily_counts``."""

    def start(self, files_df: DataFrame) -> list[StreamingQuery]:
        is_accepted = deliveries.is_accepted_record()
        record_no = F.col("record_no")
        counts_df = (
            deliveries.parse_deliveries(files_df)
            .groupBy(F.col("delivered_at").cast("date").alias("delivery_date"))
            .agg(
                F.count_if(F.zeroifnull(record_no) <= 1).alias("n_files"),
                F.count_if(deliveries.is_rejected() & record_no.isNull()).alias(
                    "n_rejected"
                ),
                F.count_if(is_accepted).alias("n_records"),
                F.count_if(is_accepted & cleaning.has_bad_date()).alias("n_bad_date"),
                F.count_if(is_accepted & cleaning.has_invalid_sales()).alias(
                    "n_junk_sales"
                ),
                F.count_if(is_accepted & ~cleaning.is_complete()).alias("n_incomplete"),
            )
        )

        def write_batch(snapshot: PendingSnapshot, batch_df: DataFrame) -> None:
            snapshot.upsert(
                "daily_counts", batch_df, ["delivery_date"], F.year("delivery_date")
            )

        return [self._publish_totals("daily_counts", counts_df, "update", write_batch)]

    def result(self) -> DataFrame:
        return self.table("daily_counts")
