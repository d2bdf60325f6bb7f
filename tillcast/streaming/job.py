"""Shared trigger, checkpoint, state and sink configuration for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillcast.session import overridden
from tillcast.sources.files import join_path
from tillcast.sources.store import PendingSnapshot, TableStore
from tillcast.sources.tables import read_table

BatchWriter = Callable[[PendingSnapshot, DataFrame], None]

# Few partitions suffice: state keyed by date and dimension stays small and receives only partial aggregates.
DATE_KEYED_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


class StreamJob(ABC):
    """Base class for streaming jobs that keep tables and checkpoints in one directory on shared storage.

    Restarting with the same output directory resumes from the checkpoints. With a trigger ``interval``
    such as ``"5 minutes"`` the job runs indefinitely; otherwise it processes the available data and stops.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self.interval = interval

    @abstractmethod
    def start(self, *inputs: DataFrame) -> list[StreamingQuery]:
        """Start the job's streaming queries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the latest committed micro-batch."""

    def run(self, *inputs: DataFrame, **options: Any) -> DataFrame:
        """Run until all queries terminate and return the result. If one fails, the others are stopped."""
        queries = self.start(*inputs, **options)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def store(self) -> TableStore:
        """Return the store for the tables that the job upserts into or overwrites."""
        return TableStore(self.spark, self.output_dir)

    def table(self, name: str) -> DataFrame:
        """Read an output table from the store or a file sink. Both expose only committed micro-batches."""
        store = self.store()
        return (
            store.read(name)
            if name in store
            else read_table(self.spark, join_path(self.output_dir, name))
        )

    def _append(self, name: str, stream_df: DataFrame) -> StreamingQuery:
        writer = stream_df.writeStream.format("parquet").option(
            "path", join_path(self.output_dir, name)
        )
        return self._launch(name, writer)

    def _publish(
        self, name: str, stream_df: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Commit one snapshot per micro-batch of new rows, recording the batch ID so replays are skipped."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            store = TableStore(batch_df.sparkSession, self.output_dir)
            if batch_id > store.notes.get("batch_id", -1):
                with store.release() as snapshot:
                    write_batch(snapshot, batch_df)
                    snapshot.notes["batch_id"] = batch_id

        return self._launch(name, stream_df.writeStream.foreachBatch(commit_batch))

    def _publish_totals(
        self, name: str, totals_df: DataFrame, mode: str, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Commit one snapshot per micro-batch of an aggregation. Totals are cumulative, so replays are idempotent."""

        def commit_batch(batch_df: DataFrame, _: int) -> None:
            with TableStore(
                batch_df.sparkSession, self.output_dir
            ).release() as snapshot:
                write_batch(snapshot, batch_df)

        return self._launch(
            name,
            totals_df.writeStream.outputMode(mode).foreachBatch(commit_batch),
            DATE_KEYED_STATE_CONF,
        )

    def _launch(
        self,
        name: str,
        writer: DataStreamWriter,
        state_conf: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = join_path(self.output_dir, "checkpoints", name)
        # A query copies the session config when it starts, so a temporary override is enough.
        with overridden(self.spark, state_conf or {}):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_dir)
                .start()
            )
