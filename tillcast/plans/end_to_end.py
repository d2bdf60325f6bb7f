"""Resumable pipeline that runs every stage from delivered files to published reports."""

import logging
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators import deliveries
from tillcast.plans import cleaning
from tillcast.plans.exports import with_day_first_dates
from tillcast.plans.forecast import ReportFolder, build_reports
from tillcast.plans.ingestion import ingest
from tillcast.plans.inspection import inspect
from tillcast.plans.verification import write_chart_data
from tillcast.schemas import PARSED_DELIVERIES
from tillcast.session import run_concurrently
from tillcast.settings import DEFAULT_SETTINGS, ForecastSettings
from tillcast.sources.files import join_path
from tillcast.sources.inputs import PARQUET, read_sales_lines
from tillcast.sources.store import TableStore

log = logging.getLogger(__name__)

RowCounts = dict[str, int]


class EndToEndPipeline:
    """Run the load, profile, cleaning, forecast and chart data stages, each reading saved upstream output.

    Each stage writes to a new folder, which is committed together with its row counts on
    completion. A restart therefore skips completed stages and reruns the interrupted one.
    Changing the deliveries or settings reruns all stages, and readers continue to see the
    previous reports until the new ones are complete.
    """

    def __init__(
        self,
        files: DataFrame,
        output_dir: str,
        settings: ForecastSettings = DEFAULT_SETTINGS,
        infer_dates: bool = False,
    ) -> None:
        self.spark = files.sparkSession
        self.files = files
        self.settings = settings
        self.infer_dates = infer_dates
        self.store = TableStore(self.spark, output_dir)

    def stages(self) -> dict[str, Callable[[str], RowCounts]]:
        """Return the stages in execution order. Each writes to the given folder and returns row counts."""
        return {
            "load": self._load,
            "profile": self._profile,
            "cleaning": self._clean,
            "forecast": self._forecast,
            "chart_data": self._chart_data,
        }

    def run(self) -> dict[str, RowCounts]:
        """Run the pending stages and return the row counts of all stages."""
        inputs = {
            "deliveries": self._signature(),
            "infer_dates": self.infer_dates,
            **asdict(self.settings),
        }
        completed = (
            self.store.notes["stages"]
            if self.store.notes.get("inputs") == inputs
            else {}
        )
        for name, stage in self.stages().items():
            if name in completed:
                log.info("stage %s is already finished", name)
                continue
            with self.store.release() as snapshot:
                completed = completed | {name: stage(snapshot.new_folder(name))}
                snapshot.notes.update(inputs=inputs, stages=completed)
            log.info("stage %s finished: %s", name, completed[name])
        return completed

    def reports(self) -> ReportFolder:
        """Return the folder of published reports."""
        return ReportFolder(self.spark, self.store.folder("forecast"))

    def _signature(self) -> list[int]:
        """Fingerprint the set of deliveries from file metadata, without reading file contents."""
        file_hash = F.xxhash64("file_id", "file_name", "delivered_at")
        return list(self.files.agg(F.count("*"), F.bit_xor(file_hash)).first())

    def _raw(self) -> DataFrame:
        parsed = self.spark.read.schema(PARSED_DELIVERIES).parquet(
            self.store.folder("load")
        )
        records = deliveries.get_accepted_records(parsed, origin=())
        return with_day_first_dates(records) if self.infer_dates else records

    def _lines(self) -> DataFrame:
        path = join_path(self.store.folder("cleaning"), cleaning.CLEAN)
        return read_sales_lines(self.spark, path, PARQUET)

    def _load(self, folder: str) -> RowCounts:
        is_rejected = deliveries.is_rejected()
        is_file_level = F.col("record_no").isNull()
        counts = ingest(self.files, folder).agg(
            F.count_if(deliveries.is_accepted_record()).alias("records"),
            F.count_if(is_rejected & is_file_level).alias("refused_files"),
            F.count_if(is_rejected & ~is_file_level).alias("refused_records"),
        )
        return counts.first().asDict()

    def _profile(self, folder: str) -> RowCounts:
        profile = inspect(self._raw(), folder).profile
        return (
            profile.agg(F.max("n_rows").alias("rows"), F.count("*").alias("columns"))
            .first()
            .asDict()
        )

    def _clean(self, folder: str) -> RowCounts:
        return cleaning.clean_export(self._raw(), folder, output_format=PARQUET).audit

    def _forecast(self, folder: str) -> RowCounts:
        tables = build_reports(self._lines(), self.settings)
        ReportFolder(self.spark, folder).write(tables)
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, [table.count for table in tables.values()]
                ),
            )
        )

    def _chart_data(self, folder: str) -> RowCounts:
        return {
            "points": write_chart_data(self.reports(), self._lines(), folder).count()
        }
