"""Incrementally update stored totals and a report as the underlying lines change."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.money import total, total_count
from tillcast.operators import changes as versions
from tillcast.operators.series import day_totals
from tillcast.operators.timeline import timeline_of_totals
from tillcast.session import run_concurrently
from tillcast.settings import DEFAULT_SETTINGS, ForecastSettings
from tillcast.sources.store import PendingSnapshot, TableStore
from tillcast.sources.workspace import materialize

TOTALS = "day_totals"
REPORT = "report"
ORIGINAL = "original_report"
APPLIED = "applied_changes"
QUARANTINE = "invalid_changes"

_COUNT_COLUMNS = ("n_lines", "order_count", "n_priced")


class IncrementalReport:
    """Daily totals over the full history and a derived report, updated incrementally per batch.

    The booked lines are never copied or re-aggregated. For each changed line, the previous version
    is subtracted from its daily totals and the new version is added. Applied changes are committed
    together with the totals, so a stale or replayed change is a no-op.
    """

    def __init__(
        self,
        lines: DataFrame,
        root: str,
        keys: Sequence[str],
        make_report: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.lines = lines
        self.store = TableStore(lines.sparkSession, root)
        self.keys = keys
        self.make_report = make_report

    def report(self) -> DataFrame:
        """Return the published report."""
        return self.store.read(REPORT)

    def initialize(self) -> None:
        """Publish the initial totals and report from the booked lines, unless they already exist."""
        if TOTALS not in self.store:
            with self.store.release() as snapshot:
                self._publish(snapshot, day_totals(self.lines, self.keys))
                snapshot.replace(ORIGINAL, snapshot.read(REPORT))

    def apply(self, changes: DataFrame) -> None:
        """Update the affected daily totals, rebuild the report and quarantine invalid changes."""
        self.initialize()
        fields = ["order_id", "order_date", *self.keys, "sales"]
        batch = materialize(
            versions.get_latest_versions(versions.changes_to_versions(changes, fields))
        )
        existing_versions = versions.booked_versions(self.lines, fields)
        if APPLIED in self.store:
            existing_versions = existing_versions.unionByName(self.store.read(APPLIED))
        version_diffs = materialize(versions.diff_versions(existing_versions, batch))

        with self.store.release() as snapshot:
            writes = [
                lambda: snapshot.append_new(
                    QUARANTINE, versions.invalid_changes(changes), "change_id"
                )
            ]
            if not version_diffs.isEmpty():
                writes.append(
                    lambda: snapshot.append(APPLIED, version_diffs.select("new.*"))
                )
                writes.append(
                    lambda: self._publish(
                        snapshot, self._corrected_totals(version_diffs)
                    )
                )
            run_concurrently(snapshot.spark, writes)

    def _corrected_totals(self, version_diffs: DataFrame) -> DataFrame:
        """Return updated totals for the days affected by the changes."""
        keys = [*self.keys, "date"]
        removed_totals, added_totals = (
            day_totals(
                version_diffs.filter(~F.col(side)["deleted"]).select(f"{side}.*"),
                self.keys,
            )
            for side in ("old", "new")
        )
        deltas = added_totals.unionByName(
            removed_totals.withColumns(
                {name: -F.col(name) for name in ("revenue", *_COUNT_COLUMNS)}
            )
        )
        return (
            deltas.withColumn("affected", F.lit(True))
            .unionByName(self.store.read(TOTALS), allowMissingColumns=True)
            .groupBy(*keys)
            .agg(
                total("revenue").alias("revenue"),
                *(total_count(name).alias(name) for name in _COUNT_COLUMNS),
                F.bool_or("affected").alias("affected"),
            )
            .filter("affected")
            .drop("affected")
        )

    def _publish(self, snapshot: PendingSnapshot, totals: DataFrame) -> None:
        keys = [*self.keys, "date"]
        snapshot.upsert(
            TOTALS, totals, keys, F.year("date"), delete_where=F.col("n_lines") == 0
        )
        snapshot.replace(REPORT, self.make_report(snapshot.read(TOTALS)))


def refresh_timeline(
    lines: DataFrame,
    changes: DataFrame,
    root: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Apply changes to the saved timeline and return it with each date's original type and revenue."""
    incremental_report = IncrementalReport(
        lines, root, (), partial(timeline_of_totals, settings=settings)
    )
    incremental_report.initialize()
    original = incremental_report.store.read(ORIGINAL).select(
        "date",
        F.col("data_type").alias("previous_type"),
        F.coalesce("actual_revenue", "forecast_revenue").alias("previous_revenue"),
    )
    incremental_report.apply(changes)
    return incremental_report.report().join(original, "date", "left")
