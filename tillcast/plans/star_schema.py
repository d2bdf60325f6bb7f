"""Star schema of sales lines for reporting tools: a fact table, three dimensions and a calendar.

Each load appends new facts and dimension members and rewrites only the calendar. All five tables
are committed atomically, so readers never see a fact that references a missing dimension member.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.functions.dates import month_start
from tillcast.operators import dimensions
from tillcast.operators.dimensions import DIMENSIONS, Dimension
from tillcast.operators.series import get_date_bounds
from tillcast.scaling.lookup import IdSet, lookup
from tillcast.session import run_concurrently
from tillcast.settings import DEFAULT_SETTINGS
from tillcast.sources.store import PendingSnapshot, TableStore
from tillcast.sources.workspace import spool

FACTS = "facts"
CALENDAR = "calendar"

_FOREIGN_KEYS = ("date_key", *(dimension.key for dimension in DIMENSIONS))


class StarSchema:
    """Star schema stored under ``root``. Its calendar extends ``horizon_days`` past the last order date."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        horizon_days: int = DEFAULT_SETTINGS.horizon_days,
    ) -> None:
        self.store = TableStore(spark, root)
        self.horizon_days = horizon_days

    def load(self, lines: DataFrame) -> dict[str, int]:
        """Idempotently append lines not yet in the fact table. The input must be unique by ``line_id``.

        Returns:
            The number of rows added to the fact table and to each dimension.
        """
        lines = self._unpublished(
            schemas.require_schema(lines, schemas.ORDER_LINES, "the sales table")
        )
        members = spool(dimensions.extract_members(lines), "members")
        with self.store.release() as release:
            tasks = [
                partial(_extend_dimension, release, dimension, members)
                for dimension in DIMENSIONS
            ]
            *added_counts, _ = run_concurrently(
                self.store.spark,
                [*tasks, partial(self._extend_calendar, release, lines)],
            )
            n_facts = release.append(
                FACTS, _build_facts(release, lines, members)
            ).count()
        return {FACTS: n_facts} | {
            dimension.name: count for dimension, count in zip(DIMENSIONS, added_counts)
        }

    def backfill(self, lines: DataFrame) -> None:
        """Load the closed booking months, then the latest month."""
        booked_at = F.col("booked_at")
        latest_date = get_date_bounds(
            lines.select(booked_at.cast("date")), "booked_at"
        ).end
        cutoff = month_start(latest_date).cast("timestamp_ntz")
        self.load(lines.filter(booked_at < cutoff))
        self.load(lines.filter(booked_at >= cutoff))

    def lines(self) -> DataFrame:
        """Return the stored facts joined to their dimensions, including the foreign keys."""
        facts = self.store.read(FACTS)
        calendar = self.store.read(CALENDAR).select(
            "date_key", F.col("date").alias("order_date")
        )
        joined = facts
        # Join the largest dimension first, so facts are shuffled before dimension attributes widen them.
        for dimension in DIMENSIONS:
            dim_table = self.store.read(dimension.name)
            joined = lookup(
                joined, dim_table, [dimension.key], "line_id", stored=True, like=facts
            )
        joined = lookup(
            joined, calendar, ["date_key"], "line_id", stored=True, like=facts
        )
        return joined.select("line_id", *_FOREIGN_KEYS, *schemas.LINE_FIELDS)

    def _unpublished(self, lines: DataFrame) -> DataFrame:
        """Return lines not yet in the fact table, scanning only its IDs within the input's ID ranges."""
        lines = lines.select(*schemas.ORDER_LINES.names)
        if FACTS not in self.store:
            return lines
        existing_facts = self.store.read(FACTS).filter(IdSet(lines, "line_id").ranges)
        return spool(lines.join(existing_facts, "line_id", "left_anti"), "new-lines")

    def _extend_calendar(self, release: PendingSnapshot, lines: DataFrame) -> None:
        date_bounds = F.array("order_date", F.date_add("order_date", self.horizon_days))
        dates = lines.select(F.explode(date_bounds).alias("date"))
        if CALENDAR in release:
            dates = dates.union(release.read(CALENDAR).select("date"))
        release.replace(CALENDAR, dimensions.build_date_dimension(dates))


def _extend_dimension(
    release: PendingSnapshot, dimension: Dimension, members: DataFrame
) -> int:
    existing = release.read(dimension.name) if dimension.name in release else None
    return release.append(
        dimension.name,
        dimensions.get_new_members(members, dimension, existing, members.count()),
    ).count()


def _build_facts(
    release: PendingSnapshot, lines: DataFrame, members: DataFrame
) -> DataFrame:
    facts = lines.withColumn("date_key", dimensions.date_key("order_date"))
    # Join the largest dimension last, so surrogate keys replace the other attributes before its shuffle.
    for dimension in reversed(DIMENSIONS):
        dim_table = release.read(dimension.name)
        line_counts = dimensions.select_dimension_members(members, dimension, "n_lines")
        facts = lookup(
            facts,
            dim_table,
            dimension.columns,
            "line_id",
            stored=True,
            like=lines,
            uses=line_counts,
        )
    return facts.select(
        "line_id", *_FOREIGN_KEYS, "order_id", "ship_date", "sales", "booked_at"
    )
