"""Change data capture (CDC) for corrections, cancellations and late-arriving lines.

A booked line and each valid change to it are versions of that line. The latest version is determined
by ``changed_at``, then ``change_id``. Both are null for the booked version, so any change supersedes
it. Because this takes a maximum, applying changes is idempotent and independent of order and batching.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import month_start
from tillcast.functions.money import total
from tillcast.scaling.lookup import lookup, filter_by_ids
from tillcast.scaling.ordered import add_running_sums_and_leads
from tillcast.schemas import LINE_FIELDS, TOTAL
from tillcast.sources.workspace import materialize

UPSERT = "upsert"
DELETE = "delete"

VERSION_ORDER = ("changed_at", "change_id")


def change_rejection_reason() -> Column:
    """Return the reason a change is rejected, or null if it is valid."""
    change_type = F.col("change_type")
    is_incomplete = (
        F.col("order_date").isNull()
        | F.col("region").isNull()
        | F.col("category").isNull()
    )
    return F.when(
        change_type.isNull() | ~change_type.isin(UPSERT, DELETE), "unknown_change_type"
    ).when((change_type == UPSERT) & is_incomplete, "incomplete_upsert")


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep all deletes, and the upserts that have an order date, region and category."""
    return changes.filter(change_rejection_reason().isNull())


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct invalid changes with their rejection ``reason``."""
    rejected = changes.withColumn("reason", change_rejection_reason()).filter(
        F.col("reason").isNotNull()
    )
    return rejected.distinct()


def booked_versions(lines: DataFrame, fields: Sequence[str] = LINE_FIELDS) -> DataFrame:
    """Convert booked lines to initial versions."""
    return lines.select(
        "line_id",
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"),
        F.lit(False).alias("deleted"),
        *fields,
    )


def changes_to_versions(
    changes: DataFrame, fields: Sequence[str] = LINE_FIELDS
) -> DataFrame:
    """Convert valid changes to versions. Deletes become tombstones, so older upserts can't restore a line."""
    is_deleted = (F.col("change_type") == DELETE).alias("deleted")
    return filter_valid_changes(changes).select(
        "line_id", *VERSION_ORDER, is_deleted, *fields
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each line. Each task drops superseded versions before the shuffle."""
    newest_first = Window.partitionBy("line_id").orderBy(*map(F.desc, VERSION_ORDER))
    ranked = versions.withColumn("_rank", F.row_number().over(newest_first))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def diff_versions(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` version of each line that a batch of latest versions changes.

    Both columns are structs, and ``old`` is null for a new line. The batch is read several times
    and should be materialized.
    """
    current_versions = get_latest_versions(filter_by_ids(existing, batch, "line_id"))
    old = current_versions.select("line_id", F.struct(*existing.columns).alias("old"))
    new = batch.select("line_id", F.struct(*batch.columns).alias("new"))

    def version_key(side: str) -> Column:
        return F.struct(*(F.col(side)[name] for name in VERSION_ORDER))

    return (
        new.join(old, "line_id", "left")
        .filter(version_key("new") > version_key("old"))
        .drop("line_id")
    )


def get_active_lines(latest_versions: DataFrame) -> DataFrame:
    """Return the lines whose latest version is not a delete, with their ``last_change_id``."""
    active = latest_versions.filter(~F.col("deleted")).withColumn(
        "last_change_id", F.col("change_id")
    )
    return active.drop("deleted", *VERSION_ORDER)


def build_version_history(
    lines: DataFrame, changes: DataFrame, fields: Sequence[str] = LINE_FIELDS
) -> DataFrame:
    """Build the SCD Type 2 history of each line, with ``version_no``, ``valid_from`` and ``valid_to``.

    Only the changes are sorted, and the sort is split into ranges, so it scales to any number of
    changes per line. Booked lines only need a join to their first change timestamp.
    """
    events = materialize(changes_to_versions(changes, fields).distinct())
    first_changes = materialize(
        events.groupBy("line_id").agg(F.min("changed_at").alias("valid_to"))
    )
    booked = lookup(
        lines, first_changes, ["line_id"], spread_by=None, how="left", stored=True
    )
    superseded = filter_by_ids(lines, first_changes, "line_id")
    version_offsets = superseded.select("line_id", F.lit(1).alias("booked_versions"))

    sequenced = add_running_sums_and_leads(
        lookup(events, version_offsets, ["line_id"], spread_by="change_id", how="left"),
        partition_by=["line_id"],
        order_by=VERSION_ORDER,
        sums={"upserts": (~F.col("deleted")).cast("int")},
        following=["changed_at"],
    )
    upsert_versions = sequenced.filter(~F.col("deleted")).select(
        "line_id",
        (F.zeroifnull("booked_versions") + F.col("running_upserts"))
        .cast("int")
        .alias("version_no"),
        "change_id",
        *fields,
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
    )
    initial_versions = booked.select(
        "line_id",
        F.lit(1).alias("version_no"),
        *fields,
        F.col("booked_at").alias("valid_from"),
        "valid_to",
    )
    return upsert_versions.unionByName(initial_versions, allowMissingColumns=True)


def is_current_as_of(timestamp: Column) -> Column:
    """Return whether a version history row would be current in a report run at ``timestamp``."""
    valid_to = F.col("valid_to")
    return (F.col("valid_from") < timestamp) & (
        valid_to.isNull() | (valid_to >= timestamp)
    )


def compute_monthly_restatements(history: DataFrame) -> DataFrame:
    """Compare each month's line count and sales as reported at month end with their current values."""
    month = month_start("order_date")
    was_reported = is_current_as_of(F.add_months(month, 1).cast("timestamp_ntz"))
    is_current = F.col("valid_to").isNull()
    return (
        history.filter(was_reported | is_current)
        .groupBy(month.alias("month"))
        .agg(
            F.count_if(was_reported).alias("reported_lines"),
            total(F.when(was_reported, F.col("sales"))).alias("reported_sales"),
            F.count_if(is_current).alias("current_lines"),
            total(F.when(is_current, F.col("sales"))).alias("current_sales"),
        )
        .withColumn(
            "restatement",
            (F.col("current_sales") - F.col("reported_sales")).cast(TOTAL),
        )
    )


def select_booked_amounts(lines: DataFrame) -> DataFrame:
    """Select the columns that :func:`early_corrections` needs from booked lines."""
    return lines.select(
        "line_id", "booked_at", "region", F.col("sales").alias("booked_sales")
    )


def select_changed_amounts(changes: DataFrame) -> DataFrame:
    """Select the columns that :func:`early_corrections` needs from valid changes."""
    new_sales = F.when(F.col("change_type") == UPSERT, F.col("sales")).alias(
        "new_sales"
    )
    return filter_valid_changes(changes).select(
        "line_id", "change_id", "change_type", "changed_at", new_sales
    )


def early_corrections(joined_amounts: DataFrame, days: int = 30) -> DataFrame:
    """Return the changes that delete a line or alter its amount within ``days`` of booking.

    The input is the changed amounts joined to the booked amounts.
    """
    cutoff = F.col("booked_at") + F.make_dt_interval(F.lit(days))
    sales_changed = ~F.col("new_sales").eqNullSafe(F.col("booked_sales"))
    difference = (F.zeroifnull("new_sales") - F.zeroifnull("booked_sales")).cast(TOTAL)
    return (
        joined_amounts.filter(F.col("changed_at").between(F.col("booked_at"), cutoff))
        .filter((F.col("change_type") == DELETE) | sales_changed)
        .select(
            "change_id",
            "line_id",
            "change_type",
            "changed_at",
            "region",
            "booked_sales",
            "new_sales",
            difference.alias("difference"),
        )
    )
