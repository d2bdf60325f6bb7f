"""Ingestion jobs: load delivered CSV files into one raw table, or incrementally into the clean table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import fingerprint
from tillcast.operators import cleaning, deliveries
from tillcast.operators.deliveries import DELIVERY_ORDER
from tillcast.scaling.batches import split_into_range_batches
from tillcast.scaling.lookup import filter_by_ids
from tillcast.session import run_concurrently
from tillcast.sources.store import PendingSnapshot, TableStore, get_partition_values
from tillcast.sources.tables import save_table
from tillcast.sources.workspace import new_folder

log = logging.getLogger(__name__)

CLEAN = "clean"
LOADED_FILES = "loaded_files"
REJECTED = "refused"
BAD_DATES = "bad_dates"
FINGERPRINT = "fingerprint"


def ingest(files: DataFrame, path: str) -> DataFrame:
    """Parse all files in one pass, write the rows partitioned by status, and return the saved table.

    The ``status=accepted`` partition is the raw table. The other partitions quarantine rejected
    files and records by reason, or list header-only files.
    """
    return save_table(deliveries.parse_deliveries(files), path, partition_by=["status"])


def load_new_deliveries(files: DataFrame, store: TableStore) -> int:
    """Append the clean lines of files that haven't been loaded yet, and return the number of new files.

    The lines, the quarantine tables and the log of loaded files are committed atomically, so a
    failed run adds nothing and is safe to retry.
    """
    pending_files = files.select("file_id", "file_name", "delivered_at")
    if LOADED_FILES in store:
        pending_files = pending_files.join(
            store.read(LOADED_FILES), "file_id", "left_anti"
        )
    n_files, min_delivered_at = pending_files.agg(
        F.count("*"), F.min("delivered_at").cast("string")
    ).first()
    if not n_files and CLEAN in store:
        return 0

    with store.release() as snapshot:
        new_file_ids = snapshot.append(LOADED_FILES, pending_files)
        # The timestamp filter is pushed down to the scan, which skips the contents of older deliveries.
        recent_files = files.filter(
            F.col("delivered_at") >= F.lit(min_delivered_at).cast("timestamp_ntz")
        )
        # Repartition because new files are concentrated in the last few splits; parsing costs far more than a shuffle.
        new_files = filter_by_ids(recent_files, new_file_ids, "file_id").repartition(
            "file_id"
        )
        parsed = save_table(
            deliveries.parse_deliveries(new_files), new_folder(store.spark, "parsed")
        )
        records = deliveries.get_accepted_records(parsed, DELIVERY_ORDER)
        writes = [
            lambda: append_new_lines(snapshot, records, DELIVERY_ORDER),
            lambda: snapshot.append(REJECTED, deliveries.get_rejections(parsed)),
            lambda: snapshot.append(BAD_DATES, records.filter(cleaning.has_bad_date())),
        ]
        run_concurrently(store.spark, writes)
    log.info("loaded %d files into %s", n_files, store.root)
    return n_files


def backfill_deliveries(files: DataFrame, store: TableStore, runs: int) -> None:
    """Backfill files oldest first in ``runs`` batches of similar size, so a failure loses at most one batch."""
    for batch in split_into_range_batches(
        files, "delivered_at", runs, then_by="file_id"
    ):
        load_new_deliveries(batch, store)


def append_new_lines(
    snapshot: PendingSnapshot, raw: DataFrame, lineage_cols: Sequence[str] = ()
) -> None:
    """Clean and deduplicate raw rows, then append those not yet in the clean table, with their fingerprints.

    The table is partitioned by order month. Duplicates share an order date, so only the
    fingerprints in the affected partitions are read.

    Args:
        lineage_cols: Columns that identify a row's source and are excluded from the deduplication
            key. Among duplicates, the row that sorts first by these columns is kept.
    """
    valid = cleaning.usable_rows(raw)
    keys = [name for name in valid.columns if name not in lineage_cols]
    if lineage_cols:
        deduped = (
            valid.groupBy(*keys)
            .agg(F.min(F.struct(*lineage_cols)).alias("origin"))
            .select("origin.*", *keys)
        )
    else:
        deduped = valid.distinct()
    deduped = deduped.withColumn(FINGERPRINT, fingerprint(keys))
    order_month = F.year("order_date") * 100 + F.month("order_date")
    if CLEAN in snapshot:
        existing_lines = snapshot.read(CLEAN, get_partition_values(valid, order_month))
        deduped = deduped.join(existing_lines, FINGERPRINT, "left_anti").select(
            *deduped.columns
        )
    snapshot.append_parts(
        CLEAN,
        cleaning.finish(deduped).hint("rebalance", "year", "month_num"),
        order_month,
    )
