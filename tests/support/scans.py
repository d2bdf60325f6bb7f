"""Seeing what a job reads and moves."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame


def with_row_counter(table: DataFrame) -> tuple[DataFrame, Accumulator]:
    """The same table, and a count of all rows that are ever read from it."""
    n_read = table.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    return table.mapInArrow(count, table.schema), n_read


def get_stage_row_counts(table: DataFrame, kind: str) -> list[float]:
    """Compute a table, and give the rows of each of its ``Shuffle`` or ``Broadcast`` stages, to three digits."""
    table.collect()
    with redirect_stdout(io.StringIO()) as plan:
        table.explain("formatted")
    return [
        float(count)
        for count in re.findall(
            rf"{kind}QueryStage .*rowCount=([\d.E+]+)", plan.getvalue()
        )
    ]


def corrupt_parquet_data(folder: str | Path, pattern: str = "*.parquet") -> None:
    """Deliberately corrupt the rows of Parquet files. Their statistics stay, so a scan can still skip them."""
    paths = list(Path(str(folder).removeprefix("file:")).glob(pattern))
    assert paths
    for path in paths:
        content = path.read_bytes()
        footer = pq.read_metadata(path).serialized_size + 8
        path.write_bytes(
            content[:4].ljust(len(content) - footer, b"\xff") + content[-footer:]
        )
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
