import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.support import datasets
from tillcast.session import build_session, overridden
from tillcast.sources import files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            # Use a zone with a large UTC offset and DST to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: the provided datasets, an edge-case dataset and an empty dataset."""
    return {
        "small": str(data_root / "sf0.001"),
        "medium": str(data_root / "sf0.01"),
        "large": str(data_root / "sf0.1"),
        "awkward": datasets.write_data_dir(
            tmp_path_factory.mktemp("awkward"), **datasets.awkward()
        ),
        "empty": datasets.write_data_dir(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-scale code paths on small data by disabling broadcast joins and partition coalescing."""
    monkeypatch.setattr("tillcast.scaling.lookup.BROADCAST_LIMIT_BYTES", -1)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture
def stop_before_release(monkeypatch):
    """Return a context manager that fails the job after its n-th release is written but before it is published."""

    @contextmanager
    def inject_failure(n: int):
        attempts = itertools.count(1)
        original_create_text = files.create_text

        def publish_or_fail(*args):
            if next(attempts) == n:
                raise RuntimeError("stopped by the test")
            original_create_text(*args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(files, "create_text", publish_or_fail)
            yield

    return inject_failure
