"""Shared test fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from ledgermill.session import create_session
from tests.samples import write_tables

# Each example runs Spark jobs, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=3,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Without Hadoop's native library, every local file write spawns a process.
_JAVA_OPTIONS = "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a session whose time zone shifts hour and day boundaries from UTC.

    Results must not depend on the time zone. A failed task is retried once, to mimic a cluster.
    """
    session = create_session(
        "local[4,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the generated tables at each scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def source(spark: SparkSession, tmp_path: Path) -> str:
    """Create a source folder in which every table is empty."""
    return write_tables(tmp_path / "source")


@pytest.fixture
def land(source: str) -> Callable[..., str]:
    """Return a function that appends one file of rows to each named table in ``source``."""
    return lambda **tables: write_tables(Path(source), **tables)


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Return a temporary path for a job's output tables."""
    return str(tmp_path / "output")
