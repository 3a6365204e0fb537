"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from eventquay.session import build_session
from tests.support.hostile import scaled_down, write_adversarial_data

# Without its native library, Hadoop spawns a process for every local file; VFORK does it fastest.
JAVA_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "eventquay-tests",
        "local[*]",
        {
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.driver.memory": "4g",
            # Vectored reads bypass the I/O counters that tests use to measure how much is read.
            "spark.hadoop.parquet.hadoop.vectored.io.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            # A half-hour UTC offset exposes any dependency on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_files(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("hostile")
    write_adversarial_data(output_dir)
    return str(output_dir)


@pytest.fixture
def tiny_slices() -> Iterator[None]:
    with scaled_down():
        yield


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that joins are planned as for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def hostile_dir(hostile_files: str, tiny_slices: None) -> str:
    """Provide the adversarial data, with hot keys split and streams reading one file per batch."""
    return hostile_files


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and adversarial datasets."""
    return request.getfixturevalue(request.param)
