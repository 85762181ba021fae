"""Shared fixtures for the Spark session and landing folders."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from carelake.session import CHECKPOINT_DIR, build_session
from tests.hospital import generate_edge_case_hospital, write_landing

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # A time zone with daylight saving exposes any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.ui.showConsoleProgress": "false",
    # Compilation dominates thousands of tiny jobs; the remaining settings reduce that overhead.
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    checkpoint_conf = {CHECKPOINT_DIR: str(tmp_path_factory.mktemp("scratch"))}
    session = build_session("local[*]", SETTINGS | checkpoint_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the root of the generated landing folders, one per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated(data_dir) -> str:
    """Return the generated landing folder with the smallest scale factor."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Create a small landing folder of edge cases and dirty data."""
    return write_landing(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_hospital()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Create a landing folder of empty tables."""
    return write_landing(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def landing(tmp_path_factory):
    """Return a factory that writes the given rows to a landing folder and returns its path."""
    return lambda **tables: write_landing(tmp_path_factory.mktemp("landing"), **tables)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
