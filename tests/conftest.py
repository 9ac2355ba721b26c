"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from spokewind.session import build_session
from tests.awkward import make_edge_case_tables
from tests.samples import write_table_folders, write_tables

# Plan compilation dominates test time, so limit JIT work and share the codegen cache across sessions.
# Much of the rest is spent on the subprocess Hadoop spawns for every local file and its checksum.
SMALL_QUERY_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
        " -Djdk.lang.Process.launchMechanism=vfork"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.codegen.cache.maxEntries": "10000",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            **SMALL_QUERY_SETTINGS,
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def unbroadcast(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, to simulate very large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def generated_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def scattered_dir(tmp_path_factory) -> str:
    return write_table_folders(
        tmp_path_factory.mktemp("scattered"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_with(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes rows per table to a data directory; omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("data"), **rows_by_table
    )


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
