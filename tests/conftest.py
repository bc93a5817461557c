"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tallymark.sources.tables import SCHEMAS
from tests.helpers import COALESCE_PARTITIONS_KEY, spark_setting
from tests.odd_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1",
        )
        .config("spark.driver.defaultJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        # Use a time zone with daylight saving time, which must not affect any result.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark setting for the duration of a test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(spark_setting(spark, key, value))


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so that small shuffles keep multiple partitions, as large ones do."""
    configure(COALESCE_PARTITIONS_KEY, "false")


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))
