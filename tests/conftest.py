import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.portfolios import generate_edge_case_portfolio, write_tables

# Give small tables the same query plans as large ones: no broadcast join on accounts, no partition coalescing.
CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that retries failed tasks. Its time zone observes DST, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    configure(CLUSTER_SETTINGS)


@pytest.fixture(scope="session")
def sample():
    """Return the path to a realistic sample portfolio of 240 accounts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("TEST_DATA_DIR must name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write a small portfolio of edge-case rows and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_portfolio()
    )


@pytest.fixture
def store(tmp_path_factory):
    """Return a function that writes tables, given as lists of dicts, to a new directory and returns its path."""
    return lambda tables: write_tables(tmp_path_factory.mktemp("tables"), tables)
