"""Shared fixtures for Spark sessions, the supplied dataset and generated test tables."""

import os
from pathlib import Path

import pytest

from storekpi import build_session
from storekpi.catalog import QUERIES
from tests.support.comparison import assert_same_rows, rows_of
from tests.support.messy import write_messy_tables
from tests.support.tables import write_tables

# Queries on small tables finish too quickly to benefit from the optimizing JIT compiler.
JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a time zone with DST. Results must not depend on the session time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_without_broadcast(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def supplied() -> str:
    """Return the path of the medium-sized supplied dataset (scale factor 0.01)."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Return a folder of small tables with many nulls, duplicates, ties and boundary values."""
    return write_messy_tables(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def no_facts(tmp_path_factory) -> str:
    """Return a folder in which all fact tables are empty."""
    return write_tables(tmp_path_factory.mktemp("no-facts"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes the given tables, and defaults for the rest, to a new folder."""
    return lambda **table_rows: write_tables(
        tmp_path_factory.mktemp("tables"), **table_rows
    )


@pytest.fixture
def expect(spark, tables):
    """Return a helper that asserts a query's result on the given tables, filtered by `where`."""

    def assert_query_result(
        name: str, expected: list[tuple], where="true", options=None, **table_rows
    ) -> None:
        result = QUERIES[name](spark, tables(**table_rows), **options or {})
        assert_same_rows(rows_of(result.where(where)), expected)

    return assert_query_result
