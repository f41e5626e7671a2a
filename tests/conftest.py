"""Shared Spark session and warehouse fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimcloak import trial
from claimcloak.query_index import discover_queries
from claimcloak.session import create_local_session
from claimcloak.sinks.database import Database
from tests import warehouses
from tests.support import collect_sorted_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # Use a zone with DST and a large UTC offset to expose dependence on the session time zone.
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    session = create_local_session(cores=4, memory="6g", **settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A realistic warehouse of about 40,000 claim rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small warehouse of edge cases: nulls, ties, duplicates and malformed values."""
    return warehouses.write(
        tmp_path_factory.mktemp("awkward"), **warehouses.generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A warehouse of empty tables."""
    return warehouses.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def answer(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """A function that runs a predefined query on the given rows and returns the sorted result."""

    def run_query(query_name: str, **rows_by_table: list[dict]) -> list[tuple]:
        data_dir = warehouses.write(tmp_path, **rows_by_table)
        return collect_sorted_rows(discover_queries()[query_name](spark, data_dir))

    return run_query


@pytest.fixture
def database(spark: SparkSession) -> Database:
    return trial.create_empty_database(spark)


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to mimic large-input plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
