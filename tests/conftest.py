"""Shared fixtures, including a session-scoped Spark session and synthetic market dataset."""

import pytest
from pyspark.sql import SparkSession

from factorloom.catalog import jobs
from factorloom.session import build_session
from factorloom.sources.dataset import Dataset
from factorloom.sources.folders import Folder
from tests.market import write_market, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.ui.showConsoleProgress": "false",
            # Bars start at 04:00 or 05:00 UTC, which is still the previous day in this time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def market(spark, tmp_path_factory) -> Dataset:
    return Dataset(spark, write_market(tmp_path_factory.mktemp("market")))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def listed(monkeypatch) -> list[str]:
    """Spy on ``Folder.names`` and record the path of each folder that is listed."""
    paths, original_names = [], Folder.names

    def names_spy(folder: Folder, prefix: str = "") -> list[str]:
        paths.append(folder.path)
        return original_names(folder, prefix)

    monkeypatch.setattr(Folder, "names", names_spy)
    return paths


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a job on the given rows, with all other tables empty, and return its sorted tuples."""

    def run_job(name: str, **tables: list[dict]) -> list[tuple]:
        result = jobs()[name].run(
            spark, write_tables(tmp_path_factory.mktemp("tables"), **tables)
        )
        return [
            tuple(row.values())
            for row in result.orderBy(*result.columns).toArrow().to_pylist()
        ]

    return run_job
