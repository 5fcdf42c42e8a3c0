"""Shared fixtures for the Spark session and raw table directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from kickstand.operators.skew import BROADCAST_LIMIT_SETTING
from kickstand.session import start_session
from kickstand.storage.store import Store
from tests.builders import write_tables
from tests.messy_network import get_messy_tables
from tests.outcomes import QueryOutcome, run_query, write_and_note_plan
from tests.settings import changed_settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        # Many short, distinct jobs run faster without the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose arithmetic that does not use wall-clock time.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory with two months of data for a small, realistic network."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a tiny network dataset of mostly edge cases and return its directory."""
    return write_tables(tmp_path_factory.mktemp("messy"), **get_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write all raw tables with no rows and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def started_queries(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run a module's selected queries concurrently, since small tables leave most cores idle."""
    futures = dict.fromkeys(
        item.callspec.params["outcome"]
        for item in request.session.items
        if item.module is request.module and "outcome" in item.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_note_plan)
        for name, source in futures:
            dirs = request.getfixturevalue(source), str(
                tmp_path_factory.mktemp("store")
            )
            futures[name, source] = pool.submit(run_query, spark, name, *dirs)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request: pytest.FixtureRequest, started_queries: dict) -> QueryOutcome:
    """Return the outcome of the query selected by ``parametrize_queries``."""
    return started_queries[request.param].result()


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Treat every table as too large to broadcast."""
    thresholds = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with changed_settings(spark, thresholds):
        yield


@pytest.fixture
def default_joins() -> None:
    """Use the default join strategy selection."""


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles span multiple tasks, like large ones."""
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
