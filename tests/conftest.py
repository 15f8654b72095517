"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.landing import EdgeCaseTableGenerator, write_landing
from tierhouse.operators.skew import MIN_ROWS_SETTING
from tierhouse.session import build_session
from tierhouse.storage.warehouse import Warehouse

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Disable preallocation, or hundreds of tiny state stores would reserve gigabytes of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # The suite runs many short jobs, which finish faster without the optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def harsh(spark: SparkSession) -> SparkSession:
    """Return a session with a DST time zone and a low skew threshold, so even keys with few rows count as hot."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set(MIN_ROWS_SETTING, "20")
    return session


@pytest.fixture(scope="session")
def samples() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_sample(samples: str) -> str:
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def sample(samples: str) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(spark: SparkSession) -> dict[str, list[dict]]:
    return EdgeCaseTableGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def awkward(
    awkward_tables: dict[str, list[dict]], tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_landing(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_landing(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def side_by_side() -> Iterator[Callable[..., None]]:
    """Run all selected cases of a parametrized test concurrently, since a single case leaves most cores idle.

    Call it with the test's ``request`` and a function that takes the test's parameters. The first case submits
    all cases to a thread pool, and each case waits for its own result.
    """
    executor, futures = ThreadPoolExecutor(6), {}

    def run_concurrently(
        request: pytest.FixtureRequest, check: Callable[..., None]
    ) -> None:
        for item in request.session.items:
            if (
                getattr(item, "function", None) is request.function
                and item.nodeid not in futures
            ):
                futures[item.nodeid] = executor.submit(check, **item.callspec.params)
        futures[request.node.nodeid].result()

    yield run_concurrently
    executor.shutdown(cancel_futures=True)
