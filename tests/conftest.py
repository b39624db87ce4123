"""Shared fixtures for the local Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cartload.session import build_session
from cartload.sources.lake import Lake
from tests import awkward
from tests.builders import write_tables

CONCURRENT_CHECKS = 8
# The tests run many tiny jobs, which are fastest with only the JVM's C1 JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of synthetic orders with realistic patterns and data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with nulls, duplicates, extreme values and hot keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(awkward.tables(), [])
    )


@pytest.fixture(scope="session")
def folders(sample_dir: str, awkward_dir: str, empty_dir: str) -> dict[str, str]:
    """Return the three data directories that every query is tested against."""
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture
def lake(tmp_path: Path) -> Lake:
    return Lake(str(tmp_path / "lake"))


@pytest.fixture(scope="module")
def start_checks(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[..., dict[str, Future]]]:
    """Yield a function that runs a parametrized test's selected cases concurrently.

    Small Spark jobs are dominated by single-threaded query planning. The function returns futures
    keyed by case ID, so each case only waits for its own result.
    """

    def submit_cases(
        test_func: Callable, check: Callable[..., None]
    ) -> dict[str, Future]:
        cases = [
            item.callspec
            for item in request.session.items
            if item.function is test_func
        ]
        return {case.id: pool.submit(check, **case.params) for case in cases}

    pool = ThreadPoolExecutor(CONCURRENT_CHECKS)
    yield submit_cases
    pool.shutdown(cancel_futures=True)
