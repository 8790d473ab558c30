"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from meterline import build_session
from meterline.operators.busy_keys import SLICE_ROWS_SETTING
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables
from tests.workbench import Bench


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session whose time zone has a half-hour offset and a DST change within the data."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session that simulates large data: hot keys are split and auto-broadcast is off."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def sample_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def _started(
    tmp_path_factory,
) -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    # Create the base temp directory up front, or racing threads would each create their own.
    tmp_path_factory.getbasetemp()
    pool = ThreadPoolExecutor(6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, spark, _started) -> Callable[[Callable[..., None]], None]:
    """Run a check concurrently for all selected cases of a parametrized test and report this case.

    On small tables a job mostly waits for its next stage, so running jobs concurrently saves
    minutes.
    """
    pool, futures = _started

    def run(check: Callable[..., None]) -> None:
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        futures[request.node.nodeid].result()

    return run


@pytest.fixture
def run_example(spark, tmp_path_factory, side_by_side) -> Callable[[], None]:
    """Run the test's `example` with its own `Bench`, concurrently with the other examples."""

    def check(example: Callable[[Bench], None]) -> None:
        example(Bench(spark, tmp_path_factory.mktemp(example.__name__)))

    return lambda: side_by_side(check)
