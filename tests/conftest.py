import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from lanewatch.plans.joins import BROADCAST_BYTES_SETTING
from lanewatch.plans.ordered import MIN_BLOCK_ROWS_SETTING
from lanewatch.plans.scratch import CHECKPOINT_SETTING, temporary_scratch
from lanewatch.session import create_local_session
from tests.builders import write_tables
from tests.compare import get_physical_plan
from tests.odd_tables import EdgeCaseTableGenerator

# No test runs long enough for the JVM's optimising compiler to pay off.
FAST_TEST_CONFIG = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.shuffle.partitions": "2",
}

# Force the large-table code paths on small tables, and use a time zone with a DST transition within the test data.
LARGE_SCALE_CONFIG = {
    MIN_BLOCK_ROWS_SETTING: "8",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = create_local_session(6, FAST_TEST_CONFIG)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    with temporary_scratch():
        yield session


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_CONFIG):
        yield


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def history_dir() -> str:
    """Return the directory of a dataset large enough to measure accuracy."""
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator(seed=1).build()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def tables(request) -> str:
    """Select the dataset for a test. Queries on the edge-case ("odd") dataset use `LARGE_SCALE_CONFIG`."""
    return request.param


@pytest.fixture
def data_dir(request, tables) -> str:
    return request.getfixturevalue(f"{tables}_dir")


def _run_query(
    spark: SparkSession, query: Callable, data_dir: str, chosen: Mapping[str, str]
) -> tuple[pa.Table, str]:
    session = spark.newSession()
    with settings(session, chosen), temporary_scratch():
        df = query(session, data_dir)
        return df.toArrow(), get_physical_plan(df)


@pytest.fixture(scope="session")
def query_runs(request, spark) -> dict[tuple[Callable, str], Future]:
    """Run each `(query, tables)` pair required by the selected tests once, using a thread pool."""
    test_params = (
        item.callspec.params
        for item in request.session.items
        if "query_runs" in item.fixturenames
    )
    futures = {}
    with ThreadPoolExecutor(5) as pool:
        for query, tables in dict.fromkeys(
            (params["query"], params["tables"]) for params in test_params
        ):
            data_dir, config = request.getfixturevalue(f"{tables}_dir"), (
                LARGE_SCALE_CONFIG if tables == "odd" else {}
            )
            futures[query, tables] = pool.submit(
                _run_query, spark, query, data_dir, config
            )
    return futures


@pytest.fixture
def result(query_runs, query, tables) -> pa.Table:
    """Return the result of the query selected by `parametrize_queries`."""
    return query_runs[query, tables].result()[0]


@pytest.fixture
def plan(query_runs, query, tables) -> str:
    """Return the physical plan that produced `result`."""
    return query_runs[query, tables].result()[1]


def parametrize_queries(*queries: Callable):
    """Run a test for each of `queries`."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)
