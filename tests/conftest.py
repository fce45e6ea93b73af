"""Shared fixtures for the Spark session, input datasets and query results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from kindred.session import session_builder
from kindred.sources.tables import small_table
from kindred.storage.scratch import scratch_scope
from tests.odd_tables import make_edge_case_rows, write_tables
from tests.support import QueryResult

MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        # Two attempts per task, so that a lost task is retried as on a cluster.
        "spark.master": "local[*,2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to verify that no result depends on the time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.shuffle.partitions": "4",
        "spark.log.level": "OFF",
        "spark.ui.showConsoleProgress": "false",
        # The remaining settings only speed up the many small test jobs.
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    session = session_builder("tests").config(map=settings).getOrCreate()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return input directories: retail data at two scale factors, edge cases and empty tables."""
    retail_dirs = {
        name: f"{os.environ['TEST_DATA_DIR']}/{name}" for name in ("sf0.001", "sf0.01")
    }
    return {
        **retail_dirs,
        "odd": write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_rows()),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def running_queries(
    request: pytest.FixtureRequest, spark: SparkSession, datasets: dict[str, str]
) -> Iterator[dict[tuple, Future]]:
    """Run a test module's queries concurrently, since one small query can't use all cores.

    All queries end by module teardown, so monkeypatches in other modules can't affect them.
    """

    def run_query(query: Callable, dataset: str) -> QueryResult:
        with scratch_scope():
            return QueryResult(
                query(spark, datasets[dataset]).toArrow(), datasets[dataset]
            )

    tests = [test for test in request.session.items if test.module is request.module]
    test_params = [test.callspec.params for test in tests if hasattr(test, "callspec")]
    cases = dict.fromkeys(
        params["outcome"] for params in test_params if "outcome" in params
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(
    request: pytest.FixtureRequest, running_queries: dict[tuple, Future]
) -> QueryResult:
    """Return the result for the query and dataset given to ``support.parametrize_query``."""
    return running_queries[request.param].result()
