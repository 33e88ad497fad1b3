"""Shared fixtures for Spark sessions and sample data."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from costloom import session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # Test queries finish too quickly to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    spark_session = (
        session.create_builder().master("local[*]").config(map=conf).getOrCreate()
    )
    spark_session.sparkContext.setLogLevel("ERROR")
    yield spark_session
    spark_session.stop()


@pytest.fixture(scope="session")
def crowded(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-data code paths: no auto-broadcast and a 40-row large-group threshold."""
    spark_session = spark.newSession()
    spark_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark_session.conf.set("spark.sql.shuffle.partitions", "3")
    spark_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    spark_session.conf.set(session.MAX_GROUP_ROWS, "40")
    return spark_session


@pytest.fixture(scope="module")
def run_ahead(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[[Callable], dict[str, Future]]]:
    """Yield a function that submits an action to a thread pool for the ``name`` of each selected test in the module.

    Query planning dominates the runtime on small tables, so running jobs concurrently is much faster.
    """
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    names = [
        item.callspec.params["name"]
        for item in module_tests
        if "name" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield lambda action: {name: pool.submit(action, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
