"""Shared fixtures: the Spark session, config overrides and sample tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from candlemill.operators.skew import BROADCAST_SETTING, HOT_KEY_SETTING
from candlemill.session import build_session, get_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    """Create the Spark session in a time zone with daylight saving, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
    }
    session = build_session("candlemill-tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark config values for the duration of the test."""
    overrides = {}

    def apply_settings(settings):
        overrides.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield apply_settings
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure):
    """Force the large-data code paths: split hot keys, disable lookup broadcasts, and use many small Arrow batches."""
    configure(
        {
            HOT_KEY_SETTING: "0",
            BROADCAST_SETTING: "0",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
        }
    )


@pytest.fixture
def untuned_cluster(spark, configure, monkeypatch):
    """Simulate a cluster with shuffle partitions unset, with defaults scaled down for small test data."""
    get_checkpoint_dir(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr("candlemill.session.CLUSTER_TASKS", 5)
    configure({"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "5"})
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.unset("spark.sql.shuffle.partitions")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def results():
    return {}


@pytest.fixture
def result_on(request, spark, results, query):
    """Return a function that gets the result of this test's query for a data directory.

    Small queries leave most cores idle, so the first parametrized case runs the queries of all cases concurrently.
    """

    def get_result(data_dir):
        if (query, data_dir) not in results:
            cases = [
                item.callspec.params
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                for case_query in (case["query"] for case in cases):
                    results[case_query, data_dir] = pool.submit(
                        lambda query_fn: query_fn(spark, data_dir).toArrow(), case_query
                    )
        return results.pop((query, data_dir)).result()

    return get_result


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
