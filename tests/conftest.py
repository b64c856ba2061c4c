"""Shared fixtures for the Spark session and source data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from levybook import build_session, examples
from levybook.catalog import QUERIES
from levybook.storage.scratch import materialize
from tests.support.books import BankDataBuilder
from tests.support.messy import generate_dirty_data

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a DST transition within the test dates; results must not depend on it."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def writes(configure, monkeypatch):
    """Capture the path and physical plan of each Parquet write, with auto-broadcast disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    captured = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path):
        captured.append(
            (path, writer._df._jdf.queryExecution().executedPlan().toString())
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured


@pytest.fixture(scope="session")
def finished_queries():
    return {}


@pytest.fixture
def result_of(spark, request, finished_queries):
    """Provide query results to a test parametrized by query ``name``.

    Small inputs leave most cores idle, so the first case runs all selected queries concurrently.
    """

    def run_query(name, data_dir):
        return materialize(getattr(examples, name, QUERIES[name])(spark, data_dir))

    def get_result(name, data_dir):
        if request.function not in finished_queries:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            with ThreadPoolExecutor(4) as pool:
                finished_queries[request.function] = {
                    query_name: pool.submit(run_query, query_name, data_dir)
                    for query_name in (case.callspec.params["name"] for case in cases)
                }
        return finished_queries[request.function][name].result()

    return get_result


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return generate_dirty_data().write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return BankDataBuilder().write(tmp_path_factory.mktemp("empty"))
