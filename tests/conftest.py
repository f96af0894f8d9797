"""Shared fixtures: the Spark session, test exports, query results and a per-test feed directory."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfmark.session import get_session
from shelfmark.sources.feed import MonthlyFeed
from tests.exports import make_edge_case_tables, make_invalid_tables, write_export

SMALL_INPUT_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.buffer.pageSize": "1m",
}

# Queries on the edge-case export run with non-default values for the settings that could affect results.
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[*]", SMALL_INPUT_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


class ExportRegistry(dict):
    """Map export names to directories. Exports not generated by the tests resolve under ``TEST_DATA_DIR``."""

    def __missing__(self, name):
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip(f"set TEST_DATA_DIR to the folder that holds {name}")
        return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def exports(tmp_path_factory):
    """Provide the external exports plus three generated ones: edge cases, data that fails every load, and empty."""
    tables_by_export = {
        "awkward": make_edge_case_tables(seed=1),
        "refusing": make_invalid_tables(seed=1),
        "empty": {},
    }
    return ExportRegistry(
        {
            name: write_export(tmp_path_factory.mktemp(name), tables)
            for name, tables in tables_by_export.items()
        }
    )


@pytest.fixture(scope="module")
def running_queries(request, spark, exports):
    """Run the queries for a module's selected tests concurrently, since each uses only one core on small inputs."""
    non_default_session = spark.newSession()
    for name, value in NON_DEFAULT_SESSION_CONF.items():
        non_default_session.conf.set(name, value)

    def run_query(query, export, **_):
        df = query(
            non_default_session if export == "awkward" else spark, exports[export]
        )
        return SimpleNamespace(columns=df.dtypes, rows=df.collect())

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {test: pool.submit(run_query, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_queries, query, export):
    """Return the ``columns`` (names and types) and ``rows`` from running a test's ``query`` on its ``export``."""
    return running_queries.pop(request.node).result()


@pytest.fixture
def feed(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    return MonthlyFeed(spark, feed_dir)
