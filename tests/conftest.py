"""One Spark session, and the sets of tables that the tests share."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from routegraph import build_session
from routegraph.queries import feeds
from routegraph.queries.catalog import all_queries
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import Answer, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session's time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Folders of tables by name: two supplied sizes, a small one full of odd rows, and one without rows."""
    return {
        "small": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"),
        "medium": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def answer(spark, data_dirs):
    """``answer(query, tables)`` gives a ready-made query's result.

    On tables this small a query keeps one core busy, so all queries of its module are run side by side.
    """

    @cache
    def run_module(module, tables):
        queries = [
            query for query in all_queries().values() if query.__module__ == module
        ]
        with ThreadPoolExecutor(1 if module == feeds.__name__ else 6) as pool:
            return {
                query: pool.submit(Answer.of, query, spark, data_dirs[tables])
                for query in queries
            }

    return lambda query, tables: run_module(query.__module__, tables)[query].result()


@pytest.fixture
def configure(spark):
    """Change session settings for one test."""
    before = {}

    def apply(settings):
        for name, value in settings.items():
            before.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply
    for name, value in before.items():
        spark.conf.set(name, value)
