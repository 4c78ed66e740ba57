"""Shared fixtures for the Spark session, input table directories and query results."""

import os
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests import made_up
from tests.comparing import QueryResult, get_executed_plan
from wordloom.plans.lookup import BROADCAST_LIMIT_KEY
from wordloom.queries.catalog import all_queries
from wordloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session with a broadcast limit of zero, so no table is broadcast in full."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "0")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_tables():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    return made_up.odd_tables()


@pytest.fixture(scope="session")
def odd_tables(odd_rows, tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def paper_tables(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("paper"), made_up.make_tiny_tables()
    )


@pytest.fixture(scope="session")
def themed_tables(tmp_path_factory):
    tables = {"corpus_lines": made_up.make_topic_lines()}
    return made_up.write_tables(tmp_path_factory.mktemp("themed"), tables)


@pytest.fixture(scope="session")
def recorder():
    """Record the plan of each checkpoint and Parquet write in threads that have set ``plans``."""
    thread_local = threading.local()

    def record_plans(method):
        def wrapper(self, *args, **kwargs):
            if hasattr(thread_local, "plans"):
                thread_local.plans.append(
                    get_executed_plan(self if isinstance(self, DataFrame) else self._df)
                )
            return method(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", record_plans(DataFrame.checkpoint))
        patch.setattr(DataFrameWriter, "parquet", record_plans(DataFrameWriter.parquet))
        yield thread_local


@pytest.fixture
def plans(recorder):
    """Yield the list of checkpoint and write plans recorded so far in the current test."""
    recorder.plans = []
    yield recorder.plans
    del recorder.plans


@pytest.fixture(scope="session", autouse=True)
def started_queries(request, spark, recorder):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(name, data_dir):
        recorder.plans = []
        df = all_queries()[name](spark, data_dir)
        return QueryResult(
            name,
            data_dir,
            df.toArrow(),
            "\n".join([*recorder.plans, get_executed_plan(df)]),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    query_keys = dict.fromkeys(case["result"] for case in cases if "result" in case)
    if "TEST_DATA_DIR" not in os.environ:
        query_keys = [
            key
            for key in query_keys
            if key[1] not in ("sample_tables", "larger_tables")
        ]
    pool = ThreadPoolExecutor(4)
    yield {
        key: pool.submit(run_query, key[0], request.getfixturevalue(key[1]))
        for key in query_keys
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_queries):
    """Return the result of the query selected with ``parametrize_queries``."""
    request.getfixturevalue(request.param[1])
    return started_queries[request.param].result()


def _get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
