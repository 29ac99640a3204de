"""Spark session fixtures and the datasets that every query is tested against.

`sample` is the smallest dataset under TEST_DATA_DIR, or the one passed with --tables. `awkward` covers edge cases
and runs in a session that simulates execution at scale. `empty` has no rows. `medium` and `large` have enough
rows to evaluate estimates and trained models, and are used only by tests that request them.

Small Spark jobs leave most cores idle, so queries and `concurrent` tests run in a thread pool alongside other tests.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from threading import Lock

import pytest
from pyspark.sql import SparkSession

from kithnet.operators.skew import ROWS_PER_TASK_SETTING
from kithnet.session import build_session
from kithnet.sources import scratch
from kithnet.workspace import Workspace
from tests.awkward import build_edge_case_tables
from tests.support import Outcome, Written, get_plan_operators, write_tables

CONCURRENT_QUERIES = 7

# A test marked `concurrent` falls back to serial execution if it requests any other fixture.
POOL_FIXTURES = {"spark", "crowded", "session", "tmp_path", "workspace"}
TEST_FUTURE_KEY = pytest.StashKey[Future]()


def pytest_addoption(parser):
    parser.addoption("--tables", help="a folder of Parquet tables to use as the sample")


def parameters(test: pytest.Function) -> dict:
    return test.callspec.params if hasattr(test, "callspec") else {}


def runs_in_pool(test: pytest.Function) -> bool:
    required_fixtures = (
        inspect.signature(test.function).parameters.keys() - parameters(test).keys()
    )
    is_marked = test.get_closest_marker("concurrent") is not None
    return (
        is_marked
        and required_fixtures <= POOL_FIXTURES
        and "outcome" not in test.fixturenames
    )


def pytest_collection_modifyitems(items):
    """Move tests that only wait on thread pool results to the end of the run."""
    items.sort(key=lambda test: ("outcome" in test.fixturenames, runs_in_pool(test)))


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    if TEST_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[TEST_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Query planning dominates the runtime on tiny tables, and is fastest with the JVM's C1 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def crowded(spark) -> SparkSession:
    """Return a session with auto-broadcast joins disabled, a low hot-key threshold and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_TASK_SETTING, "25")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(params=["spark", "crowded"])
def session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def watched(spark) -> SparkSession:
    """Return a per-test session with auto-broadcast joins disabled and a low rows-per-task target."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_TASK_SETTING, "25")
    return session


@pytest.fixture
def written(watched, monkeypatch) -> list[Written]:
    """Record the intermediate tables materialized by the `watched` session."""
    tables = []
    original_write = scratch.write_measured
    explain_lock = Lock()

    def write_and_record(df, path, **aggregates):
        metrics = original_write(df, path, **aggregates)
        if df.sparkSession is watched:
            with explain_lock:
                tables.append(
                    Written(df.columns, metrics["rows"], get_plan_operators(df))
                )
        return metrics

    monkeypatch.setattr(scratch, "write_measured", write_and_record)
    return tables


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace.under(spark, str(tmp_path)).create()


@pytest.fixture(scope="session", autouse=True)
def outcomes(request, spark, crowded, tmp_path_factory):
    """Yield futures for the selected tests' queries, which run concurrently to keep all cores busy."""
    datasets = {
        "sample": (
            spark,
            request.config.getoption("--tables")
            or os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"),
        ),
        "large": (spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")),
        "medium": (spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")),
        "awkward": (
            crowded,
            write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables()),
        ),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"), {})),
    }

    def run_query(query, dataset: str) -> Outcome:
        session, data_dir = datasets[dataset]
        return Outcome(query(session, data_dir).toArrow(), data_dir)

    def build_test_kwargs(test: pytest.Function) -> dict:
        tmp_dir = tmp_path_factory.mktemp("concurrent")
        available_args = {
            "spark": spark,
            "crowded": crowded,
            "tmp_path": tmp_dir,
            **parameters(test),
        }
        if "workspace" in test.fixturenames:
            available_args["workspace"] = Workspace.under(spark, str(tmp_dir)).create()
        if "session" in available_args:
            available_args["session"] = available_args[available_args["session"]]
        return {
            name: available_args[name]
            for name in inspect.signature(test.function).parameters
        }

    selected_params = (
        test.callspec.params
        for test in request.session.items
        if "outcome" in test.fixturenames
    )
    query_dataset_pairs = dict.fromkeys(
        (params["query"], params["outcome"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    for test in filter(runs_in_pool, request.session.items):
        test.stash[TEST_FUTURE_KEY] = pool.submit(
            test.function, **build_test_kwargs(test)
        )
    yield {key: pool.submit(run_query, *key) for key in query_dataset_pairs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["sample", "awkward", "empty"])
def outcome(request, query, outcomes) -> Outcome:
    return outcomes[query, request.param].result()
