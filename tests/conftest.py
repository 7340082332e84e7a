"""Shared fixtures and a hook that runs a module's slow tests concurrently."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from barloom.session import build_session
from barloom.warehouse.layout import CATALOG_PREFIX_SETTING, Warehouse
from tests.awkward import make_edge_case_tables
from tests.support import write_tables

# Tests run thousands of tiny stages, for which the optimizing JIT compiler never pays off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        os.cpu_count(),
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A zone with daylight saving time exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the shared dataset with about 100 tickers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to the shared ~1,000-ticker dataset, for evaluating estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def folders(sample_dir, large_dir, awkward_dir):
    """Map dataset names to directories, for tests parametrized by dataset."""
    return {"sample": sample_dir, "large": large_dir, "awkward": awkward_dir}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


def pytest_pyfunc_call(pyfuncitem):
    """Run all of a module's ``concurrent`` tests in a thread pool when the first one is called.

    Each test then reports its own outcome. On small tables a job mostly waits for single-threaded
    query planning, so this halves the run time.
    """
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None
    if OUTCOME_KEY not in pyfuncitem.stash:
        with ThreadPoolExecutor(6) as pool:
            for item in pyfuncitem.session.items:
                if item.module is pyfuncitem.module and item.get_closest_marker(
                    "concurrent"
                ):
                    arguments = isolated_arguments(item, pyfuncitem._request)
                    item.stash[OUTCOME_KEY] = pool.submit(item.function, **arguments)
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


def isolated_arguments(item, request):
    """Resolve a test's parameters and fixtures, isolating its session, temp dir and warehouse."""
    test_dir = request.getfixturevalue("tmp_path_factory").mktemp("case")
    session = request.getfixturevalue("spark").newSession()
    session.conf.set(CATALOG_PREFIX_SETTING, f"{test_dir.name}_")
    overrides = {
        "spark": session,
        "tmp_path": test_dir,
        "warehouse": Warehouse.at(session, str(test_dir / "warehouse")),
        **(item.callspec.params if hasattr(item, "callspec") else {}),
    }
    names = inspect.signature(item.function).parameters
    return {
        name: overrides[name] if name in overrides else request.getfixturevalue(name)
        for name in names
    }
