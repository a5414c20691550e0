"""Shared fixtures for the Spark session and the raw table folders."""

from __future__ import annotations

import os

import pytest

from snaptally.session import build_session
from snaptally.sources.store import FleetStore
from tests.ahead import OUTCOME_KEY, run_independent_tests
from tests.awkward_fleet import generate_edge_case_tables
from tests.builders import write_fleet

# The JVM must run in UTC to write timestamps to the test database unchanged. Tests are too short
# to benefit from the optimising JIT compiler.
JVM_OPTIONS = (
    "-Duser.timezone=UTC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="module", autouse=True)
def independent_tests(request):
    run_independent_tests(request)


def pytest_pyfunc_call(pyfuncitem):
    """Report the stashed outcome of a test that already ran, instead of running it again."""
    if OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to catch results that depend on the session zone.
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_fleet(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def store(spark, tmp_path) -> FleetStore:
    return FleetStore(spark, str(tmp_path / "store"))


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    originals = {}

    def override_conf(key: str, value) -> None:
        originals.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in originals.items():
        spark.conf.set(key, value)
