import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as examples

from answermill.session import get_or_create_session
from answermill.sources.store import ObjectStore
from answermill.workspace import session_settings
from tests.odd_snapshot import write_edge_case_snapshot
from tests.support import LARGE_SCALE_CONF

# Make Hypothesis deterministic, and disable deadlines and health checks to avoid flaky failures under load.
examples.register_profile(
    "steady", derandomize=True, deadline=None, suppress_health_check=list(HealthCheck)
)
examples.load_profile("steady")


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Allow one retry per task so that tests can inject task failures.
        "spark.master": "local[4,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Inputs are small, so JVM startup and compile time dominate.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A fractional-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = get_or_create_session("answermill-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample snapshot sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_snapshot(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory) -> str:
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def shuffled_as_at_scale(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["sample", "odd"])
def snapshot(request) -> str:
    """Parametrize over the sample and edge-case snapshots. The latter runs with large-scale query plans."""
    if request.param == "odd":
        request.getfixturevalue("shuffled_as_at_scale")
    return request.getfixturevalue(f"{request.param}_snapshot")


@pytest.fixture
def store(spark, tmp_path) -> ObjectStore:
    return ObjectStore(spark, str(tmp_path / "store"))
