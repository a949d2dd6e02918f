import os
from pathlib import Path

import pytest

from tallyloom.operators.running import MIN_SLICE_ROWS
from tallyloom.session import build_session
from tests.helpers import session_setting

# Thousands of short queries do not benefit from the optimizing JIT compiler and would fill the default code cache.
JAVA_OPTIONS = "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{JAVA_OPTIONS} -Dderby.stream.error.file={temp_dir / 'derby.log'}",
    }
    session = build_session("tallyloom tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables used by end-to-end job tests."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(params=["1000000", "2"], ids=["plain windows", "sliced windows"])
def any_windows(request, spark):
    """Run a test twice, the second time with slices small enough that ordinary keys are treated as hot keys."""
    with session_setting(spark, MIN_SLICE_ROWS, request.param):
        yield


@pytest.fixture
def nothing_broadcast(spark):
    """Disable automatic broadcast joins."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
