import os
from pathlib import Path

import pytest

from sensorgrid import build_session
from tests import made_up
from tests.support import Tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared Spark session. Its time zone is neither UTC nor the sensors' local zone, to verify no job depends on it."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Tables:
    """Synthetic tables for a small sensor fleet, covering every kind of data quality issue."""
    return write_tables(tmp_path_factory.mktemp("odd"), **made_up.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Tables:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample() -> Tables:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Tables(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
