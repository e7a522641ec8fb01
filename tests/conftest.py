from __future__ import annotations

import os
from pathlib import Path

import pytest

from millrace.operators.ordered import ROWS_PER_CHUNK_SETTING
from millrace.session import build_session
from millrace.sinks.store import Store
from millrace.sources.landing import BATCH_BYTES_SETTING
from tests import odd_tables
from tests.helpers import land


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Process each landed file as a separate micro-batch.
        BATCH_BYTES_SETTING: "1",
        # Use a zone far from UTC, with daylight saving, to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> Path:
    source_dir = tmp_path_factory.mktemp("odd")
    for table, rows in odd_tables.build_tables():
        land(source_dir, table, rows[::2])
        land(source_dir, table, rows[1::2])
    return source_dir


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole keys", "split keys"])
def chunking(request, setting):
    """Run a test twice, the second time with chunks so small that even small keys count as hot."""
    if request.param == "split keys":
        setting(ROWS_PER_CHUNK_SETTING, 4)
