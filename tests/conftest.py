from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from footfall.session import BROADCAST_BYTES, MIN_SPLIT_ROWS, build_session
from footfall.workspace import CHECKPOINT_DIR
from tests import made_up

# Forces the large-data code paths on small inputs: skewed groups are split and broadcast joins are disabled.
LARGE_DATA_CONF = {
    MIN_SPLIT_ROWS: "8",
    BROADCAST_BYTES: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Use an unusual UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("footfall tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    if session.conf.get(CHECKPOINT_DIR, None) is None:
        session.sparkContext.setCheckpointDir(str(temp_dir / "shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield
