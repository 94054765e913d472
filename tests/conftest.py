import os
from pathlib import Path

import pytest

from starcast.operators import numbering, sizing
from starcast.session import build_session
from tests import made_up_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return made_up_tables.write(
        tmp_path_factory.mktemp("awkward"), made_up_tables.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up_tables.write(
        tmp_path_factory.mktemp("empty"), made_up_tables.EMPTY_TABLES
    )


@pytest.fixture
def configure(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = spark.conf.getAll
    overridden_keys = set()

    def override_conf(overrides):
        overridden_keys.update(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield override_conf
    for key in overridden_keys:
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)


@pytest.fixture
def at_scale(configure, monkeypatch):
    """Force large-input code paths on small data: no broadcasts and no partition coalescing."""
    monkeypatch.setattr(numbering, "MAX_WINDOW_ROWS", 2000)
    configure(
        {
            sizing.BROADCAST_CONF_KEY: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
