"""Shared fixtures for the Spark session and the landing folders that most tests read."""

from __future__ import annotations

import pytest

from ratewright import build_session
from ratewright.operators.joins import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from tests.books import make_dirty_tables, write_landing_tables
from tests.comparing import data_folder

# Force large-table code paths on small inputs: salt join keys and disable size-based broadcasts.
LARGE_TABLE_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "2",
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("ratewright-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def set_conf(name: str, value: str) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    for name, value in LARGE_TABLE_SETTINGS.items():
        configure(name, value)


@pytest.fixture(scope="session")
def small_folder():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_landing_tables(
        tmp_path_factory.mktemp("awkward"), **make_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_landing_tables(tmp_path_factory.mktemp("empty"))
