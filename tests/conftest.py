"""Shared fixtures for the local Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from dockcast.session import session_builder
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone is neither UTC nor the data's, to expose any dependence on it."""
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_inputs(
        tmp_path_factory.mktemp("awkward"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inputs(tmp_path_factory):
    """Provide a factory that writes the given input tables, leaves the rest empty and returns their directory."""
    return lambda **tables: samples.write_inputs(
        tmp_path_factory.mktemp("inputs"), **tables
    )


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark):
    """Provide a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins so that query plans match those for large tables."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
