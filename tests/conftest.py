"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from creditloom.session import create_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Fail on codegen compile errors instead of silently falling back to interpreted mode.
            "spark.sql.codegen.fallback": "false",
            # A zone far from UTC with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return _external_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _external_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory, small_data):
    return _build_synthetic_data_dir(
        tmp_path_factory, small_data, odd_tables.write_odd_tables
    )


@pytest.fixture(scope="session")
def uniform_data(tmp_path_factory, small_data):
    return _build_synthetic_data_dir(
        tmp_path_factory, small_data, odd_tables.write_uniform_tables
    )


@pytest.fixture(scope="session")
def blank_data(tmp_path_factory, small_data):
    return _build_synthetic_data_dir(
        tmp_path_factory, small_data, odd_tables.write_blank_tables
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory, small_data):
    return _build_synthetic_data_dir(
        tmp_path_factory, small_data, odd_tables.write_empty_tables
    )


def _external_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def _build_synthetic_data_dir(tmp_path_factory, model_source_dir, write_tables):
    data_dir = tmp_path_factory.mktemp("data")
    odd_tables.copy_models(model_source_dir, data_dir)
    write_tables(data_dir)
    return str(data_dir)
