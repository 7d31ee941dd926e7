"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from starmart.runtime import settings
from starmart.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_INPUT_SETTINGS, start_session, write_tables


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    """Return the path to a dataset of about 50,000 sales and their related tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small tables with nulls, ties, duplicates, hot keys and boundary values, and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Configure Spark to treat every input as too large to broadcast or process in a single task."""
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield
