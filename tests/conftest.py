"""Shared fixtures: a local SparkSession and input data directories for the reports."""

import os

import pytest

from quayside.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables
from tests.worked_example import EXAMPLE_TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        # Use four cores and retry a failed task once.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tests", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables, with 30,000 order rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), EXAMPLE_TABLES)


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
