"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from feedpulse.session import build_session
from feedpulse.sources.tables import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import append_parquet_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local SparkSession in a time zone far from UTC whose DST ends within the test data."""
    conf = {
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    """Return a directory of small edge-case tables with nulls, ties, duplicates and malformed text."""
    input_dir = tmp_path_factory.mktemp("awkward")
    for table_name, records in generate_edge_case_tables(seed=1).items():
        append_parquet_file(input_dir, table_name, records[::2])
        append_parquet_file(input_dir, table_name, records[1::2])
    return input_dir


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Return a directory in which every input table exists but is empty."""
    input_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        append_parquet_file(input_dir, table_name, [])
    return input_dir


@pytest.fixture
def out(tmp_path):
    """Return a temporary output path for a job."""
    return str(tmp_path / "out")
