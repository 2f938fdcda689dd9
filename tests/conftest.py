"""Shared pytest fixtures for the Spark session and test directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakemart.sources.warehouse import Warehouse
from tests.support import Source, create_test_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return create_test_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def source(spark, tmp_path) -> Source:
    return Source(tmp_path / "source")


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse(spark)
