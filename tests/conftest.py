"""Shared fixtures: one local Spark session and the folder of sample tables.

The sample tables live under the folder named by ``TEST_DATA_DIR`` (it holds
``sf0.001``, ``sf0.01`` and ``sf0.1``).
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("dinerec-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return f"{data_root}/sf0.01"
