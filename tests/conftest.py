"""Shared fixtures: a local Spark session and the test-data folders."""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="orderdesk-test-")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd_folder():
    path = os.path.join(DATA_DIR, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(DATA_DIR.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path
