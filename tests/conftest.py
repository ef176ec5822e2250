"""Shared pytest fixtures for the Spark session and sample data."""

import os
import time

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import make_model_tables, write_data_folder
from tests.samples import create_table_df, make_learnable_samples
from wristflow.sources.warehouse import embedded_database

# Spark converts collected timestamps to the Python process's local time zone.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Create a data directory that contains only stored models."""
    return write_data_folder(tmp_path_factory.mktemp("empty"), make_model_tables())


@pytest.fixture(scope="session")
def warehouse(spark, tmp_path_factory):
    """Create a shared embedded SQL database. Each test must use unique table names."""
    return embedded_database(spark, str(tmp_path_factory.mktemp("warehouse")))


@pytest.fixture(scope="session")
def learnable(spark):
    return create_table_df(spark, make_learnable_samples(600))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_blocks(settings):
    """Disable AQE coalescing so that small shuffles keep multiple partitions, as large ones do."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
