import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.oddities import write_edge_case_tables
from tests.support.tables import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this folder under TEST_DATA_DIR, without the added odd rows",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def scattered(spark):
    """Disable AQE partition coalescing and auto-broadcast joins to mimic large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory, data_root):
    """Return the sample tables, with synthetic edge-case rows unless ``--tables`` is set."""
    if dataset_name := request.config.getoption("--tables", None):
        return Tables(data_root / dataset_name)
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_root / "sf0.01", tables_dir)
    return Tables(tables_dir)
