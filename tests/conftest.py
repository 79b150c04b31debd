from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_data import generate_edge_case_tables
from tests.support import plans_for_large_tables, write_data_folder
from tillstar.session import build_session
from tillstar.storage import remove_working_folders
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.sandbox import create_sandbox


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.ui.retainedStages": "100000",
        "spark.driver.memory": "4g",
    }
    with build_session("tillstar-tests", "local[*]", spark_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session
        remove_working_folders(session)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to a dataset with realistic volume and data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small dataset consisting mostly of edge cases."""
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    with plans_for_large_tables(spark):
        yield


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse."""
    return create_sandbox(spark).set_up()
