import os
from pathlib import Path

import pytest

from tallyhouse.session import session_builder
from tests.support.awkward import write_edge_case_tables
from tests.support.planning import large_input_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault(
        "PYSPARK_SUBMIT_ARGS", "--conf spark.driver.memory=4g pyspark-shell"
    )
    session = (
        session_builder("tallyhouse-tests")
        .master("local[8]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    with large_input_plans(spark):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Return a directory of realistic Bronze tables and landing files."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small Bronze tables with ties, nulls, invalid values and hot keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def data_dir(tmp_path):
    (tmp_path / "data").mkdir()
    return str(tmp_path / "data")


@pytest.fixture
def warehouse_dir(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def run(spark, data_dir, warehouse_dir):
    """Return a function that runs a job against the test's data and warehouse directories."""
    return lambda job: job(spark, data_dir, warehouse_dir)
