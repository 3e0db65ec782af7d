"""Shared fixtures for the SparkSession and the test data directories."""

import os

import pytest

from tallyloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        # Most stages run once on a few rows, so the JVM's optimizing compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        # Keep multiple partitions even for tiny inputs, so that tests exercise cross-partition logic.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def medium(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_DATA_SETS", "sf0.01,odd").split(",")
)
def data_dir(request, data_root):
    """Return the directory of each dataset used for exact result comparisons. `odd` has extra nulls and duplicates."""
    dataset_dir = f"{data_root}/{request.param}"
    if not os.path.isdir(dataset_dir):
        pytest.skip(f"no data set {request.param}")
    return dataset_dir


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
