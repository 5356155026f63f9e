"""Shared Spark session and test dataset fixtures."""

import os

import pytest

from solemart.session import build_session
from tests import golden
from tests.awkward import EdgeCaseData
from tests.support import CLUSTER_LIKE_CONF, open_dataset, settings, write_dataset


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to run the queries on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark):
    """Force large-table query plans: disable broadcasts and treat even small groups as skewed."""
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--dataset")
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    """Yield a DuckDB connection with a view for each table in the dataset."""
    with open_dataset(data_dir) as connection:
        yield connection


@pytest.fixture(scope="session")
def golden_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("golden"), **golden.TABLES)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), **EdgeCaseData().tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
