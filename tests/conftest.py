"""Shared fixtures for the Spark session and sample extract directories."""

import os

import pytest
from pyspark.sql import SparkSession

from salestrata.session import SESSION_SETTINGS
from salestrata.sources.folders import Folder
from salestrata.sources.warehouse import Warehouse
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("salestrata-tests")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.default.parallelism", "2")
        # Skipping checksum files makes writing the many small test tables much faster.
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use a zone far from UTC with daylight saving: results must not depend on the time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_extract_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_extract():
    return _get_sample_extract_path("sf0.001")


@pytest.fixture(scope="session")
def medium_extract():
    return _get_sample_extract_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory):
    return awkward.write_edge_case_extract(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory):
    return awkward.write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "awkward", "empty"])
def extract(request):
    """Parametrize a test over the realistic, edge-case and empty extracts."""
    return request.getfixturevalue(f"{request.param}_extract")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path):
    return Folder(spark, str(tmp_path / "landing"))


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
