"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from guildhall.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, so these settings reduce per-job overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config for the duration of the test."""
    original_settings = {}

    def override(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Force tiny inputs to shuffle across several partitions, as large inputs would."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        }
    )


def given_tables(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return given_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return given_tables("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    tables = samples.make_edge_case_tables(seed=1)
    return samples.write_tables(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def root(tmp_path):
    """Return a temporary path for the tables a test writes."""
    return str(tmp_path / "tables")
