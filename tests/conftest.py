"""Fixtures shared by all tests."""

import os

import pytest

from shiftguard.models.scorer import Scorer
from shiftguard.runtime import build_session
from shiftguard.sources.location import Location
from shiftguard.sources.tables import read_table
from tests.builders import to_spark_df, make_shipments


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so the tests use one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # The suite runs thousands of tiny jobs, which finish faster with the C2 JIT compiler disabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic execution on large data."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def output(spark, tmp_path):
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def champion(spark, tables):
    return Scorer.champion_of(read_table(spark, tables, "linear_models"))


@pytest.fixture(scope="session")
def train(spark):
    return to_spark_df(spark, make_shipments(1500, seed=1), "shipments")


@pytest.fixture(scope="session")
def val(spark):
    return to_spark_df(spark, make_shipments(600, seed=2, period=2), "shipments")
