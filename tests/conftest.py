import os

import pytest
from pyspark.sql import SparkSession

from shelfmark.plans.checkpoints import BROADCAST_SETTING
from tests import sample_tables
from tests.model.jobs import ExpectedResults


@pytest.fixture(scope="session")
def spark():
    """SparkSession tuned for many small jobs, with a non-UTC time zone to catch code that assumes UTC."""
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "America/Anchorage",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark):
    """SparkSession with broadcast joins disabled, so every join runs as if both sides were large."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample(tmp_path_factory):
    """Small tables of skewed, dirty data and their expected results."""
    data_dir = tmp_path_factory.mktemp("sample")
    sample_tables.write(data_dir, sample_tables.build_sample_tables())
    return ExpectedResults(data_dir)


@pytest.fixture(scope="session")
def shared():
    """Medium-sized shared tables with enough labeled rows to measure accuracy."""
    return ExpectedResults(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
