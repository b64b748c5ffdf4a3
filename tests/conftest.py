import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# Folder holding sf0.001, sf0.01 and sf0.1; every test process sets it.
DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tidewire-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not (sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture()
def many_ranges(spark):
    """Keep small ranges apart, so that busy keys span several."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)
