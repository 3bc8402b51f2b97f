import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("PYTHONPATH", ROOT)
    if ROOT not in os.environ["PYTHONPATH"].split(os.pathsep):
        os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ["PYTHONPATH"]
    session = (
        SparkSession.builder.master("local[4]")
        .appName("modelserve-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="modelserve-test-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def no_markers(spark):
    """Spark writes no success markers while the test runs."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    yield
    conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
