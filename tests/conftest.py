import os

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import write_edge_case_dataset
from tests.support.tables import FileMessageLog, write_dataset
from viewmart.operators.skew import MIN_PART_ROWS
from viewmart.streaming.runner import Schedule

# The tests run thousands of tiny queries, so the JVM's optimising JIT compiler only adds overhead.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession with an unusual time zone, to expose time-zone-dependent behaviour.

    Auto-broadcast is disabled and the salting threshold is low, so joins run as they would at scale.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config(MIN_PART_ROWS, "50")
        .config("spark.viewmart.triggerSeconds", "1")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir():
    """Path to the sample shop dataset at a small scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop_dir():
    """Path to a sample shop dataset large enough for model evaluation."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shop", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def log(spark, tmp_path):
    return FileMessageLog(spark, tmp_path / "log")


@pytest.fixture
def schedule(tmp_path):
    """A query config that processes available data and stops. Reruns resume from the checkpoint."""
    return Schedule(str(tmp_path / "checkpoint"), every_seconds=None)
