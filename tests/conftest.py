import pytest

from clickodds.session import build_session
from tests.support import FORCE_SKEW_JOIN_CONFIG, settings

# Tuned for many small jobs: few shuffle partitions, limited UI history, and JVM options that
# favour heap reuse over heap growth.
TEST_SPARK_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xms1500m -Xmn600m -XX:MetaspaceSize=300m "
        "-XX:ReservedCodeCacheSize=400m"
    ),
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]", {**TEST_SPARK_CONFIG, "spark.log.level": "ERROR"}
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(params=["as_small", "as_huge"])
def any_size(request, spark):
    """Run a test on both the small-data code paths and those for large, skewed data."""
    with settings(spark, FORCE_SKEW_JOIN_CONFIG if request.param == "as_huge" else {}):
        yield


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing, which would hide bugs at partition boundaries."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
