import os
import threading
from functools import partial
from pathlib import Path

import pytest

from reelmart.plans.workspace import create_warehouse
from reelmart.session import build_session, overridden
from tests.awkward import build_edge_case_tables
from tests.support import write_dataset

# The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)

LOSSES = 15


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession that makes tests fail on cross joins or time-zone-dependent results."""
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={folder}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the session configuration."""
    return partial(overridden, spark)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE coalescing so small inputs span all shuffle partitions, as large inputs would."""
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def losing_data(spark, many_partitions):
    """Simulate executor loss by dropping all shuffle outputs and cached blocks twice a second."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def simulate_executor_loss() -> None:
        for _ in range(LOSSES):
            if stop_event.wait(0.5):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create an empty namespace at a location that needs quoting."""
    return create_warehouse(spark, str(tmp_path / "the team's warehouse"))


def dataset_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the datasets sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def larger_dir():
    return dataset_dir("sf0.1")
