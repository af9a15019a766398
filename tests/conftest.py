import os
from pathlib import Path

import pytest

from spreadlake.session import SHARED_DIR_CONF_KEY, build_session
from spreadlake.sinks.storage import Folder
from tests.awkward import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a non-UTC time zone, since results must not depend on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("spreadlake-tests", "local[*]", **spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_DIR_CONF_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def fail_move(monkeypatch):
    """Return a function that makes the n-th subsequent rename fail, simulating a job crash just before it."""
    original_move_to = Folder.move_to

    def inject_failure(fail_on_call: int) -> None:
        call_counter = iter(range(1, 10**9))

        def failing_move_to(source: Folder, target: Folder) -> None:
            if next(call_counter) == fail_on_call:
                raise OSError("storage is down")
            original_move_to(source, target)

        monkeypatch.setattr(Folder, "move_to", failing_move_to)

    return inject_failure


@pytest.fixture
def lose_executor(spark):
    """Return a function that simulates losing the only executor by dropping its shuffle outputs and cached blocks."""
    spark_env = spark._jsc.sc().env()

    def simulate_executor_loss() -> None:
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().removeRdd(rdd_id)

    return simulate_executor_loss
