import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millwright.operators import skew, time_joins
from millwright.session import build_session
from millwright.sources.store import Store
from tests.awkward_plant import make_edge_case_tables
from tests.rows import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session with one task retry and a time zone with daylight saving, which must not affect results."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*,2]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def at_scale(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-data code paths on small inputs by disabling auto-broadcast joins and lowering skew thresholds."""
    monkeypatch.setattr(skew, "BUSY_ROWS", 8)
    monkeypatch.setattr(time_joins, "FEW_FACTS", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def unmerged_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing of shuffle partitions, which only occurs because the test data is small."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def answer(spark: SparkSession, tmp_path):
    """Return a function that runs a predefined query on a snapshot of the given events and other tables."""
    return lambda query, *events, **tables: query(
        spark, write_snapshot(tmp_path, raw_events=events, **tables)
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def bytes_shuffled_by(spark: SparkSession):
    """Return a function that runs an action and returns the size in bytes of the shuffle files it wrote."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def measure_shuffle_bytes(action):
        existing_files = list_shuffle_files()
        action()
        return sum(
            spark._jvm.java.io.File(str(path)).length()
            for path in list_shuffle_files() - existing_files
        )

    return measure_shuffle_bytes


@pytest.fixture(scope="session")
def test_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_snapshot(test_data: str) -> str:
    return f"{test_data}/sf0.001"


@pytest.fixture(scope="session")
def large_snapshot(test_data: str) -> str:
    return f"{test_data}/sf0.1"


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))
