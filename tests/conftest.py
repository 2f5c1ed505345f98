import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tillwatch.operators.joins import MAX_BROADCAST_SETTING
from tillwatch.operators.ordered import MAX_GROUP_ROWS_SETTING
from tillwatch.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a small local session in a time zone far from UTC to expose time zone bugs."""
    return build_session(
        {
            "spark.master": "local[3]",
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a data directory with about 2,000 realistic payments."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return a data directory with about 20,000 realistic payments for training and estimation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_tasks(configure: Callable[[str, object], None]) -> None:
    """Treat groups over 100 rows as oversized and let smaller groups span Arrow batches."""
    configure(MAX_GROUP_ROWS_SETTING, 100)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)


@pytest.fixture
def no_broadcast(configure: Callable[[str, object], None]) -> None:
    """Treat every lookup table as too large to broadcast."""
    configure(MAX_BROADCAST_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
