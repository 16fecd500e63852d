from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rideshed import execution
from rideshed.execution import BROADCAST_LIMIT_SETTING
from rideshed.session import create_session
from rideshed.sources.tables import StudyData
from tests.support import towns
from tests.support.exhaustive import BruteForceRouter

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # The tests run many tiny jobs, which are fastest with small memory pages and the C1 JIT compiler.
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_folder() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return towns.write_town(
        tmp_path_factory.mktemp("messy"), **towns.generate_messy_town(seed=1)
    )


@pytest.fixture(scope="session")
def messy(spark, messy_folder) -> StudyData:
    return StudyData(spark, messy_folder)


@pytest.fixture(scope="session")
def exhaustive(messy_folder) -> BruteForceRouter:
    return BruteForceRouter(messy_folder)


@pytest.fixture(scope="session")
def six_stop_folder(tmp_path_factory) -> str:
    return towns.write_town(
        tmp_path_factory.mktemp("six-stops"), **towns.build_six_stop_town()
    )


@pytest.fixture
def checkpoints(monkeypatch) -> list[execution.Checkpoint]:
    """Record every checkpoint created during the test."""

    def record_checkpoint(*args) -> execution.Checkpoint:
        recorded.append(checkpoint := original_measured(*args))
        return checkpoint

    original_measured = execution._measured
    recorded = []
    monkeypatch.setattr(execution, "_measured", record_checkpoint)
    return recorded


@pytest.fixture
def nothing_is_small(spark) -> Iterator[None]:
    """Disable broadcast joins to exercise the code paths for large tables."""
    settings = (BROADCAST_LIMIT_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for name in settings:
        spark.conf.set(name, "-1")
    yield
    for name in settings:
        spark.conf.unset(name)
