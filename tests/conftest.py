"""Fixtures for the shared Spark session and the test source directories."""

import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators import sizing
from tallyhouse.session import SESSION_SETTINGS
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.store import Store
from tests import made_up

# Plan small tables like large ones: disable automatic broadcast joins and partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

# The tests run thousands of tiny jobs, so compilation and file creation dominate the runtime.
FAST_TEST_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        "-Djdk.lang.Process.launchMechanism=VFORK"
    ),
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config(map=FAST_TEST_CONF)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    settings(LARGE_TABLE_CONF)


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target task size to 100 rows."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def store(spark, target) -> Store:
    return Store(spark, target)


@pytest.fixture
def write_sources(tmp_path):
    """Return a function that writes ``SMALL_CONTEST`` and table overrides to a new directory."""
    dir_ids = count(1)

    def write(**tables: list[tuple]) -> str:
        return made_up.write(
            tmp_path / f"sources-{next(dir_ids)}", made_up.SMALL_CONTEST | tables
        )

    return write


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    return made_up.write(tmp_path_factory.mktemp("small"), made_up.SMALL_CONTEST)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return made_up.write(
        tmp_path_factory.mktemp("messy"), made_up.generate_messy_contest(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(params=["sample", "messy"])
def any_dir(request) -> str:
    """Parametrize over the sample and messy datasets, using ``LARGE_TABLE_CONF`` for the latter."""
    if request.param == "messy":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
