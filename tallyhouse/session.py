"""Spark session setup and helpers for sharing a session between concurrent actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These do not affect results. The last three reduce the overhead of running many small queries.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_FILE_WRITERS = 32

# Per-session stack of the config values saved by active unsorted_writes() blocks, oldest first.
_saved_settings: dict[SparkSession, list[str]] = {}
_settings_lock = Lock()


def start_session(app_name: str = "tallyhouse") -> SparkSession:
    """Get or create the CLI's session. Master, memory and parallelism come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers, so tasks write edition partitions without sorting first.

    Beyond ``MAX_FILE_WRITERS`` partitions, Spark falls back to sorting the remaining rows. The
    setting is session-wide and is restored when the last overlapping block exits.
    """
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(MAX_FILE_WRITERS_SETTING)
        )
        spark.conf.set(MAX_FILE_WRITERS_SETTING, MAX_FILE_WRITERS)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(MAX_FILE_WRITERS_SETTING, _saved_settings[spark].pop())
            if not _saved_settings[spark]:
                del _saved_settings[spark]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets a small write use the cores that a large one leaves idle. All actions finish before
    this returns or raises, so a caller can clean up safely after a failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
