"""Table size estimation for choosing join strategies and partition counts."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length, to_json, zeroifnull
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tallyhouse.session import get_shuffle_partitions

SMALL_LOOKUP_BYTES = 2**20

# An in-memory row takes one word, plus one word per field, plus any variable-length data.
WORD_BYTES = 8

# This many narrow rows take a few hundred megabytes in a task's sort buffer or hash table.
ROWS_PER_TASK = 1_000_000


class Size(NamedTuple):
    rows: int
    bytes: int


def estimate_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses compressed sizes and may be far too low."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measured(rows: DataFrame) -> Size:
    """Measure the row count and in-memory size. Only variable-length columns are scanned."""

    def sum_variable_bytes(field: StructField) -> Column | int:
        if isinstance(field.dataType, StringType | BinaryType):
            return zeroifnull(F.sum(octet_length(rows[field.name])))
        if isinstance(field.dataType, AtomicType):
            return 0
        return zeroifnull(F.sum(octet_length(to_json(rows[field.name]))))

    fixed_bytes = count("*") * WORD_BYTES * (1 + len(rows.columns))
    return Size(
        *rows.agg(
            count("*"), sum(map(sum_variable_bytes, rows.schema), fixed_bytes)
        ).collect()[0]
    )


def measure_bytes_up_to(table: DataFrame, limit: int) -> int:
    """Return the in-memory size of ``table``, or its estimate if that already exceeds ``limit``."""
    estimate = estimate_bytes(table)
    return estimate if estimate > limit else measured(table).bytes


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses every core and keeps each task within ``ROWS_PER_TASK``."""
    return max(math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def compute_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count, increased if needed to stay within ``ROWS_PER_TASK``."""
    return max(math.ceil(n_rows / ROWS_PER_TASK), get_shuffle_partitions(spark))


def repartition_by_key(rows: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Repartition by key using :func:`compute_partition_count`. AQE may coalesce small inputs."""
    n_partitions = compute_partition_count(rows.sparkSession, n_rows)
    if n_partitions == get_shuffle_partitions(rows.sparkSession):
        return rows.repartition(*key)
    return rows.repartition(n_partitions, *key)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the in-memory size of ``table`` is within the broadcast threshold."""
    threshold = get_broadcast_threshold(table.sparkSession)
    return measure_bytes_up_to(table, threshold) <= threshold


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table, such as counties or voting days, of up to 1 MiB.

    Shuffling votes by such low-cardinality keys would cause severe skew, so this applies even when
    auto-broadcast is disabled. Larger tables are left to Spark's join selection and skew handling.
    """
    return broadcast(table) if estimate_bytes(table) <= SMALL_LOOKUP_BYTES else table
