"""Aggregation by high-cardinality keys, with task size independent of table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from tallyhouse.operators.joins import (
    LOADS_PER_PARTITION,
    SAMPLES_PER_PARTITION,
    union_by_name,
)
from tallyhouse.operators.sizing import compute_task_count


def aggregate_high_cardinality(
    df: DataFrame,
    key: Sequence[str],
    *aggregates: Column,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Compute ``df.groupBy(*key).agg(*aggregates)`` with a bounded number of groups per task.

    Map-side aggregation would hold a group for nearly every row, taking many times the size of the
    compressed input. The rows are therefore repartitioned by key first, with a partition count
    based on the row count. Only hot keys, which would skew a partition, are combined map-side.

    ``profile`` is a cheaper DataFrame with the same keys, used to measure size and skew.
    """
    keys = (df if profile is None else profile).select(*key)
    n_rows, key_hash = keys.count(), xxhash64(*key)
    n_tasks = compute_task_count(df.sparkSession, n_rows)
    if hot_hashes := _find_hot_key_hashes(keys, key_hash, n_rows / n_tasks):
        is_hot_key = key_hash.isin(hot_hashes)
        subsets = [
            df.filter(~is_hot_key).repartition(n_tasks, *key),
            df.filter(is_hot_key),
        ]
    else:
        subsets = [df.repartition(n_tasks, *key)]
    return union_by_name(subset.groupBy(*key).agg(*aggregates) for subset in subsets)


def _find_hot_key_hashes(
    keys: DataFrame, key_hash: Column, rows_per_task: float
) -> list[int]:
    """Return the key hashes with more than ``rows_per_task / LOADS_PER_PARTITION`` rows.

    There are fewer than ``LOADS_PER_PARTITION`` such hashes per task. They are detected by
    sampling, which affects where a key is aggregated but never the result.
    """
    rows_per_task = max(rows_per_task, SAMPLES_PER_PARTITION)
    sample_counts = (
        keys.sample(SAMPLES_PER_PARTITION / rows_per_task, seed=0)
        .groupBy(key_hash)
        .count()
    )
    hot_hashes = sample_counts.filter(
        col("count") > SAMPLES_PER_PARTITION / LOADS_PER_PARTITION
    )
    return [value for value, _ in hot_hashes.collect()]
