"""Operators on time-ordered events per key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``order_by``, treating nulls as earliest.

    Uses an aggregate rather than a window so that hot keys are reduced before the shuffle.
    """
    other_cols = [column for column in df.columns if column not in (*key, *order_by)]
    latest = df.groupBy(*key).agg(F.max(struct(*order_by, *other_cols)).alias("_last"))
    return latest.select(*key, "_last.*")


def build_validity_periods(
    events: DataFrame, key: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive equal states into ``valid_from``/``valid_to`` periods.

    ``events`` must have at most one row per key and time; a null time means "from the beginning".
    The last period of a key has a null ``valid_to``. State comparison is null-safe.

    To avoid sending a hot key's whole history to one task, events are range-partitioned by key and
    time, and periods are built within each partition. Only a partition's first and last periods can
    cross a boundary, so only those are merged across partitions.
    """
    partitioned = events.repartitionByRange(key, time_col).select(
        key,
        time_col,
        struct(*state_cols).alias("state"),
        spark_partition_id().alias("slice"),
    )
    local_window = Window.partitionBy(key, "slice").orderBy(time_col)
    local_periods = (
        partitioned.withColumn("before", lag("state").over(local_window))
        .filter(~col("state").eqNullSafe(col("before")))
        .withColumn("end", lead(time_col).over(local_window))
    )

    is_first_in_partition = col("before").isNull()
    is_interior = ~is_first_in_partition & col("end").isNotNull()
    grouped = local_periods.withColumn("group", when(is_interior, col("slice")))
    merge_window = Window.partitionBy(key, "group").orderBy(time_col)
    is_continuation = is_first_in_partition & col("state").eqNullSafe(
        lag("state").over(merge_window)
    )
    period_start = when(~col("continues"), struct(time_col))
    merged = grouped.withColumn("continues", is_continuation).select(
        key,
        last(period_start, ignorenulls=True)
        .over(merge_window)[time_col]
        .alias("valid_from"),
        coalesce("end", lead(time_col).over(merge_window)).alias("valid_to"),
        "state.*",
        lead("continues", default=False).over(merge_window).alias("goes_on"),
    )
    return merged.filter(~col("goes_on")).drop("goes_on")


def merge_spans(spans: DataFrame, key: Sequence[str], max_gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` apart.

    A span has ``first_at``, ``last_at`` and a ``size``, which is summed on merge. All spans for a
    key are processed by one task, so choose a key that bounds their number.
    """
    window = Window.partitionBy(*key).orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = col("first_at") > prev_max_end + lit(max_gap)
    return (
        spans.withColumn("breaks", starts_new_span)
        .withColumn("run", count_if("breaks").over(window))
        .groupBy(*key, "run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("size").alias("size"),
        )
        .drop("run")
    )
