"""Skew-aware joins to tables that may be too large to broadcast."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import column_named, get_unused_column_name
from tallyhouse.operators.sizing import (
    get_broadcast_threshold,
    measure_bytes_up_to,
    estimate_bytes,
    fits_broadcast,
    measured,
)
from tallyhouse.schemas import DATE, INT, LONG, STRING, TIMESTAMP
from tallyhouse.session import get_shuffle_partitions

# Skew detection settings per shuffle partition: hash buckets, skew threshold and sampled rows.
# A bucket is skewed if it holds more than 1 / LOADS_PER_PARTITION of an average partition's rows.
BUCKETS_PER_PARTITION = 64
LOADS_PER_PARTITION = 4
SAMPLES_PER_PARTITION = 1000

# Column types used to compute a row's salt. Not every type can be hashed.
HASHED_TYPES = (DATE, INT, LONG, STRING, TIMESTAMP)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed, to a lookup ``table`` with few rows per key.

    - If the table is small in memory, it is broadcast.
    - If ``rows`` is small, such as a micro-batch, the table is filtered to its keys during the scan.
    - Otherwise both sides are shuffled and hot keys are salted. If the table's size per partition
      is within the broadcast threshold, a shuffle hash join is used to avoid sorting ``rows``.

    ``how`` must be an inner join or any kind of left join. ``profile`` is a cheaper DataFrame with
    the same keys as ``rows``, such as its source scan, used to measure size and skew.
    """
    on = list(on)
    broadcast_threshold = get_broadcast_threshold(rows.sparkSession)
    hash_join_threshold = broadcast_threshold * get_shuffle_partitions(
        rows.sparkSession
    )
    table_bytes = measure_bytes_up_to(table, hash_join_threshold)
    if table_bytes <= broadcast_threshold:
        return rows.join(broadcast(table), on, how)
    keys = (rows if profile is None else profile).select(*on)
    keys_size = measured(keys)
    if keys_size.bytes <= broadcast_threshold:
        return rows.join(_filter_by_keys(table, keys).hint("merge"), on, how)
    strategy = "shuffle_hash" if table_bytes <= hash_join_threshold else "merge"
    return _salted_join(rows, table, how, keys, keys_size.rows, strategy)


def prefilter_by_batch_keys(table: DataFrame, batch: DataFrame, *on: str) -> DataFrame:
    """Prefilter a large table, keeping at least the rows whose non-null join key is in ``batch``.

    If the batch's keys are small enough to broadcast, unmatched rows are dropped during the scan
    so that a later join does not shuffle the whole table.
    """
    keys = batch.select(*on)
    is_large = estimate_bytes(table) > get_broadcast_threshold(table.sparkSession)
    return _filter_by_keys(table, keys) if is_large and fits_broadcast(keys) else table


def _filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    matched = table.join(broadcast(keys.distinct()), keys.columns, "left_semi")
    return matched.select(*table.columns)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    how: str,
    keys: DataFrame,
    n_rows: int,
    strategy: str,
) -> DataFrame:
    """Hash the join keys, including nulls, into buckets and join with the skewed buckets salted.

    Only the table rows in skewed buckets are replicated.
    """
    on = keys.columns
    n_buckets = get_shuffle_partitions(rows.sparkSession) * BUCKETS_PER_PARTITION
    typed_key = (col(name).cast(table.schema[name].dataType) for name in on)
    bucket = pmod(xxhash64(*typed_key), n_buckets)
    skewed_buckets = _find_skewed_buckets(keys.select(bucket.alias("bucket")), n_rows)
    if skewed_buckets is None:
        return rows.join(table.hint(strategy), on, how)
    bucket_col, n_salts_col, salt_col = (
        get_unused_column_name(rows, stem) for stem in ("bucket", "ways", "salt")
    )
    skewed_buckets = broadcast(skewed_buckets.toDF(bucket_col, n_salts_col))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed = df.withColumn(bucket_col, bucket).join(
            skewed_buckets, bucket_col, "left"
        )
        return bucketed.withColumn(salt_col, salt).drop(bucket_col, n_salts_col)

    # Hashing the values spreads distinct rows, and the input partition ID spreads duplicates. Unlike
    # a random number or a row counter, both are stable across task retries.
    n_salts = coalesce(n_salts_col, lit(1))
    hashable_cols = (
        column_named(f.name) for f in rows.schema if f.dataType in HASHED_TYPES
    )
    row_hash = when(
        n_salts > 1, xxhash64(spark_partition_id(), *hashable_cols)
    ).otherwise(0)
    salted_rows = add_salt(rows, pmod(row_hash, n_salts))
    replicated_table = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_table.hint(strategy), [*on, salt_col], how).drop(
        salt_col
    )


def _find_skewed_buckets(buckets: DataFrame, n_rows: int) -> DataFrame | None:
    """Return each skewed ``bucket`` with its salt count (``ways``), or None if there is no skew.

    There are fewer than ``LOADS_PER_PARTITION`` skewed buckets per partition, which bounds the
    broadcast. Sizes come from a sample, which affects where rows are joined but never the result.
    """
    spark = buckets.sparkSession
    rows_per_partition = max(
        n_rows / get_shuffle_partitions(spark), LOADS_PER_PARTITION
    )
    fraction = min(SAMPLES_PER_PARTITION / rows_per_partition, 1.0)
    sample_threshold = fraction * rows_per_partition / LOADS_PER_PARTITION
    n_salts = ceil(count("*") / sample_threshold).alias("ways")
    salt_counts = buckets.sample(fraction, seed=0).groupBy("bucket").agg(n_salts)
    skewed_buckets = salt_counts.filter(col("ways") > 1).toArrow()
    return spark.createDataFrame(skewed_buckets) if len(skewed_buckets) else None


def join_and_sum(
    rows: DataFrame, table: DataFrame, on: str, by: Sequence[str], **measures: Column
) -> DataFrame:
    """Inner-join ``rows`` to ``table`` and sum ``measures``, grouped ``by`` columns of either side.

    A small table is broadcast. Otherwise the rows are pre-aggregated by join key, so the join
    shuffles subtotals and a hot key is reduced map-side to one row per group.
    """
    sums = [F.sum(name).alias(name) for name in measures]
    left_group_cols = [
        column for column in by if column in rows.columns and column != on
    ]
    rows = rows.select(
        on, *left_group_cols, *(value.alias(name) for name, value in measures.items())
    )
    if fits_broadcast(table):
        table = broadcast(table)
    else:
        rows, table = rows.groupBy(on, *left_group_cols).agg(*sums), table.hint("merge")
    return rows.join(table, on).groupBy(*by).agg(*sums)


def cross_join_codes(rows: DataFrame, codes: DataFrame, column: str) -> DataFrame:
    """Cross-join ``rows`` with a code list's distinct values, so reports can include empty cells.

    The codes are collected into a single array, so use this only for lists such as editions or
    counties, whose length does not depend on the number of votes or viewers.
    """
    return rows.withColumn(column, explode(codes.agg(collect_set(column)).scalar()))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
