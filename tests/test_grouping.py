"""Tests for high-cardinality aggregation with bounded partition sizes."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from tallyhouse.operators.grouping import aggregate_high_cardinality
from tests.compare import rows


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_aggregation_matches_group_by_with_null_and_skewed_keys(
    spark, small_tasks, size
):
    key = expr("CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id DIV 3 END")
    df = spark.range(size, numPartitions=2).withColumn("key", key)
    result = aggregate_high_cardinality(df, ["key"], F.sum("id"), count("*"))
    assert rows(result) == rows(df.groupBy("key").agg(F.sum("id"), count("*")))


def test_group_count_per_partition_is_bounded(spark, small_tasks):
    result = aggregate_high_cardinality(
        spark.range(3000, numPartitions=1), ["id"], count("*")
    )
    assert (
        max(size for _, size in result.groupBy(spark_partition_id()).count().collect())
        < 150
    )
