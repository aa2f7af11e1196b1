"""Tests for the generic operators: correctness and data skew handling."""

import random
import re
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    spark_partition_id,
    when,
)

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.integrity import profile_key
from tallyhouse.operators.joins import lookup, prefilter_by_batch_keys, join_and_sum
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.operators.sizing import estimate_bytes, fits_broadcast, measured
from tallyhouse.operators.timelines import merge_spans, build_validity_periods
from tests import brute_force
from tests.compare import sort_rows, get_physical_plan, rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 1000).cast("int")
    return spark.range(0, 24_000, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def labels(spark):
    return spark.range(900).select(
        col("id").alias("key"), (col("id") % 7).alias("label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, labels, as_if_large, how):
    assert rows(lookup(skewed, labels, ["key"], how)) == rows(
        skewed.join(labels, "key", how)
    )


def test_salted_lookup_distributes_hot_and_null_keys(
    skewed, labels, as_if_large, settings
):
    settings({"spark.sql.shuffle.partitions": "64"})

    def get_max_partition_share(df) -> float:
        sizes = (
            df.groupBy(spark_partition_id()).agg(count("*"), F.max("label")).collect()
        )
        return max(row[1] for row in sizes) / 24_000

    assert get_max_partition_share(skewed.join(labels, "key", "left")) > 0.33
    assert get_max_partition_share(lookup(skewed, labels, ["key"], "left")) < 0.1


def test_salted_lookup_distributes_hot_key_from_one_partition(
    spark, labels, as_if_large, settings
):
    settings({"spark.sql.shuffle.partitions": "16"})
    hot_key_df = spark.range(0, 16_000, numPartitions=1).withColumn(
        "key", floor(col("id") / 1e9)
    )
    partition_sizes_df = (
        lookup(hot_key_df, labels, ["key"]).groupBy(spark_partition_id()).count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 16_000 / 4


@pytest.mark.parametrize(
    ("parent", "child", "is_proven"),
    [
        ([1, 2, 3], [3, 1, 1, None], True),
        ([], [None], True),
        ([], [0], False),
        ([1, 2, 3], [0, 1], False),
        ([1, 2, 3], [4], False),
        ([1, 3], [1, 2, 3], False),
        ([1, 1, 3], [2], False),
        ([1, None, 3], [2], False),
        ([-(2**63), 2**63 - 1], [-(2**63), 0, 2**63 - 1], False),
    ],
)
def test_key_coverage_requires_contiguous_parent_keys(spark, parent, child, is_proven):
    def build_profile(values):
        column = explode(lit(values).cast("array<bigint>")).alias("key")
        return profile_key(spark.range(1, numPartitions=1).select(column), ["key"])

    assert build_profile(parent).covers(build_profile(child)) is is_proven


def test_lookup_respects_broadcast_threshold(skewed, labels, settings):
    assert "SortMergeJoin" not in get_physical_plan(lookup(skewed, labels, ["key"]))
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert not fits_broadcast(labels)
    assert "SortMergeJoin" in get_physical_plan(lookup(skewed, labels, ["key"]))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_small_batch_lookup_avoids_shuffling_large_table(spark, labels, settings, how):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    batch_df = spark.range(5).select(explode(lit([3, 3, None, 5000])).alias("key"))
    joined_df = lookup(batch_df, labels, ["key"], how)
    # Only the batch's join keys are broadcast, since the matching rows can be arbitrarily large.
    plan_tree = get_physical_plan(joined_df).partition("\n\n")[0]
    assert re.findall(r"BroadcastHashJoin (\w+)", plan_tree) == ["LeftSemi"]
    assert rows(joined_df) == rows(batch_df.join(labels, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_uses_shuffled_hash_join_when_table_fits_task_memory(
    skewed, labels, settings, how
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    joined_df = lookup(skewed, labels, ["key"], how)
    assert "ShuffledHashJoin" in get_physical_plan(
        joined_df
    ) and "Sort" not in get_physical_plan(joined_df)
    assert rows(joined_df) == rows(skewed.join(labels, "key", how))


def test_prefilter_applies_only_to_small_batches(spark, skewed, labels, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    batch_df = spark.range(2).select(explode(lit([10, None, 5000])).alias("key"))
    assert rows(
        prefilter_by_batch_keys(labels.select("label", "key"), batch_df, "key")
    ) == [(3, 10)]
    assert prefilter_by_batch_keys(labels, skewed, "key") is labels


def test_join_and_sum_matches_with_and_without_broadcast(skewed, labels, settings):
    expected = rows(skewed.join(labels, "key").groupBy("label").count())
    assert rows(join_and_sum(skewed, labels, "key", ["label"], n=lit(1))) == expected
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert rows(join_and_sum(skewed, labels, "key", ["label"], n=lit(1))) == expected


def test_measured_size_is_row_count_times_row_width(spark):
    df = spark.createDataFrame(
        [(1, "é"), (2, None), (3, "abc")], "key int, label string"
    )
    assert measured(df) == (3, 3 * 24 + 5)
    assert measured(df.limit(0)) == (0, 0)


def test_large_highly_compressed_table_uses_sort_merge_join(spark, scratch):
    wide_df = spark.range(2_000_000).select(
        col("id").alias("key"), lit("x" * 40).alias("label")
    )
    lookup_df = scratch.keep(wide_df)
    keys_df = wide_df.select("key")
    assert estimate_bytes(lookup_df) < 10 * 2**20 and not fits_broadcast(lookup_df)
    for joined_df in (
        lookup(keys_df, lookup_df, ["key"]),
        join_and_sum(keys_df, lookup_df, "key", ["label"], n=lit(1)),
    ):
        assert "SortMergeJoin" in get_physical_plan(
            joined_df
        ) and "HashJoin" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("partitions", [1, 5, 64])
def test_row_numbers_are_gap_free_and_ordered(
    spark, scratch, as_if_large, settings, partitions
):
    settings({"spark.sql.shuffle.partitions": str(partitions)})
    keys = [(a, b) for a in [*range(300), None] for b in ("x", "y", None)]
    unordered_df = spark.createDataFrame(
        random.Random(0).sample(keys, len(keys)), "a int, b string"
    )
    numbered_df = add_row_numbers(
        unordered_df, ["a", "b"], "n", scratch, start=2**40, step=3
    )
    assert rows(numbered_df) == [
        (*key, 2**40 + 3 * index) for index, key in enumerate(keys)
    ]


def test_duplicate_rows_get_distinct_row_numbers(spark, scratch):
    duplicates_df = spark.createDataFrame([("a",)] * 3, "name string")
    assert rows(add_row_numbers(duplicates_df, ["name"], "n", scratch)) == [
        ("a", 1),
        ("a", 2),
        ("a", 3),
    ]


def test_connected_components_on_chain_hub_and_random_edges(spark, scratch):
    rng = random.Random(1)
    chain_edges = [(node, node + 1) for node in range(200)]
    hub_edges = [(1999, node) for node in range(1000, 1100)]
    random_edges = [
        (rng.randrange(-300, -1), rng.randrange(-300, -1)) for _ in range(120)
    ]
    edges = [*chain_edges, *hub_edges, *random_edges, *random_edges[:9], (5000, 5000)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), scratch
    )
    assert rows(components_df) == brute_force.components(edges)


def test_graph_with_only_self_loops_has_no_components(spark, scratch):
    self_loops_df = spark.createDataFrame([(1, 1)], "a long, b long")
    assert connected_components(self_loops_df, scratch).isEmpty()


@pytest.mark.parametrize("change_odds", [0.0, 0.02, 0.6])
def test_validity_periods_are_merged_across_partitions(
    spark, as_if_large, settings, change_odds
):
    settings({"spark.sql.shuffle.partitions": "32"})
    rng = random.Random(2)
    events, expected = [], []
    for key, event_count in enumerate([1, 600, 2, 40]):
        state, key_events = None, []
        for ts in [None, *range(event_count - 1)]:
            state = rng.choice([None, 1, 2]) if rng.random() < change_odds else state
            key_events.append((key, ts, state))
        starts = [
            next(group) for _, group in groupby(key_events, key=lambda event: event[2])
        ]
        ends = [ts for _, ts, _ in starts[1:]] + [None]
        expected += [(key, ts, end, state) for (_, ts, state), end in zip(starts, ends)]
        events += key_events
    events_df = spark.createDataFrame(events, "id int, at int, value int")
    assert rows(build_validity_periods(events_df, "id", "at", ["value"])) == sort_rows(
        expected
    )


def test_nested_span_does_not_split_merged_span(spark):
    def make_span(start_sec, end_sec, size):
        origin = datetime(2020, 1, 1)
        return (
            1,
            origin + timedelta(seconds=start_sec),
            origin + timedelta(seconds=end_sec),
            size,
        )

    spans_df = spark.createDataFrame(
        [
            make_span(0, 500, 1),
            make_span(10, 20, 2),
            make_span(560, 570, 4),
            make_span(630.000001, 640, 8),
        ],
        "id int, first_at timestamp_ntz, last_at timestamp_ntz, size long",
    )
    merged_df = merge_spans(spans_df, ["id"], timedelta(seconds=60))
    assert rows(merged_df) == [make_span(0, 570, 7), make_span(630.000001, 640, 8)]
