"""Tests that star schema load and export optimizations do not change the results."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, count, count_if, spark_partition_id, when

from tallyhouse.documents.export import VOTE_DOCUMENTS
from tallyhouse.operators.digests import count_distinct_hashes
from tallyhouse.operators.integrity import profile_key
from tallyhouse.plans.screening import Lookups, validate_votes
from tallyhouse.schemas import LONG, PRICE, STRING, build_schema
from tallyhouse.session import (
    MAX_FILE_WRITERS,
    MAX_FILE_WRITERS_SETTING,
    unsorted_writes,
)
from tallyhouse.sources import json_lines
from tallyhouse.sources.store import Table
from tallyhouse.sources.tables import Sources
from tests.compare import get_physical_plan, rows
from tests.made_up import make_vote

NOTES = Table(
    "notes",
    build_schema(id=LONG, text=STRING, cost=PRICE),
    format="json",
    options=VOTE_DOCUMENTS.options,
)


def test_validation_partitions_scale_with_vote_count(
    spark, write_sources, scratch, small_tasks
):
    vote_rows = [
        make_vote(viewer, "Ash", 2020) for viewer in [*range(1990), *range(10)]
    ]
    sources = Sources(spark, write_sources(votes=vote_rows))
    votes = sources.read("votes")
    validated = validate_votes(votes, Lookups.of_sources(sources, votes, scratch))
    stats = validated.groupBy(spark_partition_id()).agg(
        count("*"), count_if("is_repeated")
    )
    _, row_counts, duplicate_counts = zip(*stats.collect())
    assert max(row_counts) < 150 and (sum(row_counts), sum(duplicate_counts)) == (
        2000,
        20,
    )
    plan_nodes = get_physical_plan(validated).split("\n\n")
    assert (
        sum(") Exchange" in node and "received_at" in node for node in plan_nodes) == 1
    )


def test_detects_duplicate_key_across_partitions(spark, small_tasks, as_if_large):
    keys = spark.range(4000, numPartitions=2).select((col("id") % 3999).alias("key"))
    assert count_distinct_hashes(keys, ["key"], 4000) == 3999
    assert profile_key(keys, ["key"]).offenders == 2


def test_json_lines_block_reader_matches_spark_reader(spark, store, monkeypatch):
    monkeypatch.setattr(json_lines, "BLOCK_BYTES", 60)
    # Synthetic edge-case strings.
    texts = [None, "", "null", 'a,"b":\\', "line\nbreak\r\x00", "Žofie   🎤", "x" * 500]
    notes = spark.createDataFrame(
        list(enumerate(texts, 2**63 - 7)), "id bigint, text string"
    )
    cost = when(col("text") != "", col("id") % 3 / 2).cast(PRICE)
    expected = store.replace(NOTES, notes.withColumn("cost", cost).coalesce(1))
    actual = json_lines.read_json_lines(store.latest(), NOTES)
    assert (actual.dtypes, rows(actual)) == (expected.dtypes, rows(expected))
    projected = json_lines.read_json_lines(store.latest(), NOTES, "cost", "id")
    assert rows(projected) == rows(expected.select("cost", "id"))


def test_malformed_json_line_raises_on_read(spark, store):
    store.replace(NOTES, spark.createDataFrame([], NOTES.schema))
    assert rows(json_lines.read_json_lines(store.latest(), NOTES)) == []
    # Write a synthetic file containing a truncated JSON record.
    Path(*store.latest().paths(NOTES), "part-9.json.gz").write_bytes(
        gzip.compress(b'{"id":1,\n')
    )
    with pytest.raises(PythonException, match="JSON"):
        json_lines.read_json_lines(store.latest(), NOTES).collect()


def test_overlapping_writes_restore_session_config(spark, settings):
    settings({MAX_FILE_WRITERS_SETTING: "3"})
    first = unsorted_writes(spark)
    second = unsorted_writes(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(MAX_FILE_WRITERS_SETTING) == str(MAX_FILE_WRITERS)
    assert spark.conf.get(MAX_FILE_WRITERS_SETTING) == "3"
