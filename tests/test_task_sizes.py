"""Tests that jobs scale with vote volume by increasing task count rather than task size."""

import re

import pytest

from tallyhouse import jobs
from tallyhouse.maintenance import layouts
from tallyhouse.sources.scratch import ScratchSpace
from tests.compare import get_physical_plan
from tests.made_up import make_vote


@pytest.fixture
def many_votes(write_sources) -> str:
    return write_sources(
        votes=[make_vote(viewer_id, "Ash", 2020) for viewer_id in range(2000)]
    )


def test_bucket_count_uses_in_memory_size_not_compressed_size(
    spark, many_votes, target, monkeypatch
):
    monkeypatch.setattr(layouts, "BUCKET_BYTES", 10_000)
    jobs.layout_by_viewer(spark, many_votes, target=target, prefix="sized")
    num_buckets_df = spark.sql("DESCRIBE EXTENDED sized_votes").filter(
        "col_name = 'Num Buckets'"
    )
    assert num_buckets_df.first().data_type == "16"


def _get_max_shuffle_partitions(column: str, plan: str) -> int:
    counts = re.findall(rf"{column}#\w+, (\d+)\), REPARTITION_BY_NUM", plan)
    return max(map(int, counts), default=0)


def test_primary_key_check_scales_shuffle_partitions(spark, many_votes, small_tasks):
    assert (
        _get_max_shuffle_partitions(
            "vote_date", get_physical_plan(jobs.check_primary_key(spark, many_votes))
        )
        >= 20
    )


@pytest.fixture
def kept_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plans of the intermediate tables a job writes, keyed by label."""
    plans, original_keep = {}, ScratchSpace.keep

    def spy_keep(scratch, df, label="rows"):
        plans[label] = plans.get(label, "") + get_physical_plan(df)
        return original_keep(scratch, df, label)

    monkeypatch.setattr(ScratchSpace, "keep", spy_keep)
    return plans


def test_suspicion_scoring_scales_shuffle_partitions(
    spark, many_votes, small_tasks, kept_plans
):
    jobs.flag_suspicious_voters(spark, many_votes)
    assert _get_max_shuffle_partitions("digest", kept_plans["crowded"]) >= 20
    assert _get_max_shuffle_partitions("minute", kept_plans["accounts"]) >= 20


def test_burst_detection_scales_shuffle_partitions(
    spark, many_votes, small_tasks, kept_plans
):
    jobs.stream_vote_bursts(spark, many_votes)
    assert _get_max_shuffle_partitions("minute", kept_plans["spans"]) >= 20
    assert _get_max_shuffle_partitions("day", kept_plans["pieces"]) >= 20
