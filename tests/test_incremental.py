"""Tests that incremental loads match a full rebuild and preserve existing surrogate keys."""

import pytest

from tallyhouse.operators.sizing import fits_broadcast
from tallyhouse.plans.facts import with_natural_keys
from tallyhouse.plans.incremental import load_delivery, retry_rejects
from tallyhouse.plans.key_maps import VOTER_KEYS, add_voter_keys
from tallyhouse.plans.rebuild import publish_star
from tallyhouse.plans.star_schema import (
    DIM_PARTICIPANT,
    FACT_KEY,
    FACT_VOTE,
    LOAD_LOG,
    REJECTED_VOTES,
    VIEWER_KEY_MAP,
)
from tallyhouse.quality.repair import first_arrivals
from tallyhouse.schemas import VOTES
from tallyhouse.sources.tables import Sources
from tests.compare import rows
from tests.made_up import SMALL_CONTEST, SMALL_VOTES, make_vote


@pytest.fixture
def votes_of(spark):
    return lambda *values: spark.createDataFrame(list(values), VOTES).coalesce(1)


def _collect_fact_rows(star) -> list[tuple]:
    return rows(with_natural_keys(star, star.read(FACT_VOTE)).drop(*FACT_KEY))


def test_delivery_rewrites_only_partitions_with_deletes_and_is_idempotent(
    spark, small_dir, write_sources, store, target, votes_of
):
    old_files = set(publish_star(spark, small_dir, target).read(FACT_VOTE).inputFiles())
    participants = [*SMALL_CONTEST["participants"], ("Abe", 1)]
    sources = Sources(spark, write_sources(participants=participants))
    delivery = votes_of(SMALL_VOTES[0], make_vote(4, "Abe", 2022))
    load_delivery(store, sources, delivery, "monday")

    removed_files = old_files - set(store.read(FACT_VOTE).inputFiles())
    assert removed_files and all("edition_year=2013" in file for file in removed_files)
    assert ("Abe", "North", 4) in rows(store.read(DIM_PARTICIPANT))
    changed = store.read(LOAD_LOG).filter("withdrawn + added > 0")
    assert rows(changed) == [("monday", 2013, 3, 1, 0, 2), ("monday", 2022, 4, 0, 1, 5)]

    release_number = store.latest().number
    load_delivery(store, sources, delivery, "monday")
    assert store.latest().number == release_number


def test_retry_loads_repaired_rejects_and_votes_with_late_arriving_dimensions(
    spark, write_sources, store, target
):
    orphan_vote = make_vote(1, "Dee", 2020)
    votes = [*SMALL_VOTES, SMALL_VOTES[0], make_vote(99, "Ash", 2020), orphan_vote]
    assert (
        publish_star(spark, write_sources(votes=votes), target).read(FACT_VOTE).count()
        == 14
    )

    corrected = Sources(
        spark, write_sources(viewers=[*SMALL_CONTEST["viewers"], (99, 1, 1)])
    )
    retry_rejects(store, corrected, repair=first_arrivals)
    assert store.read(FACT_VOTE).count() == 16
    assert rows(store.read(REJECTED_VOTES)) == [(*orphan_vote, "participant")]


def test_key_map_is_append_only(store, votes_of):
    first = votes_of(
        make_vote(5, "Ash", 2020), make_vote(5, "Ash", 2020, category=None)
    )
    second = votes_of(make_vote(1, "Ash", 2021), make_vote(None, "Ash", 2021)).union(
        first
    )
    for load_no, votes in enumerate([first, second, second], start=1):
        add_voter_keys(store, votes, load_no)
    assert rows(store.read(VOTER_KEYS)) == [(1, 1, 2, 3), (5, 1, 1, 1), (5, None, 1, 2)]


def test_small_batch_loads_into_star_too_large_to_broadcast(
    spark, write_sources, store, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    viewers = [(viewer, 1, 1) for viewer in range(3001)]
    large_batch = [make_vote(viewer, "Ash", 2020) for viewer in range(3000)]
    new_key_votes = [
        make_vote(2, "Ash", 2020, category=2),
        make_vote(3000, "Ash", 2021),
    ]
    small_batch = [large_batch[0], make_vote(1, "Bay", 2020), *new_key_votes]
    for name, votes in {"crowd": large_batch, "few": small_batch}.items():
        sources = Sources(spark, write_sources(viewers=viewers, votes=votes))
        star = load_delivery(store, sources, sources.read("votes"), name)

    assert fits_broadcast(sources.read("votes")) and not fits_broadcast(
        star.read(VIEWER_KEY_MAP)
    )
    new_keys = star.read(VIEWER_KEY_MAP).filter("viewer_sk > 3000")
    assert rows(new_keys) == [(2, 2, 3001), (3000, 1, 3002)]
    assert rows(star.read(REJECTED_VOTES)) == [(*large_batch[0], "repeated")] * 2
    assert star.read(FACT_VOTE).count() == 3002
