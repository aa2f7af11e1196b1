"""Tests comparing ratings, runoffs, voting rings and raked weights with brute-force results."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tallyhouse import jobs
from tallyhouse.models.strength import fit_bradley_terry
from tests import brute_force
from tests.compare import assert_close, rows
from tests.made_up import Vote


def test_strengths_match_brute_force(spark, any_dir):
    assert_close(
        rows(jobs.participant_strength(spark, any_dir)), brute_force.strengths(any_dir)
    )


def test_single_participant_has_strength_one(spark, write_sources):
    source_dir = write_sources(votes=[Vote(), Vote(viewer_id=2)])
    assert rows(jobs.participant_strength(spark, source_dir)) == [
        (2020, "Ash", 0.0, 1.0)
    ]


def test_bradley_terry_converges_with_skewed_win_counts():
    wins = np.array([[0, 1e12, 1e12], [0.5, 0, 1e9], [0.5, 0.5, 0]])
    strength = fit_bradley_terry(wins)
    expected_wins = (
        (wins + wins.T) * strength[:, None] / np.add.outer(strength, strength)
    )
    np.testing.assert_allclose(expected_wins.sum(axis=1), wins.sum(axis=1), rtol=1e-9)


def test_runoff_matches_brute_force(spark, any_dir):
    assert rows(jobs.instant_runoff(spark, any_dir)) == brute_force.runoff_places(
        any_dir
    )


def test_transfers_can_overturn_first_preferences(spark, write_sources):
    ballots = 4 * [{"Ash": 9}] + 3 * [{"Bay": 9}] + 2 * [{"Cyd": 9, "Dee": 7, "Bay": 5}]
    votes = [
        Vote(viewer, name, vote=score)
        for viewer, ballot in enumerate(ballots)
        for name, score in ballot.items()
    ]
    assert rows(jobs.instant_runoff(spark, write_sources(votes=votes))) == [
        (2020, "Ash", 2, 4),
        (2020, "Bay", 1, 5),
        (2020, "Cyd", 3, 2),
        (2020, "Dee", 4, 0),
    ]


def test_raked_weights_match_brute_force(spark, any_dir):
    assert_close(
        rows(jobs.rake_voter_weights(spark, any_dir)),
        brute_force.raked_weights(any_dir),
    )


def _make_cooccurring_votes(viewer_groups: list[list[int]]) -> list[Vote]:
    start = datetime(2020, 5, 1)
    return [
        Vote(viewer, received_at=start + timedelta(microseconds=index))
        for index, group in enumerate(viewer_groups)
        for viewer in group
    ]


def test_rings_match_brute_force(spark, any_dir):
    assert rows(jobs.voting_rings(spark, any_dir)) == brute_force.voting_rings(any_dir)


@pytest.mark.parametrize("seed", range(3))
def test_detects_rings_in_overlapping_viewer_groups(spark, write_sources, seed):
    rng = random.Random(seed)
    viewer_groups = [
        rng.sample(range(cluster * 20, cluster * 20 + 20), rng.choice([2, 2, 3, 6]))
        for cluster in range(60)
        for _ in range(rng.randrange(4, 20))
    ]
    source_dir = write_sources(votes=_make_cooccurring_votes(viewer_groups))
    expected = brute_force.voting_rings(source_dir)
    assert len({ring for _, ring, _ in expected}) > 50
    assert rows(jobs.voting_rings(spark, source_dir)) == expected


def test_single_cooccurrence_or_duplicate_rows_do_not_form_rings(spark, write_sources):
    groups = [[*range(3000), 1, 2], [1, 1], [2, 5000]]
    assert (
        rows(
            jobs.voting_rings(
                spark, write_sources(votes=_make_cooccurring_votes(groups))
            )
        )
        == []
    )


def test_large_clique_forms_single_ring(spark, write_sources):
    viewer_ids = list(range(20_000))
    result = jobs.voting_rings(
        spark, write_sources(votes=_make_cooccurring_votes([viewer_ids] * 3))
    )
    assert rows(result) == [(viewer, 0, len(viewer_ids)) for viewer in viewer_ids]
