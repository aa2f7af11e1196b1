"""Tests for collation-based and fuzzy matching of participant names."""

import random

import pytest

from tallyhouse import jobs
from tallyhouse.operators.edit_distance import find_fuzzy_matches
from tests import brute_force
from tests.compare import sort_rows, rows
from tests.made_up import Vote


def test_collated_matches_agree_with_brute_force(spark, any_dir):
    assert rows(
        jobs.match_names_collated(spark, any_dir)
    ) == brute_force.collated_matches(any_dir)


def test_only_case_accents_and_trailing_spaces_are_ignored(spark, write_sources):
    matching = ["ÉIRE", "Éire", "eire  "]
    non_matching = [" Éire", "Éire\t", "Éire ", "Strasse", "Soren"]
    source_dir = write_sources(
        participants=[
            ("Éire", 1),
            ("Straße", 1),
            ("Søren", 1),
            ("Twin", 1),
            ("twin", None),
        ],
        votes=[
            Vote(participant_name=name)
            for name in [*matching, *non_matching, "TWIN", None]
        ],
    )
    assert rows(jobs.match_names_collated(spark, source_dir)) == sort_rows(
        [
            *((name, 1, 1, "Éire") for name in matching),
            *((name, 1, 0, None) for name in non_matching),
            ("TWIN", 1, 2, None),
        ]
    )


def test_suggestions_agree_with_brute_force(spark, any_dir):
    suggested = rows(jobs.suggest_participant_names(spark, any_dir))
    assert suggested == brute_force.name_suggestions(any_dir)


@pytest.mark.parametrize("max_distance", [0, 1, 3])
def test_fuzzy_join_finds_all_pairs_within_max_distance(spark, max_distance):
    rng = random.Random(max_distance)
    probes, known = (
        {"".join(rng.choices("ab é🎸", k=rng.randrange(12))) for _ in range(250)}
        for _ in range(2)
    )
    distances = ((a, b, brute_force.edit_distance(a, b)) for a in probes for b in known)
    matches = find_fuzzy_matches(
        spark.createDataFrame([(text,) for text in probes], "probe string"),
        spark.createDataFrame([(text,) for text in known], "known string"),
        max_distance,
    )
    assert rows(matches) == sort_rows(
        row for row in distances if row[2] <= max_distance
    )
