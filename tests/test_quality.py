"""Tests for column profiling, quarantine summaries and repairs against hand-computed results."""

import re
from decimal import Decimal

from tallyhouse import jobs
from tallyhouse.quality import profile as profiling
from tallyhouse.schemas import VOTES
from tests.compare import get_physical_plan, rows
from tests.made_up import make_vote

# One valid vote, a duplicate pair, a misspelt name, an unknown viewer and a jury vote for an
# unknown participant.
FAULTY_VOTES = [
    make_vote(1, "Ash", 2020),
    *[make_vote(2, "Ash", 2020, mode="Facebook")] * 2,
    make_vote(3, "ASH ", 2020),
    make_vote(99, "Bay", 2020),
    make_vote(1, "Nobody", 2013, category=2),
]


def test_empty_table_profile_has_zero_counts(spark, write_sources):
    source_dir = write_sources(
        votes=[], counties=[(1, "b"), (2, "a"), (3, "b"), (4, "a"), (5, None)]
    )
    profile_df = jobs.profile_source_columns(
        spark, source_dir, tables=["counties", "votes"]
    )
    assert rows(profile_df) == [
        ("counties", "county_id", 5, 0, 5, "1", 1),
        ("counties", "county_name", 5, 1, 2, "a", 2),
        *(("votes", column, 0, 0, 0, None, None) for column in sorted(VOTES.names)),
    ]


def test_quarantine_summary_reports_losses_by_reason(spark, write_sources):
    assert rows(jobs.quarantine_summary(spark, write_sources(votes=FAULTY_VOTES))) == [
        (2013, "participant", 1, Decimal("0.00"), 1.0),
        (2020, "participant", 1, Decimal("1.00"), 0.2),
        (2020, "repeated", 2, Decimal("1.00"), 0.4),
        (2020, "viewer", 1, Decimal("1.00"), 0.2),
    ]


def test_repair_deduplicates_votes_and_fixes_misspelt_name(spark, write_sources):
    outcomes_df = jobs.rebuild_star_repaired(spark, write_sources(votes=FAULTY_VOTES))
    columns = ("edition_year", "vote_rows", "dropped_copies", "rejected", "loaded")
    assert rows(outcomes_df.select(*columns)) == [
        (2013, 1, 0, 1, 0),
        (2020, 5, 1, 1, 3),
    ]


def test_high_cardinality_column_is_repartitioned_before_counting(
    spark, messy_dir, monkeypatch
):
    expected = rows(jobs.profile_source_columns(spark, messy_dir, tables=["votes"]))
    monkeypatch.setattr(profiling, "FEW_VALUES", 10)
    profile_df = jobs.profile_source_columns(spark, messy_dir, tables=["votes"])
    assert re.search(
        r"hashpartitioning\(received_at#.*REPARTITION_BY_NUM",
        get_physical_plan(profile_df),
    )
    assert rows(profile_df) == expected
