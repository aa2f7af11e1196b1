"""Tests for star schema loads and reports, using fifteen votes with hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count, count_if, lit, spark_partition_id

from tallyhouse import jobs
from tallyhouse.plans.facts import with_natural_keys
from tallyhouse.plans.rebuild import publish_star, write_star
from tallyhouse.plans.reports import (
    age_and_county_report,
    home_county_report,
    income_report,
)
from tallyhouse.plans.screening import Lookups, validate_votes
from tallyhouse.plans.star_schema import (
    DIM_PARTICIPANT,
    DIM_TIME,
    DIM_VIEWER,
    FACT_VOTE,
    REJECTED_VOTES,
    VIEWER_KEY_MAP,
    IntegrityError,
    find_constraint_violations,
)
from tallyhouse.plans.strict import INVALID_VOTES
from tallyhouse.quality.repair import ACCEPTED_VOTES
from tallyhouse.schemas import VOTE_KEY
from tallyhouse.sources.tables import Sources
from tests.compare import assert_matches_sql, sort_rows, get_physical_plan, rows
from tests.made_up import SMALL_CONTEST, SMALL_VOTES, make_vote


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return publish_star(spark, small_dir)


def test_dim_participant_requires_county_but_not_votes(star):
    expected = [("Ash", "North", 1), ("Bay", "South", 2), ("Cyd", "South", 3)]
    assert rows(star.read(DIM_PARTICIPANT)) == expected


def test_dim_time_surrogate_keys_follow_date_order(star):
    years = (2013, 2015, 2016, 2019, 2020, 2021, 2022, 2023)
    expected = [
        (year, date(year, 5, 1), key) for key, year in enumerate(years, start=1)
    ]
    assert rows(star.read(DIM_TIME)) == expected


def test_each_viewer_and_category_gets_own_key_despite_identical_attributes(star):
    expected_keys = [(1, 1, 1), (1, 2, 2), (2, 1, 3), (2, 3, 4), (3, 1, 5)]
    assert rows(star.read(VIEWER_KEY_MAP)) == expected_keys
    assert rows(star.read(DIM_VIEWER)) == [
        (1, "18-24", "North", "audience"),
        (2, "18-24", "North", "experts jury"),
        (3, "25-34", "South", "audience"),
        (4, "25-34", "South", None),
        (5, "18-24", "North", "audience"),
    ]


def test_vote_cost_for_every_tariff_rule_and_boundary(star):
    prices_in_cents = [
        20,
        0,
        50,
        20,
        50,
        100,
        None,
        50,
        100,
        100,
        50,
        0,
        100,
        100,
        None,
    ]
    expected = [
        (*(getattr(row, column) for column in VOTE_KEY), price)
        for row, price in zip(SMALL_VOTES, prices_in_cents, strict=True)
    ]
    facts_df = with_natural_keys(star, star.read(FACT_VOTE))
    assert rows(facts_df.select(*VOTE_KEY, col("cost") * 100)) == sort_rows(expected)


def test_votes_are_counted_not_summed(star):
    report = rows(age_and_county_report(star))
    assert (len(report), sum(row[-1] for row in report)) == (11, 14)


def test_home_county_report_counts_jury_votes_separately(star):
    assert rows(home_county_report(star)) == [
        ("Ash", "North", 2, 1),
        ("Bay", "South", 0, 0),
    ]


def test_income_report_includes_free_and_unpriced_groups(star):
    audience_rows = [
        (2013, "North", "audience", Decimal("0.20")),
        (2013, "South", "audience", Decimal("0.50")),
        (2019, "North", "audience", Decimal("1.00")),
        (2019, "South", "audience", None),
    ]
    assert rows(income_report(star)) == sort_rows(
        [*audience_rows, (2013, "North", "experts jury", 0)]
    )
    assert rows(income_report(star, audience_only=True)) == audience_rows


@pytest.mark.parametrize(
    ("report", "year"), [(home_county_report, 2022), (income_report, 2019)]
)
def test_reports_prune_partitions_by_edition(star, report, year):
    filters = [
        line
        for line in get_physical_plan(report(star)).splitlines()
        if "PartitionFilters" in line
    ]
    assert filters and all(str(year) in line for line in filters)


def test_rejected_votes_retain_source_values_and_all_reasons(spark, write_sources):
    rejected = [
        (make_vote(1, "Dee", 2020), "participant"),
        (make_vote(1, "Cyd", 2020), "participant"),
        (make_vote(1, "Ash", 2020, vote_date=None), "time"),
        (make_vote(1, "Ash", 2017), "time"),
        (make_vote(2, "Ash", 2018, vote_date=date(2017, 5, 1)), "time"),
        (make_vote(99, "Ash", 2020), "viewer"),
        (make_vote(1, "Ash", 2020, category=None), "viewer"),
        (make_vote(4, "Ash", 2020), "repeated"),
        (make_vote(4, "Ash", 2020, mode="Set-top box"), "repeated,mode"),
        (make_vote(None, None, 2030), "participant,time,viewer"),
    ]
    source_dir = write_sources(
        votes=SMALL_VOTES + [row for row, _ in rejected],
        participants=[*SMALL_CONTEST["participants"], ("Cyd", 1)],
    )
    star = publish_star(spark, source_dir)
    assert star.read(FACT_VOTE).count() == len(SMALL_VOTES)
    assert rows(star.read(REJECTED_VOTES)) == sort_rows(
        (*row, reasons) for row, reasons in rejected
    )


def test_fact_edition_comes_from_vote_date_and_cost_from_source_year(
    spark, write_sources
):
    mismatched_vote = make_vote(3, "Cyd", 2030, vote_date=date(2013, 5, 1))
    facts_df = jobs.load_fact_vote(
        spark, write_sources(votes=[*SMALL_VOTES, mismatched_vote])
    )
    loaded_df = facts_df.filter("participant_name = 'Cyd'").select(
        "edition_year", "cost"
    )
    assert rows(loaded_df) == [(2013, None)]


def test_rebuild_replaces_existing_star(spark, small_dir, write_sources, target):
    jobs.rebuild_star(spark, write_sources(votes=SMALL_VOTES * 2), target=target)
    assert dict(jobs.rebuild_star(spark, small_dir, target=target).collect()) == {
        "dim_participant": 3,
        "dim_time": 8,
        "dim_viewer": 5,
        "fact_vote": 15,
        "rejected_votes": 0,
    }


def test_detects_primary_and_foreign_key_violations(star):
    facts_df = star.read(FACT_VOTE)
    first_edition_df = facts_df.filter("edition_year = 2013")
    invalid_df = facts_df.union(first_edition_df).replace(5, 99, "viewer_sk")
    assert find_constraint_violations(star, invalid_df) == {
        "fact_vote primary key": 6,
        "foreign key viewer_sk": 4,
    }


@pytest.mark.parametrize(
    "load", [jobs.load_dim_participant, jobs.load_dim_time, jobs.load_dim_viewer]
)
def test_dimension_keys_are_not_reassigned_when_facts_exist(
    spark, star, messy_dir, load
):
    with pytest.raises(IntegrityError, match="rebuild the whole star"):
        load(spark, messy_dir, target=star.root.path)


def test_star_with_key_violation_is_not_published(
    spark, write_sources, store, target, monkeypatch
):
    monkeypatch.setattr("tallyhouse.plans.facts.is_accepted", lambda: lit(True))
    with pytest.raises(IntegrityError, match="fact_vote primary key"):
        publish_star(spark, write_sources(votes=SMALL_VOTES * 2), target)
    assert store.latest().number == 0


def test_strict_rebuild_publishes_only_valid_sources(
    spark, small_dir, write_sources, store, target
):
    clean_checks = jobs.rebuild_star_strict(spark, small_dir, target=target).collect()
    assert [(row.violations, row.published) for row in clean_checks] == [(0, True)] * 9
    published_paths = store.latest().paths(FACT_VOTE)
    assert store.read(FACT_VOTE).count() == 15

    dirty_dir = write_sources(votes=[*SMALL_VOTES, make_vote(4, "Dee", 2020)])
    dirty_checks_df = jobs.rebuild_star_strict(spark, dirty_dir, target=target)
    assert rows(dirty_checks_df.filter("violations > 0 OR published")) == [
        ("participant_missing", 1, False)
    ]
    assert store.latest().paths(FACT_VOTE) == published_paths
    assert rows(store.read(INVALID_VOTES)) == [
        (*make_vote(4, "Dee", 2020), "participant_missing")
    ]


def test_accepted_and_quarantined_votes_reconcile_with_source(
    spark, messy_dir, store, target
):
    quarantined_df = jobs.quarantine_votes(spark, messy_dir, target=target).drop(
        "reasons"
    )
    assert_matches_sql(
        store.read(ACCEPTED_VOTES).union(quarantined_df),
        messy_dir,
        "SELECT * FROM votes",
    )


def test_load_with_hot_keys_scans_votes_three_times(
    spark, messy_dir, store, as_if_large
):
    sources = Sources(spark, messy_dir)
    rows_read = spark.sparkContext.accumulator(0)
    votes_df = sources.read("votes")

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with store.draft() as draft:
        write_star(draft, sources, votes_df.mapInArrow(count_rows, votes_df.schema))
    assert rows_read.value == 3 * votes_df.count()
    reject_files = store.read(REJECTED_VOTES).inputFiles()
    assert (
        len({Path(file).parent for file in reject_files}) == 1
        and len(reject_files) <= 8
    )


def _count_vote_shuffles(df) -> int:
    plan_nodes = get_physical_plan(df).split("\n\n")
    return sum(") Exchange" in node and "received_at" in node for node in plan_nodes)


def test_validation_without_hot_keys_shuffles_votes_once(spark, sample_dir, scratch):
    sources = Sources(spark, sample_dir)
    votes_df = sources.read("votes")
    lookups = Lookups.of_sources(sources, votes_df, scratch)
    assert (
        lookups.hot.viewers.isEmpty()
        and _count_vote_shuffles(validate_votes(votes_df, lookups)) == 1
    )


def test_validation_with_hot_keys_shuffles_votes_once_without_skew(
    spark, write_sources, scratch, as_if_large, settings
):
    settings({"spark.sql.shuffle.partitions": "32"})
    days = (date(2000, 1, 1) + timedelta(days=n // 2) for n in range(4000))
    hot_viewer_votes = [make_vote(2, "Ash", 2020, vote_date=day) for day in days]
    hot_key_votes = [make_vote(1, "Ash", 2020, score) for score in range(4000)]
    null_viewer_votes = [make_vote(None, "Ash", 2020, score) for score in range(4000)]
    sources = Sources(
        spark, write_sources(votes=hot_viewer_votes + hot_key_votes + null_viewer_votes)
    )
    votes_df = sources.read("votes")
    validated_df = validate_votes(
        votes_df, Lookups.of_sources(sources, votes_df, scratch)
    )

    assert _count_vote_shuffles(validated_df) == 1
    partition_stats_df = validated_df.groupBy(spark_partition_id()).agg(
        count("*"), count_if("is_repeated")
    )
    _, sizes, duplicate_counts = zip(*partition_stats_df.collect())
    assert max(sizes) < 0.1 * 12_000 and sum(duplicate_counts) == 8000
