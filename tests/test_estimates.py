"""Tests that approximate aggregates stay within their error bounds and sampling is unbiased."""

from collections import Counter

import pytest

from tallyhouse import jobs
from tallyhouse.analytics.estimates import VOTER_SKETCHES
from tallyhouse.plans.plain_sql import COST
from tests.compare import rows, sql_rows
from tests.made_up import Vote

ELIGIBLE_VOTES_SQL = (
    "(FROM votes SEMI JOIN editions USING (edition_year) WHERE viewer_id IS NOT NULL)"
)


def test_approx_reach_is_within_tolerance_at_every_rollup_level(
    spark, any_dir, target, store
):
    exact = sql_rows(
        any_dir,
        f"""SELECT ['mode', 'edition', '', 'all'][grouping(edition_year, vote_mode) + 1] AS level,
                   edition_year, vote_mode, count(DISTINCT viewer_id)
            FROM {ELIGIBLE_VOTES_SQL} GROUP BY ROLLUP (edition_year, vote_mode)""",
    )
    estimated = rows(jobs.approx_voter_reach(spark, any_dir, target=target))
    assert len(estimated) == len(exact)
    expected = pytest.approx({row[:3]: row[3] for row in exact}, rel=0.05, abs=2)
    assert {row[:3]: row[3] for row in estimated} == expected
    assert all(len(row.sketch) < 17_000 for row in store.read(VOTER_SKETCHES).collect())


def test_spend_quantiles_are_observed_values_within_rank_error(spark, any_dir):
    spends = dict(
        sql_rows(
            any_dir,
            f"""SELECT edition_year, list(spend) FROM (
                    SELECT edition_year, viewer_id, sum({COST}) AS spend FROM votes
                    WHERE viewer_id IS NOT NULL AND {COST} > 0 GROUP BY ALL
                ) GROUP BY ALL""",
        )
    )
    result = rows(jobs.approx_spend_quantiles(spark, any_dir))
    assert [row[:2] for row in result] == [
        (y, p) for y in sorted(spends) for p in (50, 90, 99)
    ]
    for year, percentile, payers, spend in result:
        assert payers == len(spends[year])
        assert spend in spends[year]
        assert (
            sum(other < spend for other in spends[year])
            <= payers * (percentile + 0.5) / 100
        )
        assert (
            sum(other <= spend for other in spends[year])
            >= payers * (percentile - 0.5) / 100
        )


def _assert_heavy_voters_found(spark, source_dir):
    exact = sql_rows(
        source_dir,
        f"""SELECT edition_year, viewer_id, count(*) AS own,
                   (sum(count(*)) OVER (PARTITION BY edition_year))::BIGINT AS total
            FROM {ELIGIBLE_VOTES_SQL} GROUP BY edition_year, viewer_id""",
    )
    actual = {
        row[:2]: row[2:] for row in rows(jobs.approx_heavy_voters(spark, source_dir))
    }
    for year, viewer, count, total in exact:
        if (year, viewer) in actual:
            assert count >= 0.0005 * total
            assert actual.pop((year, viewer)) == (
                pytest.approx(count, abs=0.0005 * total),
                total,
            )
        else:
            assert count < 0.001 * total
    assert not actual


def test_heavy_voters(spark, any_dir):
    _assert_heavy_voters_found(spark, any_dir)


def test_heavy_voters_when_cardinality_exceeds_sketch_capacity(spark, write_sources):
    heavy = [
        Vote(-count) for count in (45, 52, 75, 104, 110, 900) for _ in range(count)
    ]
    long_tail = [Vote(viewer) for viewer in range(100_000)]
    _assert_heavy_voters_found(
        spark, write_sources(votes=heavy[::2] + long_tail + heavy[1::2])
    )


def test_sample_has_expected_size_rows_and_weights(spark, any_dir):
    population = sql_rows(any_dir, "FROM votes SEMI JOIN editions USING (edition_year)")
    sizes = Counter(row[2] for row in population)
    sample = rows(jobs.audit_sample(spark, any_dir))
    assert Counter(row[2] for row in sample) == {
        year: min(n, 200) for year, n in sizes.items()
    }
    assert Counter(row[:-1] for row in sample) <= Counter(population)
    assert all(row[-1] == sizes[row[2]] / min(sizes[row[2]], 200) for row in sample)


def test_sample_draws_duplicates_independently_and_is_deterministic(
    spark, write_sources, settings
):
    duplicates = [Vote(vote_mode="Phone")] * 5000
    source_dir = write_sources(
        votes=duplicates + [Vote(viewer) for viewer in range(5000)]
    )
    sample = rows(jobs.audit_sample(spark, source_dir))
    assert 70 <= sum(row[5] == "Phone" for row in sample) <= 130
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.files.maxPartitionBytes": "2000",
        }
    )
    assert rows(jobs.audit_sample(spark, source_dir)) == sample
    assert rows(jobs.audit_sample(spark, source_dir, seed=1)) != sample
