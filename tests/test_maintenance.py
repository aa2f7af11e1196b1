"""Tests for staging tables, storage layouts, partial reloads and account changes."""

import os
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse import jobs
from tallyhouse.functions.tariff import PricingRule
from tallyhouse.maintenance import plain_sql
from tallyhouse.maintenance.layouts import VOTES_BY_EDITION
from tallyhouse.maintenance.reload import (
    PRICED_VOTES,
    replace_edition,
    store_priced_votes,
)
from tallyhouse.maintenance.staging import price_staged_votes
from tallyhouse.maintenance.viewer_changes import (
    VIEWER_ACCOUNTS,
    apply_changes,
    merge_changes,
    get_open_accounts,
    store_viewers,
)
from tallyhouse.sources.catalog import CatalogTable, build_table_name
from tallyhouse.sources.tables import Sources
from tests.compare import assert_matches_sql, get_physical_plan, rows
from tests.made_up import Vote, generate_messy_contest


def _uri_to_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_staging_rerun_starts_from_empty_table(spark, small_dir, target):
    name = build_table_name("staged", target)
    for _ in range(2):
        assert (
            jobs.evolve_staging_table(
                spark, small_dir, target=target, table=name
            ).count()
            == 15
        )


def test_pricing_is_idempotent_unless_tariff_changes(spark, small_dir, target):
    staged = CatalogTable(spark, build_table_name("staged", target), target)
    priced = rows(jobs.price_votes(spark, small_dir, target=target, table=staged.name))
    price_staged_votes(staged)
    assert rows(staged.read()) == priced
    price_staged_votes(
        staged,
        [PricingRule(Decimal("2.00"), modes=("SMS",)), PricingRule(Decimal("0.10"))],
    )
    assert rows(staged.read().agg(F.sum("cost"))) == [(Decimal("3.40"),)]


def test_relative_target_resolves_against_working_directory(spark, small_dir, target):
    priced = jobs.price_votes(spark, small_dir, target=os.path.relpath(target))
    assert priced.count() == 15
    assert all(
        _uri_to_path(file).is_relative_to(target) for file in priced.inputFiles()
    )


def test_update_modifies_only_matching_rows_and_drop_preserves_files(spark, target):
    table = CatalogTable(spark, build_table_name("staged", target), target)
    df = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "n int, s string")
    table.recreate(df.write)
    table.update("s", lit("z"), where=col("n") == 1)
    assert rows(table.read()) == [(1, "z"), (2, "b"), (None, "c")]
    files = table.read().inputFiles()
    table.drop()
    assert not spark.catalog.tableExists(table.name)
    assert all(_uri_to_path(file).exists() for file in files)


def test_managed_table_is_never_dropped(spark, small_dir):
    name = "precious"
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ValueError, match="not an external table"):
        jobs.price_votes(spark, small_dir, table=name)
    assert spark.table(name).count() == 3


def test_edition_layout_sorts_each_file_and_splits_a_hot_key(
    spark, messy_dir, as_if_large
):
    partitioned_votes = jobs.layout_by_edition(spark, messy_dir)
    files_with_hot_key = 0
    for file in partitioned_votes.inputFiles():
        arrow_table = pq.ParquetFile(_uri_to_path(file)).read(
            ["participant_name", "vote_date"]
        )
        keys = [tuple(row.values()) for row in arrow_table.to_pylist()]
        assert keys == sorted(
            keys, key=lambda key: [(value is not None, value) for value in key]
        )
        files_with_hot_key += ("Ash", date(2020, 5, 1)) in keys
    assert files_with_hot_key > 1
    plan = get_physical_plan(partitioned_votes.filter("edition_year = 2019"))
    assert "2019" in plan.partition("PartitionFilters")[2].splitlines()[0]


def test_dropping_edition_layout_preserves_source(spark, small_dir, store, target):
    jobs.layout_by_edition(spark, small_dir, target=target)
    store.drop(VOTES_BY_EDITION)
    assert store.latest().paths(VOTES_BY_EDITION) == []
    assert Sources(spark, small_dir).read("votes").count() == 15


def test_viewer_layout_joins_without_a_shuffle(spark, messy_dir, as_if_large, target):
    prefix = build_table_name("copy", target)
    for _ in range(2):
        jobs.layout_by_viewer(spark, messy_dir, target=target, prefix=prefix)
    votes = spark.table(f"{prefix}_votes")
    viewers = spark.table(f"{prefix}_viewers")
    assert_matches_sql(votes.drop("is_busy"), messy_dir, plain_sql.ALL_VOTES)
    assert rows(votes.filter("is_busy").select("viewer_id").distinct()) == [(3,)]
    assert "Exchange" not in get_physical_plan(votes.join(viewers, "viewer_id"))


def test_reload_overwrites_only_target_partition_and_is_idempotent(
    spark, small_dir, store
):
    votes = Sources(spark, small_dir).read("votes")
    store_priced_votes(store, votes)
    before = rows(store.read(PRICED_VOTES))
    files = set(store.read(PRICED_VOTES).inputFiles())
    for _ in range(2):
        replace_edition(store, votes, 2022)
        assert rows(store.read(PRICED_VOTES)) == before
    changed_files = files ^ set(store.read(PRICED_VOTES).inputFiles())
    assert changed_files and all("edition_year=2022" in file for file in changed_files)
    replace_edition(store, votes.limit(0), 2022)
    assert store.read(PRICED_VOTES).count() == 11


def test_small_merge_does_not_shuffle_unchanged_accounts(
    spark, write_sources, store, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    viewers = [(viewer, 1, 1) for viewer in range(20, 20_000)]
    source_dir = write_sources(
        viewers=viewers, viewer_changes=generate_messy_contest()["viewer_changes"]
    )
    sources = Sources(spark, source_dir)
    store_viewers(store, sources.read("viewers"))
    changes = sources.read("viewer_changes")
    plan = get_physical_plan(apply_changes(store.read(VIEWER_ACCOUNTS), changes))
    assert "BroadcastHashJoin LeftAnti" in plan
    merge_changes(store, changes)
    assert_matches_sql(get_open_accounts(store), source_dir, plain_sql.CURRENT_VIEWERS)


def test_history_collapses_noop_changes_and_excludes_closed_periods(
    spark, write_sources
):
    days = [datetime(2020, 1, day) for day in range(1, 6)]
    source_dir = write_sources(
        viewers=[(1, 1, 1)],
        viewer_changes=[
            (1, 1, days[0], False, 1, 1),
            (3, 1, days[1], False, 1, 2),
            (2, 1, days[1], False, 1, 9),
            (4, 1, days[2], True, None, None),
            (5, 1, days[3], True, 1, 2),
            (6, 1, days[4], False, 1, 2),
        ],
    )
    assert rows(jobs.viewer_history(spark, source_dir)) == [
        (1, days[1], days[2], 1, 2),
        (1, days[4], None, 1, 2),
        (1, None, days[1], 1, 1),
    ]


def test_county_is_resolved_as_of_start_of_vote_date(spark, write_sources):
    source_dir = write_sources(
        votes=[Vote(1), Vote(3)],
        viewer_changes=[
            (1, 1, datetime(2020, 5, 1), False, 1, 7),
            (2, 3, datetime(2020, 5, 1, microsecond=1), False, 1, 8),
        ],
    )
    votes_by_county = rows(jobs.votes_by_county_at_vote_time(spark, source_dir))
    assert votes_by_county == [(2020, 1, 1, 0), (2020, 7, 1, 1)]
