"""Tests for applying corrections and erasing accounts in a persisted warehouse."""

from datetime import datetime
from pathlib import Path

import pytest

from tallyhouse import cli, jobs
from tallyhouse.documents.defined_views import fetch_view_rows
from tallyhouse.documents.export import VOTE_DOCUMENTS
from tallyhouse.documents.views import YEAR_VIEW
from tallyhouse.maintenance.erasure import erase_accounts
from tallyhouse.operators import joins
from tallyhouse.plans.corrections import apply_corrections
from tallyhouse.plans.facts import denormalize, with_natural_keys
from tallyhouse.plans.incremental import load_delivery
from tallyhouse.plans.rebuild import STAR_TABLES, publish_star, write_star
from tallyhouse.plans.reports import age_and_county_report
from tallyhouse.plans.star_schema import (
    DIM_PARTICIPANT,
    DIM_VIEWER,
    FACT_KEY,
    FACT_VOTE,
    KEY_MAPS,
    REJECTED_VOTES,
    VIEWER_KEY_MAP,
    IntegrityError,
)
from tallyhouse.schemas import VOTE_KEY, VOTES
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Sources
from tests.compare import get_physical_plan, rows
from tests.made_up import SMALL_VOTES, make_vote

# Viewer 3 (highest surrogate key) closes their account. Viewer 1 closes and reopens theirs.
DELETE_CHANGES = [
    (1, 3, datetime(2024, 1, 1), True, None, None),
    (2, 1, datetime(2024, 1, 1), True, None, None),
    (3, 1, datetime(2024, 1, 1), False, 1, 1),
]


def _collect_table_rows(
    release, tables=(*STAR_TABLES, *KEY_MAPS)
) -> dict[str, list[tuple]]:
    return {table.name: rows(release.read(table)) for table in tables}


def test_corrections_match_rebuild_preserve_keys_and_are_idempotent(
    spark, messy_dir, store, target
):
    def collect_key_mapping(star) -> dict[tuple, tuple]:
        facts = with_natural_keys(star, star.read(FACT_VOTE)).select(
            *VOTE_KEY, *FACT_KEY
        )
        return {row[:4]: row[4:] for row in rows(facts)}

    def collect_without_keys(star) -> list[list[tuple]]:
        tables = [*map(star.read, STAR_TABLES), denormalize(star, star.read(FACT_VOTE))]
        return [rows(table.drop(*FACT_KEY)) for table in tables]

    sources = Sources(spark, messy_dir, corrected=True)
    with Store(spark).draft() as rebuilt:
        write_star(rebuilt, sources, sources.read("votes"))
    before = collect_key_mapping(publish_star(spark, messy_dir, target))
    apply_corrections(store, sources)
    corrected = store.latest()
    after = collect_key_mapping(store.latest())

    assert collect_without_keys(corrected) == collect_without_keys(rebuilt)
    assert before.keys() - after.keys() and after.keys() - before.keys()
    assert all(before[key] == after[key] for key in before.keys() & after.keys())
    assert all(changes.isEmpty() for changes in apply_corrections(store, sources))
    assert _collect_table_rows(store.latest()) == _collect_table_rows(corrected)


def test_reports_and_later_loads_reflect_corrections(
    spark, write_sources, store, target
):
    source_dir = write_sources(
        viewer_corrections=[(1, 1, 2, 2), (2, 3, 2, 2)],
        participant_corrections=[(1, "Ash", 2)],
    )
    jobs.build_vote_summary(spark, source_dir, target=target)
    cli.main(["correct", target, "--sources", source_dir])
    report = age_and_county_report(store.latest())
    assert {row.viewer_county for row in report.collect()} == {"South"}

    delivery = spark.createDataFrame([make_vote(1, "Ash", 2023)], VOTES).coalesce(1)
    star = load_delivery(store, Sources(spark, source_dir), delivery, "monday")
    assert rows(star.read(DIM_PARTICIPANT))[:2] == [
        ("Ash", "South", 1),
        ("Bay", "South", 2),
    ]
    assert star.read(FACT_VOTE).count() == 16


def test_erasure_removes_all_copies_and_never_reuses_keys(
    spark, write_sources, store, target
):
    rejects = [make_vote(3, "Dee", 2020), make_vote(None, "Ash", 2020)]
    source_dir = write_sources(
        votes=SMALL_VOTES + rejects, viewer_changes=DELETE_CHANGES
    )
    jobs.erase_closed_accounts(spark, source_dir, target=target)
    tables = (*STAR_TABLES, *KEY_MAPS, VOTE_DOCUMENTS, YEAR_VIEW)
    remaining = _collect_table_rows(store.latest(), tables)

    assert remaining[VIEWER_KEY_MAP.name] == [
        (1, 1, 1),
        (1, 2, 2),
        (2, 1, 3),
        (2, 3, 4),
    ]
    assert remaining[REJECTED_VOTES.name] == [(*rejects[1], "viewer")]
    assert len(remaining[DIM_VIEWER.name]) == 4
    assert {
        len(remaining[table.name]) for table in (FACT_VOTE, VOTE_DOCUMENTS, YEAR_VIEW)
    } == {11}
    active_paths = [
        Path(path) for table in tables for path in store.latest().paths(table)
    ]
    assert all(
        any(map(file.is_relative_to, active_paths))
        for file in Path(target).rglob("part-*")
    )

    with pytest.warns(UserWarning, match="clear these earlier folders"):
        cli.main(["erase", target, "--sources", source_dir])
    assert _collect_table_rows(store.latest(), tables) == remaining and all(
        path.exists() for path in active_paths
    )
    new_viewer_votes = spark.createDataFrame(
        [make_vote(4, "Ash", 2023)], VOTES
    ).coalesce(1)
    star = load_delivery(store, Sources(spark, source_dir), new_viewer_votes, "monday")
    assert rows(star.read(VIEWER_KEY_MAP))[-1] == (4, 1, 6)


def test_erasure_updates_defined_views_and_rejects_stale_export(
    spark, small_dir, store, target
):
    account = spark.range(3, 4).toDF("viewer_id")
    jobs.query_exported_collection(spark, small_dir, target=target)
    assert fetch_view_rows(store.latest(), "exported_by_mode", "Instagram").count() == 3
    with pytest.warns(UserWarning):
        erase_accounts(store, account)
    assert fetch_view_rows(store.latest(), "exported_by_mode", "Instagram").count() == 1

    publish_star(spark, small_dir, target)
    with pytest.raises(IntegrityError, match="export it again"):
        erase_accounts(store, account)


def test_erasure_does_not_scan_json_for_join_sizing(
    spark, messy_dir, as_if_large, monkeypatch
):
    plans, original_measured = [], joins.measured

    def capture_plan(keys):
        plans.append(get_physical_plan(keys))
        return original_measured(keys)

    monkeypatch.setattr(joins, "measured", capture_plan)
    jobs.erase_closed_accounts(spark, messy_dir)
    assert plans and not any("Scan json" in plan for plan in plans)
