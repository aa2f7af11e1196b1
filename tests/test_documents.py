"""Tests for document export, views, selectors and restore. Malformed bodies are synthetic."""

import gzip
import json
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse import jobs
from tallyhouse.documents.export import VOTE_DOCUMENTS
from tallyhouse.documents.restore import KEYLESS_DOCUMENTS, RESTORED_PARTICIPANTS
from tallyhouse.documents.scan import UNREADABLE_DOCUMENTS
from tallyhouse.documents.selectors import get_page_after
from tallyhouse.documents.views import YEAR_VIEW
from tallyhouse.plans.incremental import load_delivery
from tallyhouse.plans.reports import home_county_report, income_report
from tallyhouse.plans.star_schema import (
    DIM_PARTICIPANT,
    DIM_TIME,
    DIM_VIEWER,
    FACT_VOTE,
    IntegrityError,
)
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Sources
from tests.compare import get_physical_plan, rows
from tests.made_up import SMALL_VOTES


def _make_collection_rows(*documents: dict | str | None) -> list[tuple]:
    return [
        (f"{index:032x}", json.dumps(body) if isinstance(body, dict) else body)
        for index, body in enumerate(documents)
    ]


@pytest.fixture(scope="module")
def exported(spark, small_dir, tmp_path_factory):
    export_dir = str(tmp_path_factory.mktemp("export"))
    jobs.export_vote_documents(spark, small_dir, target=export_dir)
    return Store(spark, export_dir).latest()


def _read_exported_documents(release) -> list[dict]:
    (table_dir,) = release.paths(VOTE_DOCUMENTS)
    texts = (
        gzip.decompress(file.read_bytes())
        for file in Path(table_dir).glob("part-*.json.gz")
    )
    return [json.loads(line) for text in texts for line in text.splitlines()]


def test_exported_document_has_all_fields_including_nulls(exported):
    documents = _read_exported_documents(exported)
    assert len({document["_id"] for document in documents}) == len(documents) == 15
    assert {
        "_id": "2-3-7",
        "viewer_sk": 3,
        "viewer_age_group": "25-34",
        "viewer_county": "South",
        "viewer_category": "audience",
        "participant_sk": 2,
        "participant_name": "Bay",
        "participant_county": "South",
        "timeSK": 7,
        "edition_year": 2022,
        "vote_date": "2022-05-01",
        "vote": None,
        "cost": 1.0,
        "vote_mode": "TV",
    } in documents


def test_export_overwrites_previous_export(
    spark, small_dir, write_sources, store, target
):
    jobs.export_vote_documents(spark, small_dir, target=target)
    jobs.export_vote_documents(
        spark, write_sources(votes=SMALL_VOTES[:2]), target=target
    )
    assert len(_read_exported_documents(store.latest())) == 2


def test_star_schema_export_restore_round_trip(
    spark, exported, write_sources, store, target
):
    source_dir = write_sources(
        vote_docs=_make_collection_rows(*_read_exported_documents(exported))
    )
    jobs.restore_star_from_documents(spark, source_dir, target=target)
    restored = store.latest()
    # Cyd received no votes, so does not appear in any document.
    assert rows(restored.read(DIM_PARTICIPANT)) == [
        ("Ash", "North", 1),
        ("Bay", "South", 2),
    ]
    for table in (DIM_TIME, DIM_VIEWER, FACT_VOTE):
        actual, expected = (
            star.read(table).drop("received_at") for star in (restored, exported)
        )
        assert rows(actual) == rows(expected)
    for report in (home_county_report, income_report):
        assert rows(report(restored)) == rows(report(exported))

    sources = Sources(spark, source_dir)
    with pytest.raises(IntegrityError, match="no key maps"):
        load_delivery(store, sources, sources.read("votes"), "again")


def test_restore_resolves_conflicts_and_quarantines_keyless_documents(
    spark, write_sources, store, target
):
    keys = {"viewer_sk": 1, "participant_sk": 2, "timeSK": 3}
    docs = _make_collection_rows(
        keys | {"participant_name": "Asch", "vote": 4},
        keys | {"participant_name": "Ash", "vote": 5},
        keys | {"participant_name": "Ash", "vote": 6},
        keys | {"timeSK": "3"},
        None,
    )
    jobs.restore_star_from_documents(
        spark, write_sources(vote_docs=docs), target=target
    )
    assert rows(store.read(RESTORED_PARTICIPANTS)) == [("Ash", None, 2, 3, 2)]
    assert rows(store.read(FACT_VOTE).select("vote")) == [(4,)]
    assert rows(store.read(KEYLESS_DOCUMENTS)) == docs[3:]


def test_scan_quarantines_malformed_documents_as_raw_text(
    spark, write_sources, store, target
):
    docs = _make_collection_rows({}, None, "", "[]", '{"vote": 7, "vote_mode": "T')
    scanned = jobs.scan_documents(spark, write_sources(vote_docs=docs), target=target)
    assert [row[1] for row in rows(scanned)] == [True, False, False, False, False]
    assert rows(store.read(UNREADABLE_DOCUMENTS)) == docs[1:]


def test_view_stores_value_struct_and_prunes_partitions_by_key(
    spark, write_sources, store, target
):
    value = {"vote": 5, "vote_mode": "Phone", "participant_name": "Ash"}
    docs = _make_collection_rows(
        *(value | {"edition_year": year} for year in (2021, 2020, 0, None, "2021"))
    )
    result = jobs.view_by_key(spark, write_sources(vote_docs=docs), target=target)
    assert rows(result) == [(docs[0][0], 2021, 5, "Phone", "Ash")]
    assert (
        "= 2021)"
        in get_physical_plan(result).partition("PartitionFilters")[2].splitlines()[0]
    )
    expected_value = {"vote": 5, "Vote method": "Phone", "Participant name": "Ash"}
    view = {row.key: row.value.asDict() for row in store.read(YEAR_VIEW).collect()}
    assert view == {2020: expected_value, 2021: expected_value}


def test_selectors_and_fields_are_configurable(spark, write_sources):
    docs = _make_collection_rows(
        '{"cost": 2e-1, "participant_name": "A\\/B", "timeSK": 1}',
        {"cost": 0.2, "participant_name": "A/B", "timeSK": 2},
        {"cost": 0.5, "participant_name": "A/B", "timeSK": 3, "origin": {"app": "web"}},
    )
    source_dir = write_sources(vote_docs=docs)
    selector = {"cost": Decimal("0.20"), "participant_name": "A/B"}
    result = jobs.find_fields(spark, source_dir, selector=selector, fields=["time_sk"])
    assert rows(result) == [(1,), (2,)]
    assert rows(jobs.find_documents(spark, source_dir, selector={})) == docs
    assert (
        rows(jobs.find_documents(spark, source_dir, selector={"timeSK": 2}))
        == docs[1:2]
    )
    assert jobs.find_documents(spark, source_dir, selector={"timeSK": "2"}).isEmpty()
    id_selector = {"_id": docs[2][0]}
    result = jobs.find_fields(
        spark, source_dir, selector=id_selector, fields=["timeSK", "origin.app"]
    )
    assert rows(result) == [(3, '"web"')]
    with pytest.raises(TypeError, match="JSON scalar"):
        jobs.find_documents(spark, source_dir, selector={"edition_year": [2020]})


def test_bookmark_fetches_next_page(spark, messy_dir):
    pages = jobs.find_fields_paged(spark, messy_dir, page_size=10)
    bookmark = pages.filter("page_no = 2").first().bookmark
    third_page = get_page_after(jobs.find_documents(spark, messy_dir), bookmark, 10)
    assert rows(third_page.select("doc_id")) == rows(
        pages.filter("page_no = 3").select("doc_id")
    )
