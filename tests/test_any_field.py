"""Tests for selectors and views on undeclared fields and on the exported collection."""

import json
from decimal import Decimal

import pytest

from tallyhouse import cli, jobs
from tallyhouse.documents.defined_views import View, fetch_view_rows
from tallyhouse.documents.export import VOTE_DOCUMENTS
from tallyhouse.documents.views import read_year_view
from tallyhouse.sources.store import NotPublished, Store
from tallyhouse.streaming.documents import start_view_refresh
from tallyhouse.streaming.inbox import Inbox
from tests.compare import get_physical_plan, rows
from tests.test_json_fields import INVALID_BODIES, JSON_VALUES

JSON_LITERALS = [
    *JSON_VALUES,
    "0.0",
    "-0.0",
    "0e5",
    "100",
    "100.00",
    "0.001",
    "9223372036854775806",
]


@pytest.fixture
def every_value(write_sources) -> str:
    """Write one document per JSON literal, using the literal as its ID, plus invalid documents."""
    docs = [
        (literal, f'{{"x": {literal}, "in": {{"x": {literal}}}, "_id": 1}}')
        for literal in JSON_LITERALS
    ]
    invalid_docs = [(f"broken {n}", body) for n, body in enumerate(INVALID_BODIES)]
    return write_sources(vote_docs=[*docs, ("lacking", '{"in": 7}'), *invalid_docs])


def _get_normalized_type(value: object) -> type:
    return Decimal if type(value) is int else type(value)


def test_selectors_compare_json_types_and_values(spark, every_value):
    parsed_values = {
        literal: json.loads(literal, parse_float=Decimal) for literal in JSON_LITERALS
    }
    filter_values = [
        None,
        True,
        False,
        0,
        7,
        100,
        Decimal("7.5"),
        2**63 - 1,
        "7",
        "",
        "true",
        "TV",
    ]
    selectors = {
        f"{path} {v!r}": {path: v} for path in ("x", "in.x") for v in filter_values
    }
    expected = [
        (name, literal)
        for name, selector in selectors.items()
        for value in selector.values()
        for literal, parsed_value in parsed_values.items()
        if _get_normalized_type(parsed_value) == _get_normalized_type(value)
        and parsed_value == value
    ]
    selectors |= {
        "id": {"_id": "lacking"},
        "no object": {"_id": "broken 3"},
        "in body": {"_id": 1},
    }
    matched_df = jobs.select_on_any_field(
        spark, every_value, selectors=selectors, fields={}
    )
    assert rows(matched_df) == sorted([*expected, ("id", "lacking")])


def test_view_guard_excludes_only_falsy_values(spark, every_value):
    view = {"name": "any", "guard": "x", "key": "vote", "values": ["_id"]}
    view_df = jobs.build_defined_views(spark, every_value, views=[view])
    excluded_literals = set(JSON_LITERALS).symmetric_difference(
        row.doc_id for row in view_df.collect()
    )
    assert excluded_literals == {"null", "false", '""', "0", "-0", "0.0", "-0.0", "0e5"}


def test_view_is_replaced_independently_and_fetched_by_key(
    spark, write_sources, store, target, capsys
):
    bodies = {
        "a": {"ok": 1, "tag": "x", "n": 5},
        "b": {"ok": 1, "tag": 3, "n": "5"},
        "c": {"n": 6},
    }
    source_dir = write_sources(
        vote_docs=[(doc_id, json.dumps(body)) for doc_id, body in bodies.items()]
    )
    tags_view = View(
        "tags", "ok", "tag", {"The count": "n"}, types={"tag": "string", "n": "int"}
    )
    original_view = View("n", "ok", "n", ["n"])
    jobs.build_defined_views(
        spark, source_dir, target=target, views=[tags_view, original_view]
    )
    tags_paths = store.latest().paths(tags_view.table)
    updated_view = View("n", "n", "n", ["tag"], types={"n": "bigint"})
    jobs.build_defined_views(spark, source_dir, target=target, views=[updated_view])

    release = store.latest()
    assert release.paths(tags_view.table) == tags_paths
    assert rows(matched_df := fetch_view_rows(release, "tags", "x")) == [
        ("a", "x", (5,))
    ]
    assert (
        "bucket"
        in get_physical_plan(matched_df)
        .partition("PartitionFilters")[2]
        .splitlines()[0]
    )
    assert rows(fetch_view_rows(release, "tags", None)) == [("b", None, (None,))]
    assert rows(fetch_view_rows(release, "n", 6)) == [("c", 6, (None,))]
    cli.main(["fetch", target, "n", "5"])
    assert '{"x"}' in capsys.readouterr().out
    with pytest.raises(NotPublished, match="no view other"):
        fetch_view_rows(release, "other", 1)


def test_all_document_jobs_can_read_exported_collection(
    spark, small_dir, store, target
):
    selectors = {"day": {"timeSK": 6}, "id": {"_id": "2-3-7"}}
    result_df = jobs.query_exported_collection(
        spark, small_dir, target=target, key="SMS", selectors=selectors
    )
    assert rows(result_df) == [
        ("day", "1-5-6", 6, "Ash", "2021-05-01", 5, "Phone"),
        ("id", "2-3-7", 7, "Bay", "2022-05-01", None, "TV"),
        ("view", "1-3-4", 4, "Ash", "2019-05-01", 1, "SMS"),
    ]
    assert rows(jobs.find_fields(spark, small_dir, exported=target)) == [(4, 3)]
    by_key_df = jobs.view_by_key(spark, small_dir, exported=target)
    assert rows(by_key_df) == [("1-5-6", 2021, 5, "Phone", "Ash")]

    streaming_store, (export_path,) = Store(spark), store.latest().paths(VOTE_DOCUMENTS)
    start_view_refresh(
        streaming_store, Inbox(export_path, format="text")
    ).awaitTermination()
    assert rows(read_year_view(streaming_store.latest(), 2021)) == rows(by_key_df)
