"""Tests that views and selectors agree on an export's typed columns and its raw JSON lines."""

import pytest

from tallyhouse import jobs
from tallyhouse.documents.export import read_document_lines, read_documents
from tallyhouse.documents.fields import get_field_reader
from tallyhouse.sources.store import Store
from tests import made_up
from tests.compare import get_physical_plan, rows
from tests.made_up import make_vote

VOTES = [
    make_vote(1, "Ash", 2020, mode="Instagram"),
    make_vote(2, "Ash", 2020, score=0, mode=""),
    make_vote(1, "Bay", 2013, score=None, mode=None, category=2),
]


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory):
    tables = made_up.SMALL_CONTEST | {"votes": VOTES}
    source_dir = made_up.write(tmp_path_factory.mktemp("few"), tables)
    target = str(tmp_path_factory.mktemp("exported"))
    return jobs.query_exported_collection(spark, source_dir, target=target), Store(
        spark, target
    )


def test_queries_on_declared_fields_avoid_variant_parsing(exported):
    result, _ = exported
    assert "variant" not in get_physical_plan(
        result
    ) and "Scan json" in get_physical_plan(result)


@pytest.mark.parametrize(
    "name", ["_id", "timeSK", "vote", "cost", "vote_mode", "vote.x", "VOTE"]
)
def test_typed_columns_and_json_lines_return_same_results(exported, name):
    def query_field(docs):
        reader = get_field_reader(docs)
        values = [
            reader.value(name, dtype) for dtype in (None, "bigint", "string", "double")
        ]
        literals = (None, True, 0, 1, 5, 5.0, 0.5, 2**70, "5", "", "Instagram")
        predicates = [
            reader.is_truthy(name),
            *(reader.equals(name, value) for value in literals),
        ]
        match_flags = (predicate.eqNullSafe(True) for predicate in predicates)
        return rows(reader.objects(docs).select("doc_id", *values, *match_flags))

    release = exported[1].latest()
    result = query_field(read_documents(release))
    assert len(result) == len(VOTES) and result == query_field(
        read_document_lines(release)
    )
