"""Tests for the cost of building the year view during a warehouse run."""

from tallyhouse import jobs
from tallyhouse.documents.views import YEAR_VIEW
from tallyhouse.sources.store import Draft
from tests.compare import get_physical_plan


def test_view_is_parsed_in_arrow_batches_and_written_without_sort(
    spark, small_dir, monkeypatch
):
    captured_writes = []
    original_append = Draft.append

    def spy_append(draft, table, df):
        if table is YEAR_VIEW:
            captured_writes.append(
                (
                    get_physical_plan(df),
                    spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"),
                )
            )
        return original_append(draft, table, df)

    monkeypatch.setattr(Draft, "append", spy_append)
    assert dict(jobs.run_warehouse(spark, small_dir).collect())["view"] == 1
    ((plan, max_concurrent_writers),) = captured_writes
    assert "MapInArrow" in plan and "viewer_county" not in plan
    assert int(max_concurrent_writers) > 0
