"""Tests that streaming output is independent of arrival order, batch size and crashes."""

import json
import os
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import jobs
from tallyhouse.documents.views import read_year_view
from tallyhouse.schemas import VOTES
from tallyhouse.sources.files import Location
from tallyhouse.sources.store import Release, Table, partition_in
from tallyhouse.sources.tables import Sources
from tallyhouse.streaming import plain_sql
from tallyhouse.streaming.bursts import (
    ACTIVITY_SPANS,
    BURST_FRAGMENTS,
    VOTE_BURSTS,
    start_vote_bursts,
)
from tallyhouse.streaming.documents import start_view_refresh
from tallyhouse.streaming.inbox import Inbox, start_inbox_stream
from tallyhouse.streaming.ingest import (
    INGESTED_VOTES,
    UNMATCHED_VOTES,
    start_vote_ingest,
)
from tallyhouse.streaming.tally import COUNTED_VOTES, LIVE_TALLY, start_live_tally
from tallyhouse.streaming.traffic import VOTE_TRAFFIC, start_vote_traffic
from tests.compare import assert_matches_sql, sort_rows, rows
from tests.made_up import SMALL_VOTES, Vote, write_file

VOTES_COPY = Table("copy", VOTES)


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    (tmp_path / "inbox").mkdir()
    return Inbox(str(tmp_path / "inbox"))


def _write_to_inbox(inbox: Inbox, votes: list[Vote]) -> None:
    file_index = len(list(Path(inbox.path).iterdir()))
    write_file(Path(inbox.path, f"{file_index}.parquet"), "votes", votes)


def test_out_of_order_micro_batches_match_batch_sql(spark, messy_dir, store):
    sources = Sources(spark, messy_dir)
    unordered_inbox = Inbox(sources.path("votes"), max_files_per_batch=1)
    streams = [
        (partial(start_live_tally, sources), LIVE_TALLY, plain_sql.FINAL_TALLY),
        (start_vote_traffic, VOTE_TRAFFIC, plain_sql.QUARTER_HOUR_TRAFFIC),
        (start_vote_bursts, VOTE_BURSTS, plain_sql.RAPID_RUNS),
    ]
    for start_stream, table, sql in streams:
        start_stream(store, unordered_inbox).awaitTermination()
        assert_matches_sql(store.read(table).drop("year", "day"), messy_dir, sql)
    assert store.latest().number == 3 * len(streams)


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_rows_are_written_exactly_once_after_crash(
    spark, store, inbox, monkeypatch, published
):
    def run_stream():
        votes_df = inbox.read(spark, VOTES)
        query = start_inbox_stream(
            inbox,
            votes_df,
            store,
            VOTES_COPY,
            lambda draft, batch_df: draft.append(VOTES_COPY, batch_df),
        )
        query.awaitTermination()

    original_create_text = Location.create_text

    def simulate_crash(location, text):
        if published:
            original_create_text(location, text)
        raise OSError("power cut")

    _write_to_inbox(inbox, SMALL_VOTES)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "create_text", simulate_crash)
        run_stream()
    _write_to_inbox(inbox, [Vote()])
    run_stream()
    assert rows(store.read(VOTES_COPY)) == sort_rows([*SMALL_VOTES, Vote()])


def test_view_refresh_reads_only_new_documents(store, tmp_path):
    document_inbox = Inbox(str(tmp_path / "saved"), format="json")
    Path(document_inbox.path).mkdir()
    for doc_id in ("a", "b"):
        line = json.dumps({"doc_id": doc_id, "body": '{"edition_year": 2021}'})
        Path(document_inbox.path, f"{doc_id}.json").write_text(line)
        for _ in range(2):
            start_view_refresh(store, document_inbox).awaitTermination()
    assert store.latest().number == 2
    assert rows(read_year_view(store.latest(), 2021).select("doc_id")) == [
        ("a",),
        ("b",),
    ]


def test_running_ingest_quarantines_unmatched_votes(spark, small_dir, store, inbox):
    polling_inbox = Inbox(inbox.path, interval="100 milliseconds")
    unmatched = {
        Vote(99): "viewer",
        Vote(1, "Dee"): "participant",
        Vote(None, None): "participant,viewer",
    }
    _write_to_inbox(inbox, [Vote(), *unmatched])
    query = start_vote_ingest(Sources(spark, small_dir), store, polling_inbox)
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert rows(store.read(INGESTED_VOTES)) == [(*Vote(), "18-24", "North", "North", 1)]
    assert rows(store.read(UNMATCHED_VOTES)) == sort_rows(
        (*vote, reasons) for vote, reasons in unmatched.items()
    )


def test_late_vote_merges_two_sessions_across_midnight(store, inbox):
    timestamps = [
        datetime(2020, 12, 31, 23, 55) + timedelta(minutes=n) for n in range(20)
    ]
    votes = [Vote(received_at=ts) for ts in timestamps]
    _write_to_inbox(inbox, votes[:7] + votes[8:])
    start_vote_bursts(store, inbox).awaitTermination()
    assert rows(store.read(VOTE_BURSTS).drop("day")) == [
        (1, timestamps[8], timestamps[-1], 12)
    ]

    after_session_gap = timestamps[-1] + timedelta(seconds=60, microseconds=1)
    _write_to_inbox(inbox, [votes[7], Vote(received_at=after_session_gap)])
    start_vote_bursts(store, inbox).awaitTermination()
    assert rows(store.read(VOTE_BURSTS).drop("day")) == [
        (1, timestamps[0], timestamps[-1], 20)
    ]


def test_file_with_old_modification_time_is_processed(spark, small_dir, target, inbox):
    def stream_and_count_votes() -> int:
        traffic_df = jobs.stream_vote_traffic(
            spark, small_dir, target=target, inbox=inbox.path
        )
        return sum(row.vote_rows for row in traffic_df.collect())

    _write_to_inbox(inbox, [Vote()])
    assert stream_and_count_votes() == 1
    _write_to_inbox(inbox, [Vote(), Vote()])
    old_mtime = datetime(2015, 1, 1).timestamp()
    os.utime(Path(inbox.path, "1.parquet"), (old_mtime, old_mtime))
    assert stream_and_count_votes() == 3


def test_live_tally_resumes_from_backfill(spark, small_dir, target, inbox):
    backfill_rows = rows(jobs.stream_live_tally(spark, small_dir, target=target))
    _write_to_inbox(inbox, [SMALL_VOTES[0], Vote(4, "Cyd")])
    tally_df = jobs.stream_live_tally(spark, small_dir, target=target, inbox=inbox.path)
    assert rows(tally_df) == sort_rows([*backfill_rows, (2020, "Cyd", 1, 1, 0)])


def test_late_vote_merges_multi_day_sessions(store, inbox):
    timestamps = [
        datetime(2020, 5, 1, 23) + timedelta(minutes=n) for n in range(8 * 1440)
    ]
    votes = [Vote(received_at=ts) for ts in timestamps]
    midpoint = 4 * 1440
    other_viewer_votes = [Vote(2, received_at=ts) for ts in timestamps[50:70]]
    for batch in (
        votes[:midpoint] + other_viewer_votes,
        votes[midpoint + 1 :],
        [votes[midpoint]],
    ):
        _write_to_inbox(inbox, batch)
        start_vote_bursts(store, inbox).awaitTermination()
    expected = [
        (1, timestamps[0], timestamps[-1], len(votes)),
        (2, timestamps[50], timestamps[69], 20),
    ]
    assert rows(store.read(VOTE_BURSTS).drop("day")) == expected


def test_single_day_batch_reads_and_rewrites_only_own_and_adjacent_partitions(
    spark, small_dir, store, inbox, monkeypatch
):
    def make_burst(day: int, viewer_id: int) -> list[Vote]:
        noon = datetime(1970, 1, 1, 12) + timedelta(days=day)
        return [Vote(viewer_id, vote_date=noon.date(), received_at=noon)] * 10

    def process_batch(votes: list[Vote]) -> set[str]:
        _write_to_inbox(inbox, votes)
        start_vote_bursts(store, inbox).awaitTermination()
        start_live_tally(Sources(spark, small_dir), store, inbox).awaitTermination()
        return {
            path
            for table in daily_tables
            for path in store.latest().partition_folders(table)
        }

    def spy_read_folders(release: Release, table: Table, folders):
        df = original_read_folders(release, table, folders)
        if table in daily_tables:
            days_read.update(
                partition_in(str(Path(file).parent)) for file in df.inputFiles()
            )
        return df

    daily_tables = (ACTIVITY_SPANS, BURST_FRAGMENTS, VOTE_BURSTS, COUNTED_VOTES)
    initial_paths = process_batch(
        [row for day in range(30) for row in make_burst(day, 1)]
    )
    days_read = set()
    original_read_folders = Release.read_folders
    with monkeypatch.context() as patch:
        patch.setattr(Release, "read_folders", spy_read_folders)
        changed_paths = initial_paths ^ process_batch(
            make_burst(20, 1) + make_burst(20, 2)
        )
    assert days_read == set(map(partition_in, changed_paths)) == {19, 20, 21}
    assert sorted(row.vote_rows for row in store.read(VOTE_BURSTS).collect()) == [
        10
    ] * 30 + [20]
    assert rows(store.read(LIVE_TALLY)) == [(2020, "Ash", 31, 31, 0)]
