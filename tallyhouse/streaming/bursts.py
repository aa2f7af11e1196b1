"""Detect bursts of rapid votes from a single account.

Votes are sessionized in three steps, each bounded by time rather than by an account's volume:

1. A viewer's votes in a one-minute tumbling window always share a session, and are stored as one
   span.
2. A viewer's spans within one day are merged into session fragments. Only fragments that reach the
   minimum burst size, or are close enough to midnight to extend into another day, are kept.
3. Fragments close to midnight are merged across days.

A late vote may bridge two sessions of any age, so all spans are retained. All three tables are
partitioned by ``day`` (days since the Unix epoch). A batch recomputes step 2 for the days it
affects, and step 3 for those days, adjacent days and any further days one of its sessions covers.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    unix_date,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.grouping import aggregate_high_cardinality
from tallyhouse.operators.sizing import compute_task_count
from tallyhouse.operators.timelines import merge_spans
from tallyhouse.schemas import DATE, INT, LONG, TIMESTAMP, VOTES, build_schema
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.store import Draft, Store, Table, get_partition_values
from tallyhouse.sources.tables import Sources
from tallyhouse.streaming.inbox import Inbox, ingest_votes, start_inbox_stream
from tallyhouse.streaming.state import partition_by_day, read_candidate_rows

MAX_GAP = timedelta(seconds=60)
MIN_BURST_SIZE = 10

VIEWER_DAY = ["viewer_id", "day"]
_SPAN_SCHEMA = build_schema(viewer_id=LONG, first_at=TIMESTAMP, last_at=TIMESTAMP)
ACTIVITY_SPANS = Table(
    "activity_spans", build_schema(_SPAN_SCHEMA, size=LONG, day=INT), partition_by="day"
)
BURST_FRAGMENTS = Table("burst_pieces", ACTIVITY_SPANS.schema, partition_by="day")
VOTE_BURSTS = Table(
    "vote_bursts",
    build_schema(_SPAN_SCHEMA, vote_rows=LONG, day=INT),
    partition_by="day",
)


def _to_epoch_day(timestamp: Column) -> Column:
    return unix_date(timestamp.cast(DATE))


def _mergeable_day_range() -> tuple[Column, Column]:
    """Return the first and last day on which another vote could extend a session."""
    return _to_epoch_day(col("first_at") - lit(MAX_GAP)), _to_epoch_day(
        col("last_at") + lit(MAX_GAP)
    )


def _is_near_midnight() -> Column:
    first_day, last_day = _mergeable_day_range()
    return first_day != last_day


def _build_minute_spans(votes: DataFrame) -> DataFrame:
    minute = window("received_at", f"{MAX_GAP.seconds} seconds")["start"]
    spans_df = aggregate_high_cardinality(
        votes.withColumn("minute", minute),
        ["viewer_id", "minute"],
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        count("*").alias("size"),
    )
    return spans_df.withColumn("day", _to_epoch_day(col("minute")))


def _update_daily_fragments(
    draft: Draft, votes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Append the batch's spans and return the candidate burst fragments for the affected days."""
    new_spans_df = scratch.keep(_build_minute_spans(votes).drop("minute"), "spans")
    spans_df = new_spans_df.unionByName(
        read_candidate_rows(draft, ACTIVITY_SPANS, new_spans_df)
    )
    draft.append(ACTIVITY_SPANS, partition_by_day(new_spans_df))
    repartitioned_df = spans_df.repartition(
        compute_task_count(spans_df.sparkSession, spans_df.count()), *VIEWER_DAY
    )
    fragments_df = merge_spans(repartitioned_df, VIEWER_DAY, MAX_GAP)
    is_burst_candidate = (col("size") >= MIN_BURST_SIZE) | _is_near_midnight()
    return scratch.keep(fragments_df.filter(is_burst_candidate), "pieces")


def _expand_to_adjacent_days(
    draft: Draft, days: list[int], recomputed_df: DataFrame
) -> set[int]:
    """Return ``days`` plus adjacent days, expanding further wherever a session spans a full day."""
    first_day, last_day = _mergeable_day_range()
    expanded_days = set(days)
    while (
        adjacent_days := {day + offset for day in days for offset in (-1, 1)}
        - expanded_days
    ):
        expanded_days |= adjacent_days
        full_day_df = draft.read_partitions(BURST_FRAGMENTS, adjacent_days).filter(
            last_day - first_day == 2
        )
        days = get_partition_values(
            BURST_FRAGMENTS, full_day_df.join(recomputed_df, "viewer_id", "left_semi")
        )
    return expanded_days


def _merge_across_days(fragments_df: DataFrame) -> DataFrame:
    keyed_df = fragments_df.withColumn("day", when(~_is_near_midnight(), col("day")))
    sessions_df = merge_spans(keyed_df, VIEWER_DAY, MAX_GAP).withColumn(
        "day", _to_epoch_day(col("first_at"))
    )
    return sessions_df.filter(col("size") >= MIN_BURST_SIZE).withColumnRenamed(
        "size", "vote_rows"
    )


def _find_affected_bursts(bursts_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Return the bursts whose mergeable range includes a day recomputed for the same viewer."""
    exploded_df = bursts_df.withColumn(
        "reached", explode(sequence(*_mergeable_day_range()))
    )
    viewer_days_df = recomputed_df.select("viewer_id", col("day").alias("reached"))
    return (
        exploded_df.join(viewer_days_df, viewer_days_df.columns, "left_semi")
        .select(*bursts_df.columns)
        .distinct()
    )


def _update_bursts(draft: Draft, votes: DataFrame) -> None:
    with ScratchSpace(draft.root.spark) as scratch:
        recomputed_df = _update_daily_fragments(draft, votes, scratch)
        days = get_partition_values(BURST_FRAGMENTS, recomputed_df)
        # Fragments only grow, so an affected day that had fragments before still has some.
        unchanged_df = draft.read_partitions(BURST_FRAGMENTS, days).join(
            recomputed_df, VIEWER_DAY, "left_anti"
        )
        draft.replace_partitions(
            BURST_FRAGMENTS,
            days,
            partition_by_day(unchanged_df.unionByName(recomputed_df)),
        )

        expanded_days = _expand_to_adjacent_days(draft, days, recomputed_df)
        existing_df = draft.read_partitions(VOTE_BURSTS, expanded_days)
        merged_df = _merge_across_days(
            draft.read_partitions(BURST_FRAGMENTS, expanded_days)
        )
        bursts_df = existing_df.exceptAll(
            _find_affected_bursts(existing_df, recomputed_df)
        ).unionByName(_find_affected_bursts(merged_df, recomputed_df))
        draft.replace_partitions(
            VOTE_BURSTS, expanded_days, partition_by_day(bursts_df)
        )
    draft.compact(ACTIVITY_SPANS)


def start_vote_bursts(store: Store, inbox: Inbox) -> StreamingQuery:
    """Start a stream that updates the stored bursts after each batch, including open sessions."""
    votes = inbox.read(store.spark, VOTES).select("viewer_id", "received_at")
    return start_inbox_stream(
        inbox,
        votes.filter(all_not_null("viewer_id")),
        store,
        VOTE_BURSTS,
        _update_bursts,
    )


def stream_vote_bursts(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Stream the votes across a restart and return each account's sessions of ten or more votes.

    A session continues as long as its votes arrive at most 60 seconds apart.
    """
    sources = Sources(spark, source_dir)
    store = Store(spark, target)
    ingest_votes(sources, store, VOTE_BURSTS, partial(start_vote_bursts, store), inbox)
    return store.read(VOTE_BURSTS).drop("day")
