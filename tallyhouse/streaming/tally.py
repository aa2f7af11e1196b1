"""A live vote count per act that deduplicates resent votes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_date
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.analytics.standings import get_tallied_votes
from tallyhouse.functions.votes import AUDIENCE, JURY
from tallyhouse.schemas import INT, LONG, STRING, VOTE_KEY, VOTES, build_schema
from tallyhouse.sources.store import Draft, Store, Table
from tallyhouse.sources.tables import Sources
from tallyhouse.streaming.inbox import Inbox, ingest_votes, start_inbox_stream
from tallyhouse.streaming.state import (
    partition_by_day,
    read_candidate_rows,
    upsert_totals,
)

# A vote may be resent years later, so every counted key is retained, partitioned by voting day.
_COUNTED_SCHEMA = build_schema(
    **{column: VOTES[column].dataType for column in (*VOTE_KEY, "edition_year")}
)
COUNTED_VOTES = Table(
    "counted_votes", build_schema(_COUNTED_SCHEMA, day=INT), partition_by="day"
)
LIVE_TALLY = Table(
    "live_tally",
    build_schema(
        edition_year=LONG,
        participant_name=STRING,
        total_votes=LONG,
        audience_votes=LONG,
        jury_votes=LONG,
    ),
)


def _update_tally(sources: Sources, draft: Draft, votes: DataFrame) -> None:
    day = unix_date("vote_date")
    new_votes_df = get_tallied_votes(sources, votes).withColumn("day", day)
    if draft.paths(COUNTED_VOTES):
        counted_df = read_candidate_rows(
            draft, COUNTED_VOTES, votes.withColumn("day", day)
        )
        new_votes_df = new_votes_df.join(counted_df, _COUNTED_SCHEMA.names, "left_anti")
    subtotals_df = (
        draft.append(COUNTED_VOTES, partition_by_day(new_votes_df))
        .groupBy("edition_year", "participant_name")
        .agg(
            count("*").alias("total_votes"),
            count_if(col("vote_category") == AUDIENCE).alias("audience_votes"),
            count_if(col("vote_category") == JURY).alias("jury_votes"),
        )
    )
    sum_aggs = dict.fromkeys(("total_votes", "audience_votes", "jury_votes"), F.sum)
    upsert_totals(draft, LIVE_TALLY, subtotals_df, sum_aggs)
    draft.compact(COUNTED_VOTES)


def start_live_tally(sources: Sources, store: Store, inbox: Inbox) -> StreamingQuery:
    """Start a stream that adds each batch's previously uncounted votes to the stored tally."""
    votes = inbox.read(store.spark, VOTES).select(*VOTE_KEY, "edition_year", "vote")
    return start_inbox_stream(
        inbox, votes, store, LIVE_TALLY, partial(_update_tally, sources)
    )


def stream_live_tally(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    inbox: str | None = None
) -> DataFrame:
    """Stream the votes into a deduplicated tally per edition and act, across a restart."""
    sources = Sources(spark, source_dir)
    store = Store(spark, target)
    ingest_votes(
        sources, store, LIVE_TALLY, partial(start_live_tally, sources, store), inbox
    )
    return store.read(LIVE_TALLY)
