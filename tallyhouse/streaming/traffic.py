"""Count incoming votes per 15-minute window and vote mode."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window, year
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schemas import DATE, INT, LONG, STRING, TIMESTAMP, VOTES, build_schema
from tallyhouse.sources.store import Draft, Store, Table
from tallyhouse.sources.tables import Sources
from tallyhouse.streaming.inbox import Inbox, ingest_votes, start_inbox_stream
from tallyhouse.streaming.state import upsert_totals

VOTE_TRAFFIC = Table(
    "vote_traffic",
    build_schema(
        window_start=TIMESTAMP,
        vote_mode=STRING,
        vote_rows=LONG,
        late_rows=LONG,
        year=INT,
    ),
    partition_by="year",
)
WINDOW = "15 minutes"


def _update_traffic(draft: Draft, arrivals: DataFrame) -> None:
    subtotals_df = arrivals.groupBy("window_start", "vote_mode").agg(
        count("*").alias("vote_rows"),
        count_if("is_late").alias("late_rows"),
        year("window_start").alias("year"),
    )
    upsert_totals(
        draft, VOTE_TRAFFIC, subtotals_df, {"vote_rows": F.sum, "late_rows": F.sum}
    )


def start_vote_traffic(store: Store, inbox: Inbox) -> StreamingQuery:
    """Start a stream that updates the counts. Windows never close, so late data is not dropped."""
    arrivals = inbox.read(store.spark, VOTES).select(
        window("received_at", WINDOW)["start"].alias("window_start"),
        "vote_mode",
        (col("received_at").cast(DATE) > col("vote_date")).alias("is_late"),
    )
    return start_inbox_stream(inbox, arrivals, store, VOTE_TRAFFIC, _update_traffic)


def stream_vote_traffic(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    inbox: str | None = None
) -> DataFrame:
    """Stream the votes into counts per 15-minute window and vote mode, across a restart.

    ``late_rows`` counts the votes that arrived on a later day than their voting day.
    """
    sources = Sources(spark, source_dir)
    store = Store(spark, target)
    ingest_votes(
        sources, store, VOTE_TRAFFIC, partial(start_vote_traffic, store), inbox
    )
    return store.read(VOTE_TRAFFIC).drop("year")
