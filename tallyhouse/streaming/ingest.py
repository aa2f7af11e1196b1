"""Enrich, price and store votes as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import concat_true_names
from tallyhouse.functions.tariff import TARIFF, Tariff, vote_cost
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.plans.screening import is_accepted
from tallyhouse.schemas import PRICE, STRING, VOTES, build_schema
from tallyhouse.sources.store import Draft, Store, Table
from tallyhouse.sources.tables import Sources
from tallyhouse.streaming.inbox import Inbox, ingest_votes, start_inbox_stream

INGESTED_VOTES = Table(
    "ingested_votes",
    build_schema(
        VOTES,
        age_group=STRING,
        viewer_county=STRING,
        participant_county=STRING,
        cost=PRICE,
    ),
)
UNMATCHED_VOTES = Table("unmatched_votes", build_schema(VOTES, reasons=STRING))


def enrich_votes(
    sources: Sources, votes: DataFrame, tariff: Tariff = TARIFF
) -> DataFrame:
    """Return one row per input vote with its labels, cost and any rejection ``reasons``."""
    enriched_df = lookup(votes, sources.placed_viewers(), ["viewer_id"], "left")
    enriched_df = enriched_df.join(
        broadcast_if_small(sources.home_counties()), "participant_name", "left"
    )
    enriched_df = sources.with_viewer_labels(enriched_df, "left")
    enriched_df = sources.with_county_name(
        enriched_df, "participant_county", "participant_county_id", "left"
    )
    reasons = {
        "participant": col("participant_county_id").isNull(),
        "viewer": col("county_id").isNull(),
    }
    return enriched_df.withColumns(
        {"cost": vote_cost(tariff), "reasons": concat_true_names(reasons)}
    )


def start_vote_ingest(
    sources: Sources, store: Store, inbox: Inbox, tariff: Tariff = TARIFF
) -> StreamingQuery:
    """Start a stream that appends each incoming vote to the ingested or the unmatched table.

    Viewers and participants are reloaded for every batch, so new accounts need no restart.
    """

    def write_batch(draft: Draft, votes: DataFrame) -> None:
        enriched_df = enrich_votes(sources, votes, tariff)
        draft.append_split(enriched_df, is_accepted(), INGESTED_VOTES, UNMATCHED_VOTES)
        draft.compact(INGESTED_VOTES)
        draft.compact(UNMATCHED_VOTES)

    return start_inbox_stream(
        inbox, inbox.read(store.spark, VOTES), store, INGESTED_VOTES, write_batch
    )


def stream_vote_ingest(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    inbox: str | None = None
) -> DataFrame:
    """Stream the votes into a table of enriched, priced rows, across a restart, and return it.

    Votes with an unknown viewer or participant are quarantined with their rejection reasons.
    """
    sources = Sources(spark, source_dir)
    store = Store(spark, target)
    ingest_votes(
        sources,
        store,
        INGESTED_VOTES,
        partial(start_vote_ingest, sources, store),
        inbox,
    )
    return store.read(INGESTED_VOTES)
