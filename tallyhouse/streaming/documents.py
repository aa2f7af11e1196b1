"""Incrementally update the year view and its score statistics as documents are saved."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.documents.export import with_doc_ids
from tallyhouse.documents.fields import filter_with_edition, with_fields
from tallyhouse.documents.views import (
    FULL_BUILD_MARKER,
    VIEW_INPUT_COLUMNS,
    YEAR_VIEW,
    read_year_view,
    build_year_view_rows,
)
from tallyhouse.schemas import INT, LONG, STRING, VOTE_DOCS, build_schema
from tallyhouse.sources.store import Draft, Store, Table
from tallyhouse.sources.tables import Sources
from tallyhouse.streaming.inbox import Inbox, ingest_documents, start_inbox_stream
from tallyhouse.streaming.state import upsert_totals

VIEW_TOTALS = Table(
    "view_totals",
    build_schema(
        edition_year=LONG,
        participant_name=STRING,
        doc_count=LONG,
        total_votes=LONG,
        vote_sum=LONG,
        vote_min=INT,
        vote_max=INT,
    ),
)


def _add_to_view(draft: Draft, saved: DataFrame) -> None:
    draft.append(
        YEAR_VIEW, build_year_view_rows(with_fields(saved, *VIEW_INPUT_COLUMNS))
    )
    draft.compact(YEAR_VIEW)


def _read_document_stream(spark: SparkSession, inbox: Inbox) -> DataFrame:
    """Read document IDs and bodies, from exported JSON Lines if the inbox format is ``text``."""
    if inbox.format == "text":
        return with_doc_ids(inbox.read(spark, build_schema(body=STRING)))
    return inbox.read(spark, VOTE_DOCS)


def start_view_refresh(store: Store, inbox: Inbox) -> StreamingQuery:
    """Start a stream that appends rows for newly saved documents to the stored year view."""
    return start_inbox_stream(
        inbox, _read_document_stream(store.spark, inbox), store, YEAR_VIEW, _add_to_view
    )


def _add_to_view_totals(draft: Draft, saved: DataFrame) -> None:
    key_cols = ("edition_year", "participant_name")
    docs_df = filter_with_edition(with_fields(saved, *key_cols, "vote"))
    subtotals_df = docs_df.groupBy(*key_cols).agg(
        count("*").alias("doc_count"),
        count("vote").alias("total_votes"),
        F.sum("vote").alias("vote_sum"),
        F.min("vote").alias("vote_min"),
        F.max("vote").alias("vote_max"),
    )
    sum_aggs = dict.fromkeys(("doc_count", "total_votes", "vote_sum"), F.sum)
    upsert_totals(
        draft,
        VIEW_TOTALS,
        subtotals_df,
        {**sum_aggs, "vote_min": F.min, "vote_max": F.max},
    )


def start_view_totals(store: Store, inbox: Inbox) -> StreamingQuery:
    """Start a stream that merges newly saved documents into the statistics per edition and act."""
    docs_df = _read_document_stream(store.spark, inbox)
    return start_inbox_stream(inbox, docs_df, store, VIEW_TOTALS, _add_to_view_totals)


def refresh_view(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    inbox: str | None = None
) -> DataFrame:
    """Stream the collection into the stored year view, across a restart, and return the view.

    Files from an ``inbox`` are appended to any existing view. A backfill replaces a view created
    by a full build, since it cannot tell which documents that view already contains.
    """
    sources = Sources(spark, source_dir)
    store = Store(spark, target)
    if not inbox and FULL_BUILD_MARKER in store.latest().marks:
        with store.draft() as draft:
            draft.restart(YEAR_VIEW)
    ingest_documents(
        sources, store, YEAR_VIEW, partial(start_view_refresh, store), inbox
    )
    return read_year_view(store.latest())


def stream_view_totals(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    inbox: str | None = None
) -> DataFrame:
    """Stream the collection into score statistics per edition and act, across a restart."""
    sources = Sources(spark, source_dir)
    store = Store(spark, target)
    ingest_documents(
        sources, store, VIEW_TOTALS, partial(start_view_totals, store), inbox
    )
    return store.read(VIEW_TOTALS)
