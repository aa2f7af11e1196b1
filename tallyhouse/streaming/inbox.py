"""Exactly-once ingestion of files from a landing directory into a store.

Spark's checkpoint records which files make up each micro-batch and replays a batch after a crash.
The store commits a batch's changes together with its batch ID, so a replayed batch can be skipped.

None of these jobs may drop late data, which rules out watermarks, and without a watermark Spark's
state store grows without bound. State is therefore kept in stored tables, where a batch reads only
the partitions it affects.

Each streaming job takes an ``inbox`` directory and processes the new files in it. Without one, it
backfills from the source table, which is how a new target gets its history. A backfill can be
resumed, but only if the source is unchanged: later rows must be delivered through an inbox.
"""

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import split_by_arrival, split_by_hash
from tallyhouse.sources.files import Location, UniqueFolder
from tallyhouse.sources.store import Draft, Store, Table
from tallyhouse.sources.tables import Sources

# The arrival date at which a backfill of the votes archive stops and restarts.
BACKFILL_CUTOFF = "2021-01-01"

# Moved files keep their mtime, and by default Spark skips files a week older than the newest.
MAX_FILE_AGE = "36500d"

# How many recent releases stay readable when a running stream deletes its superseded loads.
RETAINED_RELEASES = 20


@dataclass(frozen=True)
class Inbox:
    """A landing directory that completed files are moved into, at any depth, and its read options.

    Without a trigger ``interval`` such as ``"1 minute"``, a job stops once it has caught up.
    Progress is checkpointed per inbox ``name``, so several inboxes can feed a stream in turn.
    """

    path: str
    format: str = "parquet"
    interval: str | None = None
    max_files_per_batch: int | None = None
    name: str = "inbox"

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.readStream.format(self.format).schema(schema)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE).load(
            self.path
        )


StartStream = Callable[[Inbox], StreamingQuery]


class SourceChanged(RuntimeError):
    """The source has changed since a stream's table was backfilled from it."""


def start_inbox_stream(
    inbox: Inbox,
    stream_df: DataFrame,
    store: Store,
    table: Table,
    process_batch: Callable[[Draft, DataFrame], object],
) -> StreamingQuery:
    """Start the stream that maintains ``table``, applying each batch of ``stream_df`` to a draft.

    The checkpoint is kept inside the store so that batch IDs and stored data stay in sync.
    If another job has reset the table, the stream starts from a new checkpoint.
    """
    marker_key = table.mark(f"batch from {inbox.name}")
    generation = store.latest().generation(table)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.latest().marks.get(marker_key, -1) >= batch_id:
            return
        with store.draft() as draft:
            if draft.generation(table) != generation:
                raise RuntimeError(
                    f"{table.name} was replaced meanwhile; start the stream again."
                )
            process_batch(draft, batch_df)
            draft.marks[marker_key] = batch_id
        if batch_id % RETAINED_RELEASES == RETAINED_RELEASES - 1:
            store.remove_own_superseded(RETAINED_RELEASES)

    trigger = (
        {"processingTime": inbox.interval} if inbox.interval else {"availableNow": True}
    )
    checkpoint = store.root / f"_streams/{table.name}/{generation}/{inbox.name}"
    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint.path
    )
    return writer.trigger(**trigger).start()


def backfill(
    store: Store,
    table: Table,
    source: str,
    deliveries: Iterable[DataFrame],
    start_stream: StartStream,
) -> None:
    """Replay the rows at ``source`` through a stream, restarting it for each delivery.

    Deliveries are staged outside the inbox and moved in once complete. Those already delivered by
    an earlier attempt are skipped.
    """
    marker_key = table.mark("backfilled from")
    fingerprint = Location(store.spark, source).fingerprint()
    if marker_key not in store.latest().marks:
        with store.draft() as draft:
            draft.marks[marker_key] = fingerprint
    elif store.latest().marks[marker_key] != fingerprint:
        raise SourceChanged(
            f"{table.name} was backfilled from another state of {source}. "
            "Deliver new rows through an inbox, or backfill a new target."
        )
    backfill_dir = (
        store.root / f"backfill/{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}"
    )
    inbox = backfill_dir / "inbox"

    def stage_delivery(name: str, df: DataFrame) -> UniqueFolder | None:
        if (inbox / name).exists():
            return None
        staging_dir = UniqueFolder(backfill_dir, "prepared-")
        df.write.parquet(staging_dir.path)
        return staging_dir

    deliveries_by_name = {
        f"delivery-{number}": df for number, df in enumerate(deliveries, start=1)
    }
    staging_dirs = run_concurrently(
        backfill_dir.spark,
        *(partial(stage_delivery, *entry) for entry in deliveries_by_name.items()),
    )
    for name, staging_dir in zip(deliveries_by_name, staging_dirs):
        if staging_dir:
            staging_dir.move_to(inbox / name)
        start_stream(Inbox(inbox.path, name="backfill")).awaitTermination()


def ingest_votes(
    sources: Sources,
    store: Store,
    table: Table,
    start_stream: StartStream,
    inbox: str | None,
) -> None:
    """Process new files in ``inbox``. Without one, backfill the votes, split by arrival time."""
    if inbox:
        start_stream(Inbox(inbox)).awaitTermination()
    else:
        deliveries = split_by_arrival(sources.read("votes"), BACKFILL_CUTOFF)
        backfill(store, table, sources.path("votes"), deliveries, start_stream)


def ingest_documents(
    sources: Sources,
    store: Store,
    table: Table,
    start_stream: StartStream,
    inbox: str | None,
) -> None:
    """Process new files in ``inbox``. Without one, backfill the collection in two hash buckets."""
    if inbox:
        start_stream(Inbox(inbox)).awaitTermination()
    else:
        deliveries = split_by_hash(sources.read("vote_docs"), "doc_id", 2)
        backfill(store, table, sources.path("vote_docs"), deliveries, start_stream)
