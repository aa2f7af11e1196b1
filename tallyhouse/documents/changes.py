"""Incremental export, which avoids a full reload of the document store after every load."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tallyhouse.documents.export import VOTE_DOCUMENTS, facts_to_documents
from tallyhouse.documents.fields import DOCUMENT_SCHEMA
from tallyhouse.operators.sizing import compute_task_count
from tallyhouse.plans.incremental import DEFAULT_CUTOFF, load_split_at_cutoff
from tallyhouse.plans.star_schema import DIMENSIONS, FACT_KEY, FACT_VOTE
from tallyhouse.schemas import BOOLEAN, build_schema
from tallyhouse.sources.json_lines import read_json_lines
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.store import Draft, Release, Store
from tallyhouse.sources.tables import Sources

DOCUMENT_CHANGES = replace(
    VOTE_DOCUMENTS,
    name="document_changes",
    schema=build_schema(VOTE_DOCUMENTS.schema, _deleted=BOOLEAN),
)

# Non-key fact columns that are included in the exported document.
FACT_VALUE_COLUMNS = ("edition_year", "vote", "cost", "vote_mode")


def get_changed_facts(previous: Release, current: Release) -> DataFrame:
    """Return the facts inserted, updated or deleted (``is_deleted``) between two releases.

    Only directories that the releases do not share are read. Facts with a ``time_sk`` above the
    previous maximum must be inserts, so they skip the join. The rest are compared in partitions of
    bounded size.
    """
    current.require(FACT_VOTE)
    for table in DIMENSIONS.values():
        if not set(previous.paths(table)) <= set(current.paths(table)):
            raise ValueError(
                f"Keys were reissued after release {previous.number}; export in full."
            )

    def read_unshared_facts(release: Release, other: Release) -> DataFrame:
        folders = set(release.partition_folders(FACT_VOTE)) - set(
            other.partition_folders(FACT_VOTE)
        )
        return release.read_folders(FACT_VOTE, sorted(folders)).select(
            *FACT_KEY, *FACT_VALUE_COLUMNS
        )

    before = read_unshared_facts(previous, current)
    after = read_unshared_facts(current, previous)
    before_count, max_time_sk = before.agg(count("*"), F.max("time_sk")).collect()[0]
    has_new_time_sk = col("time_sk") > max_time_sk if before_count else lit(True)

    def prepare_for_diff(facts: DataFrame, alias: str) -> DataFrame:
        repartitioned = facts.repartition(
            compute_task_count(facts.sparkSession, before_count), *FACT_KEY
        )
        return repartitioned.select(*FACT_KEY, struct(*FACT_VALUE_COLUMNS).alias(alias))

    old, new = col("old"), col("new")
    return (
        prepare_for_diff(before, "old")
        .hint("shuffle_hash")
        .join(
            prepare_for_diff(after.filter(~has_new_time_sk), "new"),
            list(FACT_KEY),
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .withColumn("content", coalesce(new, old))
        .select(*FACT_KEY, "content.*", new.isNull().alias("is_deleted"))
        .unionByName(after.filter(has_new_time_sk).withColumn("is_deleted", lit(False)))
    )


def write_document_changes(draft: Draft, since: Release) -> DataFrame:
    """Write the document changes between ``since`` and ``draft``, and return the stored rows.

    Each JSON line is a full document to upsert, or to delete if ``_deleted`` is true. IDs are
    unique, so applying the changes is idempotent and order-independent.
    """
    with ScratchSpace(draft.root.spark) as scratch:
        facts = scratch.keep(get_changed_facts(since, draft), "changed-facts")
        documents = facts_to_documents(draft, facts, "is_deleted")
        draft.replace(DOCUMENT_CHANGES, documents.toDF(*DOCUMENT_CHANGES.schema.names))
    return read_json_lines(draft, DOCUMENT_CHANGES).toDF(
        "doc_id", *DOCUMENT_SCHEMA.names, "is_deleted"
    )


def export_document_changes(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Export only the documents added or deleted by votes received at or after ``cutoff``."""
    store = Store(spark, target)
    previous = load_split_at_cutoff(store, Sources(spark, source_dir), cutoff)
    with store.draft() as draft:
        return write_document_changes(draft, previous)
