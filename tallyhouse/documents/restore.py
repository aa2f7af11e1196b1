"""Restore a star schema from a document collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when

from tallyhouse.documents.fields import DOCUMENT_SCHEMA, with_fields
from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.star_schema import (
    DIM_PARTICIPANT,
    DIM_TIME,
    DIM_VIEWER,
    FACT_KEY,
    FACT_VOTE,
    reset_star,
)
from tallyhouse.schemas import DATE, LONG, VOTE_DOCS, build_schema
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.store import Draft, Store, Table
from tallyhouse.sources.tables import Sources

KEYLESS_DOCUMENTS = Table("keyless_documents", VOTE_DOCS)

# The regular dimensions plus two audit columns, so the standard reports still run after a restore.
RESTORED_VIEWERS, RESTORED_PARTICIPANTS, RESTORED_DAYS = (
    Table(dimension.name, build_schema(dimension.schema, doc_count=LONG, variants=LONG))
    for dimension in (DIM_VIEWER, DIM_PARTICIPANT, DIM_TIME)
)


def resolve_attribute_conflicts(
    docs: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Return each key's most frequent attribute combination, breaking ties by smallest ``doc_id``.

    ``doc_count`` counts the key's documents and ``variants`` counts their distinct combinations.
    """
    combination_counts = docs.groupBy(key, *attributes).agg(
        count("*").alias("docs"), F.min("doc_id").alias("first_doc_id")
    )
    resolved_df = combination_counts.groupBy(key).agg(
        min_by(struct(*attributes), struct(-col("docs"), "first_doc_id")).alias(
            "winner"
        ),
        F.sum("docs").alias("doc_count"),
        count("*").alias("variants"),
    )
    return resolved_df.select(key, "winner.*", "doc_count", "variants")


def _restore_days_and_facts(draft: Draft, docs: DataFrame) -> None:
    days = resolve_attribute_conflicts(docs, "time_sk", "edition_year", "vote_date")
    days = days.withColumn("vote_date", col("vote_date").try_cast(DATE))
    editions = draft.replace(RESTORED_DAYS, days).select("time_sk", "edition_year")

    measures = struct(
        "vote", "cost", "vote_mode", col("edition_year").alias("stated_year")
    )
    deduplicated_df = docs.groupBy(*FACT_KEY).agg(
        min_by(measures, "doc_id").alias("first")
    )
    facts = deduplicated_df.select(*FACT_KEY, "first.*", lit(None).alias("received_at"))
    draft.replace(FACT_VOTE, lookup(facts, editions, ["time_sk"], profile=docs))


def restore_star(draft: Draft, raw_docs: DataFrame) -> None:
    """Overwrite the star schema in ``draft`` from the documents, preserving their surrogate keys.

    Documents contain no account IDs, so the key maps are left empty. The restored star schema
    supports reports and exports, but cannot load new votes.
    """
    spark = raw_docs.sparkSession
    has_keys = all_not_null(*FACT_KEY)
    parsed_df = with_fields(raw_docs, *DOCUMENT_SCHEMA.names)
    parsed_df = parsed_df.withColumn("body", when(~has_keys, col("body")))
    reset_star(draft)
    with ScratchSpace(spark) as scratch:
        parsed_df = scratch.keep(parsed_df, "parsed")
        docs = parsed_df.filter(has_keys).withColumnRenamed(
            "viewer_age_group", "age_group"
        )
        viewers = resolve_attribute_conflicts(
            docs, "viewer_sk", "age_group", "viewer_county", "viewer_category"
        )
        participants = resolve_attribute_conflicts(
            docs, "participant_sk", "participant_name", "participant_county"
        )
        run_concurrently(
            spark,
            lambda: _restore_days_and_facts(draft, docs),
            lambda: draft.replace(RESTORED_VIEWERS, viewers),
            lambda: draft.replace(RESTORED_PARTICIPANTS, participants),
            lambda: draft.replace(KEYLESS_DOCUMENTS, parsed_df.filter(~has_keys)),
        )


def restore_star_from_documents(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild a star schema from the document collection and return its viewer dimension.

    Conflicting attributes resolve to the most frequent combination, facts are deduplicated by
    keeping the smallest document ID, and documents with a missing key are quarantined.
    """
    with Store(spark, target).draft() as draft:
        restore_star(draft, Sources(spark, source_dir).read("vote_docs"))
    return draft.read(RESTORED_VIEWERS)
