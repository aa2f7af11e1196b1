"""Export the star schema to documents and query them with views and selectors."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tallyhouse.documents.defined_views import View, fetch_view_rows, write_views
from tallyhouse.documents.export import (
    document_id,
    read_documents_with_pushdown,
    write_documents,
)
from tallyhouse.documents.fields import JSON_NAMES
from tallyhouse.documents.selectors import Selector, evaluate_selectors
from tallyhouse.operators.integrity import count_by_key
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.facts import with_natural_keys
from tallyhouse.plans.rebuild import publish_star
from tallyhouse.plans.star_schema import DIM_TIME, FACT_VOTE
from tallyhouse.schemas import VOTE_KEY
from tallyhouse.sources.store import Release, Store

RESULT_FIELDS = ("timeSK", "participant_name", "vote_date", "vote", "vote_mode")
MODE_VIEW = View(
    "exported_by_mode", guard="vote_mode", key="vote_mode", values=RESULT_FIELDS
)


def build_busiest_day_selectors(star: Release) -> dict[str, Selector]:
    """Build selectors for the ``day`` with the most facts and the ``id`` of its first vote by key."""
    facts = star.read(FACT_VOTE)
    daily_counts = count_by_key(facts, ["time_sk"]).join(star.read(DIM_TIME), "time_sk")
    day = (
        daily_counts.orderBy(desc("row_count"), "vote_date")
        .select("time_sk", "edition_year")
        .first()
    )
    if day is None:
        return {}
    is_busiest_day = (col("edition_year") == day.edition_year) & (
        col("time_sk") == day.time_sk
    )
    sorted_votes = with_natural_keys(star, facts.filter(is_busiest_day)).orderBy(
        *VOTE_KEY
    )
    (first_id,) = sorted_votes.select(document_id()).first()
    return {"day": {"timeSK": day.time_sk}, "id": {"_id": first_id}}


def query_exported_collection(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    view: View | Mapping = MODE_VIEW,
    key: object = "Instagram",
    selectors: Mapping[str, Selector] | None = None,
) -> DataFrame:
    """Export the star schema to ``target``, then query the export by view key and by selectors.

    The view is stored for all keys. The ``request`` column holds ``view`` or the name of the
    matching selector. ``selectors`` defaults to the result of :func:`build_busiest_day_selectors`.
    """
    view = View.of(view)
    star = publish_star(spark, source_dir, target)
    with Store(spark, star.root.path).draft() as draft:
        write_documents(draft)
        docs = read_documents_with_pushdown(draft)
        write_views(draft, docs, [view])

    selectors = build_busiest_day_selectors(star) if selectors is None else selectors
    matched_df = evaluate_selectors(docs, selectors, dict.fromkeys(RESULT_FIELDS))
    view_df = fetch_view_rows(draft, view.name, key).select(
        col("id").alias("doc_id"), "value.*"
    )
    view_df = view_df.withColumnsRenamed(
        {name: column for column, name in JSON_NAMES.items()}
    )
    result_df = union_by_name([matched_df, view_df.withColumn("selector", lit("view"))])
    return result_df.withColumnRenamed("selector", "request")
