"""The year view: each document's score, vote method and participant, partitioned by edition year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tallyhouse.documents.export import open_collection
from tallyhouse.documents.fields import (
    DOCUMENT_SCHEMA,
    filter_with_edition,
    with_fields,
)
from tallyhouse.schemas import LONG, STRING, build_schema
from tallyhouse.session import unsorted_writes
from tallyhouse.sources.store import Draft, Release, Store, Table

# Maps each field of the view's value struct to its source document field.
VALUE_FIELDS = {
    "vote": "vote",
    "Vote method": "vote_mode",
    "Participant name": "participant_name",
}
VIEW_INPUT_COLUMNS = ("edition_year", *VALUE_FIELDS.values())
DEFAULT_VIEW_KEY = 2021

YEAR_VIEW = Table(
    "year_view",
    build_schema(
        id=STRING,
        key=LONG,
        value=build_schema(
            **{
                name: DOCUMENT_SCHEMA[field].dataType
                for name, field in VALUE_FIELDS.items()
            }
        ),
    ),
    partition_by="key",
)
FULL_BUILD_MARKER = YEAR_VIEW.mark("built whole in")


def build_year_view_rows(docs: DataFrame) -> DataFrame:
    """Build one (``id``, ``key``, ``value``) row per typed document that has an edition year."""
    value = struct(*(col(field).alias(name) for name, field in VALUE_FIELDS.items()))
    return filter_with_edition(docs).select(
        col("doc_id").alias("id"),
        col("edition_year").alias("key"),
        value.alias("value"),
    )


def read_year_view(release: Release, key: int | None = None) -> DataFrame:
    """Read the stored view as flat columns. If ``key`` is set, only that partition is scanned."""
    view_df = release.read(YEAR_VIEW)
    if key is not None:
        view_df = view_df.filter(col("key") == key)
    return view_df.select(
        col("id").alias("doc_id"),
        col("key").alias("view_key"),
        *(col("value")[name].alias(field) for name, field in VALUE_FIELDS.items()),
    )


def write_year_view(draft: Draft, docs: DataFrame) -> None:
    """Overwrite the year view from typed documents. Any stream writing to it restarts from scratch."""
    draft.restart(YEAR_VIEW)
    with unsorted_writes(docs.sparkSession):
        draft.append(YEAR_VIEW, build_year_view_rows(docs))
    draft.marks[FULL_BUILD_MARKER] = draft.number


def build_year_view(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    exported: str | None = None,
) -> DataFrame:
    """Write the collection's year view, overwriting any previous version, and return it.

    If ``exported`` is set, read the collection that was exported to that directory.
    """
    docs = with_fields(
        open_collection(spark, source_dir, exported), *VIEW_INPUT_COLUMNS
    )
    with Store(spark, target).draft() as draft:
        write_year_view(draft, docs)
    return read_year_view(draft)


def view_by_key(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    key: int = DEFAULT_VIEW_KEY,
    exported: str | None = None,
) -> DataFrame:
    """Write the year view for all editions and return the rows for edition year ``key``."""
    view_df = build_year_view(spark, source_dir, target=target, exported=exported)
    return view_df.filter(col("view_key") == key)
