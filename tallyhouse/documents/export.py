"""Denormalize the star schema into one JSON document per fact."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, get_json_object

from tallyhouse.documents.fields import DOCUMENT_SCHEMA, JSON_NAMES, json_name
from tallyhouse.plans.facts import denormalize
from tallyhouse.plans.rebuild import publish_star
from tallyhouse.plans.star_schema import FACT_KEY, FACT_VOTE
from tallyhouse.schemas import STRING, build_schema
from tallyhouse.sources.json_lines import read_json_lines
from tallyhouse.sources.store import Draft, Release, Store, Table
from tallyhouse.sources.tables import Sources

# Fast gzip compresses these repetitive lines tenfold. It is not splittable, so files are kept small.
VOTE_DOCUMENTS = Table(
    "vote_documents",
    build_schema(
        _id=STRING,
        **{json_name(field.name): field.dataType for field in DOCUMENT_SCHEMA}
    ),
    format="json",
    options={
        "ignoreNullFields": "false",
        "mode": "FAILFAST",
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": "500000",
    },
)
EXPORTED_FROM = VOTE_DOCUMENTS.mark("exported from")


def document_id() -> Column:
    """Build a deterministic document ID from the fact's three keys."""
    return concat_ws("-", *FACT_KEY)


def facts_to_documents(
    star: Release, facts: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return one denormalized row per fact, with ``passthrough_columns`` appended."""
    documents = denormalize(star, facts).withColumns(
        {
            "doc_id": document_id(),
            "viewer_age_group": col("age_group"),
            "vote_date": col("vote_date").cast(STRING),
        }
    )
    return documents.select("doc_id", *DOCUMENT_SCHEMA.names, *passthrough_columns)


def write_documents(draft: Draft) -> None:
    """Overwrite the export from the star schema in ``draft``, as JSON Lines including null fields."""
    documents = facts_to_documents(draft, draft.read(FACT_VOTE))
    draft.restart(VOTE_DOCUMENTS)
    draft.append(VOTE_DOCUMENTS, documents.withColumnsRenamed(JSON_NAMES))
    draft.marks[EXPORTED_FROM] = list(draft.folders.get(FACT_VOTE.name, []))


def is_export_current(release: Release) -> bool:
    """Return whether the fact table is unchanged since the collection was exported."""
    return release.marks.get(EXPORTED_FROM) == release.folders.get(FACT_VOTE.name, [])


def export_has_current_keys(release: Release) -> bool:
    """Return whether the collection was exported after the surrogate keys were last regenerated."""
    return release.generation(VOTE_DOCUMENTS) >= release.generation(FACT_VOTE)


def read_documents(release: Release, *columns: str) -> DataFrame:
    """Read the exported collection as typed columns. Pass ``columns`` to build only those."""
    columns = columns or ("doc_id", *DOCUMENT_SCHEMA.names)
    return read_json_lines(release, VOTE_DOCUMENTS, *map(json_name, columns)).toDF(
        *columns
    )


def read_documents_with_pushdown(release: Release) -> DataFrame:
    """Read the export with Spark's reader, which supports predicate pushdown and column pruning."""
    return release.read(VOTE_DOCUMENTS).toDF("doc_id", *DOCUMENT_SCHEMA.names)


def with_doc_ids(lines: DataFrame) -> DataFrame:
    """Extract ``doc_id`` from each exported line's ``body`` and return both columns."""
    return lines.select(get_json_object("body", "$._id").alias("doc_id"), "body")


def read_document_lines(release: Release) -> DataFrame:
    """Read the exported collection as ``doc_id`` and unparsed ``body`` columns."""
    return with_doc_ids(
        release.read(
            Table(VOTE_DOCUMENTS.name, build_schema(body=STRING), format="text")
        )
    )


def open_collection(
    spark: SparkSession, source_dir: str, exported: str | None
) -> DataFrame:
    """Read the collection from the ``exported`` directory if set, otherwise from ``source_dir``."""
    if exported:
        return read_document_lines(Store(spark, exported).latest())
    return Sources(spark, source_dir).read("vote_docs")


def export_vote_documents(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Build and export the star schema, overwriting any previous export, and read the result back."""
    star = publish_star(spark, source_dir, target)
    with Store(spark, star.root.path).draft() as draft:
        write_documents(draft)
    return read_documents(draft)
