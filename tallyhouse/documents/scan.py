"""Land a document collection dump as files and parse it into typed columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.documents.fields import DOCUMENT_SCHEMA, with_fields
from tallyhouse.operators.joins import union_by_name
from tallyhouse.schemas import STRING, VOTE_DOCS, build_schema
from tallyhouse.sources.store import Store, Table
from tallyhouse.sources.tables import Sources

# Each line holds the ID and the body as a JSON string, so malformed bodies are preserved intact.
LANDED_DOCUMENTS = Table(
    "landed_documents", VOTE_DOCS, format="json", options={"mode": "FAILFAST"}
)
TYPED_DOCUMENTS = Table(
    "typed_documents", build_schema(build_schema(doc_id=STRING), DOCUMENT_SCHEMA)
)
UNREADABLE_DOCUMENTS = Table("unreadable_documents", VOTE_DOCS)


def scan_documents(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Read a dirty JSON collection into typed columns without dropping any documents.

    The collection is landed as JSON Lines and parsed once. JSON objects are stored as typed rows.
    Other bodies are quarantined with their raw text and returned with ``is_object`` set to false.
    """
    with Store(spark, target).draft() as draft:
        landed_df = draft.replace(
            LANDED_DOCUMENTS, Sources(spark, source_dir).read("vote_docs")
        )
        draft.clear(TYPED_DOCUMENTS, UNREADABLE_DOCUMENTS)
        typed_df, quarantined_df = draft.append_split(
            with_fields(landed_df, *DOCUMENT_SCHEMA.names),
            col("is_object"),
            TYPED_DOCUMENTS,
            UNREADABLE_DOCUMENTS,
        )
    flagged_df = union_by_name(
        df.withColumn("is_object", lit(df is typed_df))
        for df in (typed_df, quarantined_df)
    )
    return flagged_df.select("doc_id", "is_object", *DOCUMENT_SCHEMA.names)
