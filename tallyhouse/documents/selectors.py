"""Filter documents with field equality selectors.

Jobs read the source collection by default, or the export in the ``exported`` directory if set.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, floor, lit, when

from tallyhouse.documents.export import open_collection
from tallyhouse.documents.fields import (
    DOCUMENT_SCHEMA,
    FieldReader,
    column_name,
    resolve_field_type,
    get_field_reader,
    parse_objects,
    get_typed_field,
    with_fields,
)
from tallyhouse.functions.columns import all_of, any_of, column_named
from tallyhouse.functions.json_fields import may_contain_value
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.schemas import PRICE, STRING
from tallyhouse.sources.scratch import ScratchSpace

Selector = Mapping[str, object]

# Default query: the score and viewer of each vote cast through Instagram in 2020.
DEFAULT_SELECTOR: Selector = MappingProxyType(
    {"edition_year": 2020, "vote_mode": "Instagram"}
)
DEFAULT_FIELDS = ("vote", "viewer_sk")
DEFAULT_PAGE_SIZE = 25

# Default spot checks for a collection, and their output fields with SQL types.
SPOT_CHECKS: Mapping[str, Selector] = {
    "day": {"timeSK": 1001, "viewer_category": "audience"},
    "reviewed": {"reviewed": True},
    "retried": {"origin.retries": 3},
    "quoted_year": {"edition_year": "2020"},
    "no_score": {"vote": None},
}
SPOT_CHECK_FIELDS = MappingProxyType(
    {"timeSK": "bigint", "vote": "int", "reviewed": "boolean"}
)


def _build_selector_predicate(reader: FieldReader, selector: Selector) -> Column:
    return all_of(reader.equals(name, value) for name, value in selector.items())


def _matches_declared_type(name: str, value: object) -> bool:
    allowed_types = (
        (str,) if resolve_field_type(name) == STRING else (int, float, Decimal)
    )
    return column_name(name) in DOCUMENT_SCHEMA.names and type(value) in allowed_types


def select_documents(
    docs: DataFrame, selector: Selector, fields: Sequence[str] = ()
) -> DataFrame:
    """Return the raw documents matching ``selector``, adding a column for each of ``fields``.

    Declared fields are read in their declared types by the fast parser, after a substring
    prefilter drops most bodies. Undeclared fields and values of another JSON type are compared
    as JSON in the remaining documents. Undeclared fields are returned as JSON text.
    """
    typed_filters = {
        name: value
        for name, value in selector.items()
        if _matches_declared_type(name, value)
    }
    json_filters = {
        name: value for name, value in selector.items() if name not in typed_filters
    }
    declared_fields = [
        name for name in fields if column_name(name) in DOCUMENT_SCHEMA.names
    ]
    undeclared_fields = [name for name in fields if name not in declared_fields]

    for name, value in selector.items():
        if column_name(name) == "doc_id":
            docs = docs.filter(col("doc_id") == str(value))
        elif isinstance(value, str) or (
            name in typed_filters and resolve_field_type(name) != PRICE
        ):
            docs = docs.filter(may_contain_value(col("body"), value))
    if typed_filters or declared_fields:
        is_match = all_of(
            col(column_name(name)) == lit(value)
            for name, value in typed_filters.items()
        )
        docs = with_fields(
            docs, *map(column_name, [*typed_filters, *declared_fields])
        ).filter(is_match)
        docs = docs.withColumns(
            {name: col(column_name(name)) for name in declared_fields}
        )
    if json_filters or undeclared_fields:
        docs = parse_objects(docs).filter(
            _build_selector_predicate(FieldReader(), json_filters)
        )
        docs = docs.withColumns(
            {name: get_typed_field(name) for name in undeclared_fields}
        ).drop("entries")
    return docs


def evaluate_selectors(
    docs: DataFrame, selectors: Mapping[str, Selector], fields: Mapping[str, str | None]
) -> DataFrame:
    """Return one row per matching ``selector`` and ``doc_id`` pair, parsing each document once.

    Every selector field must be present with the given JSON type and value. ``fields`` maps each
    output field to its SQL type, which may be ``None`` for a declared field.
    """
    reader = get_field_reader(docs)
    predicates = {
        name: _build_selector_predicate(reader, selector)
        for name, selector in selectors.items()
    }
    matched_names = array(
        *(when(is_match, name) for name, is_match in predicates.items())
    )
    matched_df = reader.objects(docs).filter(any_of(predicates.values()))
    matched_df = matched_df.withColumn(
        "selector", explode(array_compact(matched_names))
    )
    columns = (
        reader.value(name, sql_type).alias(column_name(name))
        for name, sql_type in fields.items()
    )
    return matched_df.select(col("selector").cast(STRING), "doc_id", *columns)


def paginate(docs: DataFrame, page_size: int, scratch: ScratchSpace) -> DataFrame:
    """Paginate by ``doc_id``, adding ``page_no``, ``line_no`` and the page's last ID as ``bookmark``."""
    numbered_df = add_row_numbers(docs, ["doc_id"], "_position", scratch, start=0)
    paged_df = numbered_df.withColumns(
        {
            "page_no": floor(col("_position") / page_size) + 1,
            "line_no": (col("_position") % page_size + 1).cast("int"),
        }
    )
    bookmark = F.max("doc_id").over(Window.partitionBy("page_no"))
    return paged_df.withColumn("bookmark", bookmark).drop("_position")


def get_page_after(docs: DataFrame, bookmark: str | None, page_size: int) -> DataFrame:
    """Return the page after ``bookmark``, or the first page if it is None."""
    remaining_df = docs if bookmark is None else docs.filter(col("doc_id") > bookmark)
    return remaining_df.orderBy("doc_id").limit(page_size)


def find_documents(
    spark: SparkSession,
    source_dir: str,
    *,
    selector: Selector = DEFAULT_SELECTOR,
    exported: str | None = None,
) -> DataFrame:
    """Return the full documents that match a selector, with their bodies unchanged."""
    docs = open_collection(spark, source_dir, exported)
    return select_documents(docs, selector).select("doc_id", "body")


def find_fields(
    spark: SparkSession,
    source_dir: str,
    *,
    selector: Selector = DEFAULT_SELECTOR,
    fields: Sequence[str] = DEFAULT_FIELDS,
    exported: str | None = None,
) -> DataFrame:
    """Return only the requested fields of every document that matches a selector."""
    docs = open_collection(spark, source_dir, exported)
    return select_documents(docs, selector, fields).select(*map(column_named, fields))


def find_fields_paged(
    spark: SparkSession,
    source_dir: str,
    *,
    selector: Selector = DEFAULT_SELECTOR,
    fields: Sequence[str] = DEFAULT_FIELDS,
    page_size: int = DEFAULT_PAGE_SIZE,
    exported: str | None = None,
) -> DataFrame:
    """Return all matches of a selector in stable pages, each with a bookmark to resume from."""
    docs = open_collection(spark, source_dir, exported)
    columns = [column_named(name) for name in fields if name != "doc_id"]
    matched_df = select_documents(docs, selector, fields).select("doc_id", *columns)
    return paginate(matched_df, page_size, ScratchSpace(spark)).select(
        "doc_id", "page_no", "line_no", "bookmark", *columns
    )


def select_on_any_field(
    spark: SparkSession,
    source_dir: str,
    *,
    selectors: Mapping[str, Selector] | None = None,
    fields: Mapping[str, str | None] = SPOT_CHECK_FIELDS,
    exported: str | None = None,
) -> DataFrame:
    """Evaluate a batch of named selectors on any fields, including the ID and undeclared fields.

    If ``selectors`` is omitted, run the default spot checks plus an ``id`` selector for the JSON
    object with the largest document ID.
    """
    docs = open_collection(spark, source_dir, exported)
    if selectors is None:
        (last_id,) = (
            with_fields(docs, "vote").filter("is_object").agg(F.max("doc_id")).first()
        )
        selectors = {"id": {"_id": last_id}, **SPOT_CHECKS}
    return evaluate_selectors(docs, selectors, fields)
