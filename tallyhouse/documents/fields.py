"""The vote document schema and readers for arbitrary fields of a schemaless collection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lit,
    parse_json,
    to_json,
    variant_get,
)
from pyspark.sql.types import DataType, IntegralType

from tallyhouse.functions.json_fields import (
    equals_json,
    fast_parse_json,
    is_truthy,
    parse_object_entries,
    parse_typed_object,
    cast_variant,
    get_value_at_path,
)
from tallyhouse.schemas import INT, LONG, PRICE, STRING, build_schema
from tallyhouse.sources.tables import Sources

# Document fields in write order, using this library's column names.
DOCUMENT_SCHEMA = build_schema(
    viewer_sk=LONG,
    viewer_age_group=STRING,
    viewer_county=STRING,
    viewer_category=STRING,
    participant_sk=LONG,
    participant_name=STRING,
    participant_county=STRING,
    time_sk=LONG,
    edition_year=LONG,
    vote_date=STRING,
    vote=INT,
    cost=PRICE,
    vote_mode=STRING,
)

# Maps column names to JSON field names where the two differ.
JSON_NAMES = {"doc_id": "_id", "time_sk": "timeSK"}


def json_name(column: str) -> str:
    return JSON_NAMES.get(column, column)


def column_name(field: str) -> str:
    return next((column for column, name in JSON_NAMES.items() if name == field), field)


def with_fields(docs: DataFrame, *columns: str) -> DataFrame:
    """Add ``is_object`` and the requested fields parsed from ``body``, preserving every row.

    Missing or mistyped fields are null, as are all fields of a body that is not a JSON object.
    Request only the fields you need, since the parser skips the rest. Supports streaming DataFrames.
    """
    schema = build_schema(
        **{json_name(column): DOCUMENT_SCHEMA[column].dataType for column in columns}
    )
    body = col("body")
    parsed_df = (
        docs.withColumn("_reading", fast_parse_json(body, schema)).withColumn(
            "_fields", parse_typed_object(body, col("_reading"), schema)
        )
        # Explode a one-element array so the parse is not duplicated into each downstream filter.
        .withColumn("_fields", explode(array("_fields")))
    )
    typed_columns = {column: col(f"_fields.{json_name(column)}") for column in columns}
    return parsed_df.withColumns(
        {"is_object": isnotnull("_fields"), **typed_columns}
    ).drop("_reading", "_fields")


def parse_objects(docs: DataFrame) -> DataFrame:
    """Return the documents that are JSON objects, with all their fields parsed into ``entries``.

    This is slower than :func:`with_fields`, but supports undeclared fields.
    """
    parsed_df = docs.withColumn(
        "entries", explode(array(parse_object_entries(col("body"))))
    )
    return parsed_df.filter(isnotnull("entries"))


def get_variant_field(name: str) -> Column:
    """Return a field from :func:`parse_objects` as a variant. ``_id`` always maps to ``doc_id``."""
    if column_name(name) == "doc_id":
        return col("doc_id").cast("variant")
    return get_value_at_path(col("entries"), json_name(name))


def resolve_field_type(name: str, sql_type: str | None = None) -> DataType | None:
    """Resolve a field's type from ``sql_type``, falling back to its declared type or None."""
    declared_types = {"doc_id": STRING} | {
        field.name: field.dataType for field in DOCUMENT_SCHEMA
    }
    return (
        DataType.fromDDL(sql_type)
        if sql_type
        else declared_types.get(column_name(name))
    )


def get_typed_field(name: str, sql_type: str | None = None) -> Column:
    """Cast :func:`get_variant_field` to the type given by :func:`resolve_field_type`.

    Mistyped values become null. A field with no resolved type is returned as JSON text.
    """
    return _cast_or_to_json(get_variant_field(name), resolve_field_type(name, sql_type))


def _cast_or_to_json(value: Column, data_type: DataType | None) -> Column:
    return to_json(value) if data_type is None else cast_variant(value, data_type)


class FieldReader:
    """Builds value expressions and predicates for any field of a ``doc_id``/``body`` collection."""

    def objects(self, docs: DataFrame) -> DataFrame:
        """Return the parsed rows that this reader's column expressions apply to."""
        return parse_objects(docs)

    def variant(self, name: str) -> Column:
        return get_variant_field(name)

    def value(self, name: str, sql_type: str | None = None) -> Column:
        return _cast_or_to_json(self.variant(name), resolve_field_type(name, sql_type))

    def equals(self, name: str, expected: object) -> Column:
        return equals_json(self.variant(name), expected)

    def is_truthy(self, name: str) -> Column:
        return is_truthy(self.variant(name))


class DeclaredFieldReader(FieldReader):
    """An equivalent reader for documents with only declared fields, each in its own typed column.

    A column is converted to a variant only when requested as a type other than its declared one.
    """

    def objects(self, docs: DataFrame) -> DataFrame:
        return docs

    def variant(self, name: str) -> Column:
        if resolve_field_type(name) is None:
            return lit(None).cast("variant")
        return variant_get(
            parse_json(to_json(array(column_name(name)))), "$[0]", "variant"
        )

    def value(self, name: str, sql_type: str | None = None) -> Column:
        if resolve_field_type(name) is not None and resolve_field_type(
            name
        ) == resolve_field_type(name, sql_type):
            return col(column_name(name))
        return super().value(name, sql_type)

    def equals(self, name: str, expected: object) -> Column:
        declared_type = resolve_field_type(name)
        both_strings = declared_type == STRING and type(expected) is str
        both_integers = (
            isinstance(declared_type, IntegralType) and type(expected) is int
        )
        if both_strings or (both_integers and expected.bit_length() < 64):
            return col(column_name(name)) == expected
        return super().equals(name, expected)

    def is_truthy(self, name: str) -> Column:
        if resolve_field_type(name) is None:
            return lit(False)
        return col(column_name(name)) != (
            "" if resolve_field_type(name) == STRING else 0
        )


def get_field_reader(docs: DataFrame) -> FieldReader:
    """Return the reader for ``docs``, which has either a ``body`` or one column per declared field."""
    return FieldReader() if "body" in docs.columns else DeclaredFieldReader()


def read_collection(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Read every document in the source collection and parse the requested fields."""
    return with_fields(Sources(spark, source_dir).read("vote_docs"), *columns)


def filter_with_edition(docs: DataFrame) -> DataFrame:
    """Keep the typed documents that have an edition year. Year 0 is treated as missing."""
    return docs.filter(col("edition_year") != 0)
