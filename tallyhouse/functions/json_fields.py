"""Strict JSON parsing: values are never coerced, and an invalid field does not affect the others.

Spark has two JSON parsers. ``from_json`` is fast, but coerces any value to a string when asked for
one and is permissive with malformed input. Variants preserve every JSON type, at about five times
the cost. So ``from_json`` runs first, with a variant fallback only where its result may be wrong.

Both parsers stop after the first value, so the text is wrapped in an envelope: an array holding the
text followed by a sentinel. The sentinel is the second element only if the text is exactly one
complete value. Input cannot spoof the sentinel or the envelope, because their key is random.
"""

from collections.abc import Iterator
from decimal import Context, Decimal
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    lower,
    rlike,
    schema_of_variant,
    struct,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from tallyhouse.functions.columns import any_of, evaluate_once
from tallyhouse.schemas import BOOLEAN, STRING, build_schema

ENTRIES_TYPE = MapType(STRING, VariantType())
SENTINEL_KEY = f"seal{uuid4().hex}"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Strings that from_json could have coerced from an object, an array, a boolean or a number.
NON_STRING_PATTERN = (
    r"^([\[{]|(true|false|-?\d+(\.\d+)?([eE][-+]?\d+)?|\"?-?Infinity\"?)$)"
)


def fast_parse_json(text: Column, schema: StructType) -> Column:
    """Parse with ``from_json``. Pass the result to :func:`parse_typed_object` as its own column."""
    lenient_schema = build_schema(
        **{
            f.name: DoubleType() if _is_decimal(f) else f.dataType
            for f in schema.fields
        }
    )
    envelope_schema = build_schema(
        **{
            SENTINEL_KEY: ArrayType(
                build_schema(lenient_schema, **{SENTINEL_KEY: BOOLEAN})
            )
        },
        error=STRING,
    )
    return from_json(_wrap_in_envelope(text), envelope_schema, STRICT_JSON_OPTIONS)


def parse_typed_object(text: Column, fast_parsed: Column, schema: StructType) -> Column:
    """Parse the top-level fields in ``schema``; null unless ``text`` is one complete JSON object.

    A field is null when missing or of another JSON type. Integer fields take only numbers that fit
    and have no fraction or exponent; decimal fields take any number that fits, rounded half up.
    """
    record, sentinel = (get(fast_parsed[SENTINEL_KEY], index) for index in (0, 1))
    needs_fallback = any_of(
        [fast_parsed["error"].isNotNull(), *_fallback_conditions(record, schema)]
    )
    fast_result = when(
        sentinel[SENTINEL_KEY] & record.isNotNull(),
        struct(*(record[name] for name in schema.names)),
    )

    def build_struct(entries: Column) -> Column:
        typed_values = (
            cast_variant(entries[field.name], field.dataType) for field in schema
        )
        return when(entries.isNotNull(), struct(*typed_values))

    variant_result = evaluate_once(parse_object_entries(text), build_struct)
    return when(needs_fallback, variant_result.cast(schema)).otherwise(
        fast_result.try_cast(schema)
    )


def parse_object_entries(text: Column) -> Column:
    """Return a map of field name to variant; null unless ``text`` is one complete JSON object."""

    def unwrap_envelope(envelope: Column) -> Column:
        has_sentinel = try_variant_get(
            envelope, f"$.{SENTINEL_KEY}[1].{SENTINEL_KEY}", "boolean"
        )
        entries = try_variant_get(
            envelope, f"$.{SENTINEL_KEY}[0]", ENTRIES_TYPE.simpleString()
        )
        return when(has_sentinel, entries)

    return evaluate_once(try_parse_json(_wrap_in_envelope(text)), unwrap_envelope)


def get_value_at_path(entries: Column, path: str) -> Column:
    """Return the variant at a dot-separated field path, or null if it is missing."""
    root_key, *nested_keys = path.split(".")
    value = entries[root_key]
    for key in nested_keys:
        value = value.try_cast(ENTRIES_TYPE)[key]
    return value


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``; null if its JSON type differs or the value does not fit."""
    if isinstance(data_type, IntegralType):
        type_pattern = "^BIGINT"
    elif isinstance(data_type, FractionalType):
        type_pattern = "^(BIGINT|DECIMAL|DOUBLE)"
    else:
        type_pattern = f"^{data_type.typeName().upper()}"
    return when(schema_of_variant(value).rlike(type_pattern), value.try_cast(data_type))


def equals_json(value: Column, expected: object) -> Column:
    """Check that a variant is present and matches a Python scalar in JSON type and value.

    Numbers compare by value, regardless of notation. ``None`` represents JSON null.
    """
    if expected is None:
        return is_variant_null(value)
    if isinstance(expected, bool | str):
        return (
            cast_variant(value, STRING if isinstance(expected, str) else BOOLEAN)
            == expected
        )
    if not isinstance(expected, int | float | Decimal):
        raise TypeError(
            f"A field can be compared with a JSON scalar only, not with {expected!r}"
        )
    # A variant stores numbers with an exponent as doubles, and all other numbers exactly, without
    # trailing zeros.
    variant_type = variant_kind(value)
    expected_decimal = Decimal(str(expected or 0)).normalize(Context(prec=400))
    is_exact_match = (json_type(variant_type) == "number") & (
        value.cast(STRING) == f"{expected_decimal:f}"
    )
    return when(
        variant_type == "DOUBLE", value.cast("double") == float(expected)
    ).otherwise(is_exact_match)


def is_truthy(value: Column) -> Column:
    """Return false for a variant that is missing, null, false, zero or the empty string."""
    is_falsy = any_of(
        equals_json(value, falsy).eqNullSafe(True) for falsy in (None, False, 0, "")
    )
    return value.isNotNull() & ~is_falsy


def variant_kind(value: Column) -> Column:
    """Return the Spark type name of a variant, without its nested types."""
    return substring_index(schema_of_variant(value), "<", 1)


def json_type(variant_type: Column) -> Column:
    """Map a :func:`variant_kind` to a JSON type: null, boolean, number, string, array or object."""
    type_name = lower(variant_type)
    is_json_name = type_name.isin("boolean", "string", "array", "object")
    return (
        when(is_json_name, type_name)
        .when(type_name == "void", "null")
        .otherwise("number")
    )


def may_contain_value(text: Column, value: object) -> Column:
    """Build a cheap prefilter on raw JSON that is true wherever some field could equal ``value``.

    An integer has only one representation, as does a string unless the text contains an escape.
    """
    if isinstance(value, str):
        return text.contains(value) | text.contains("\\")
    return text.contains(str(value)) if type(value) is int else lit(True)


def _is_decimal(field: StructField) -> bool:
    return isinstance(field.dataType, DecimalType)


def _wrap_in_envelope(text: Column) -> Column:
    return concat(
        lit(f'{{"{SENTINEL_KEY}":['), text, lit(f',{{"{SENTINEL_KEY}":true}}]}}')
    )


def _fallback_conditions(record: Column, schema: StructType) -> Iterator[Column]:
    """Yield the conditions under which the fast parse may be wrong despite reporting no error."""
    for field in schema:
        if field.dataType == STRING:
            yield rlike(record[field.name], lit(NON_STRING_PATTERN))
        elif _is_decimal(field):
            rounding_remainder = (
                F.abs(record[field.name]) * 10**field.dataType.scale % 1
            )
            yield F.abs(rounding_remainder - 0.5) < 1e-3
