"""Column expressions for text, and helpers to add result columns to a DataFrame of any schema."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.functions.columns import evaluate_once, get_unused_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def split_words(text: Column) -> Column:
    """Return the ``WORD_PATTERN`` matches. A one-character split is far faster than matching."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def hash_tokens(tokens: Column) -> Column:
    return transform(tokens, lambda token: xxhash64(token))


def uniform_hash(value: Column) -> Column:
    """Hash a value to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(value), 11) / 2**53


def hash_terms(text: Column) -> Column:
    """Hash each alphanumeric term, ignoring case, whitespace and punctuation."""
    return hash_tokens(extract_matches(lower(text), TERM_PATTERN))


def neighbours(
    items: Column, combine: Callable[[Column, Column], Column], offset: int = 1
) -> Column:
    """Apply ``combine`` to every pair of elements that are ``offset`` positions apart."""

    def combine_pairs(array: Column) -> Column:
        n_pairs = greatest(size(array) - offset, lit(0))
        return zip_with(
            F.slice(array, 1, n_pairs), F.slice(array, offset + 1, n_pairs), combine
        )

    return evaluate_once(items, combine_pairs)


def hash_pairs(hashes: Column, offset: int = 1) -> Column:
    """Hash each pair ``offset`` apart. The inputs are already hashed, so shift and XOR suffice."""
    return neighbours(
        hashes, lambda left, right: shiftleft(left, offset).bitwiseXOR(right), offset
    )


def covered_length(starts: Column, width: int) -> Column:
    """Count the positions covered by the union of windows beginning at the sorted ``starts``."""

    def sum_coverage(array: Column) -> Column:
        lengths = neighbours(
            array, lambda start, next_start: least(next_start - start, lit(width))
        )
        last_length = when(size(array) > 0, width).otherwise(0).cast("long")
        return aggregate(lengths, last_length, lambda acc, x: acc + x)

    return evaluate_once(starts, sum_coverage)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name.

    The struct is produced by a generator (``explode``), which blocks predicate pushdown. It is
    therefore evaluated once per row, however often its fields are referenced.
    """
    temp_name = get_unused_column_name(df, "record")
    exploded_df = df.withColumn(temp_name, explode(F.array(struct_col)))
    fields = {
        name: col(temp_name)[name]
        for name in exploded_df.schema[temp_name].dataType.names
    }
    return exploded_df.withColumns(fields).drop(temp_name)
