"""Key constraint checks. Files do not enforce constraints, so each check queries for violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.digests import count_distinct_hashes
from tallyhouse.operators.grouping import aggregate_high_cardinality
from tallyhouse.operators.joins import union_by_name


def count_by_key(
    rows: DataFrame, key: Sequence[str], count_col: str = "row_count"
) -> DataFrame:
    """Return the row count for each distinct key.

    Counts are combined map-side, so hot keys do not skew the shuffle.
    """
    return rows.groupBy(*key).agg(count("*").alias(count_col))


def count_by_key_per_frame(key: Sequence[str], **dfs: DataFrame) -> DataFrame:
    """Return every key found in any input, with one row count column per DataFrame."""
    tagged = union_by_name(
        df.select(*key, lit(name).alias("_frame")) for name, df in dfs.items()
    )
    counts = (count_if(col("_frame") == name).alias(name) for name in dfs)
    return tagged.groupBy(*key).agg(*counts)


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, ignoring those that contain a null."""
    return (
        count_by_key(rows.filter(all_not_null(*key)), key)
        .filter(col("row_count") > 1)
        .select(*key)
    )


def find_primary_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with ``row_count`` and ``has_null``."""
    key_counts = aggregate_high_cardinality(rows, key, count("*").alias("row_count"))
    key_counts = key_counts.withColumn("has_null", ~all_not_null(*key))
    return key_counts.filter((col("row_count") > 1) | col("has_null"))


def find_foreign_key_violations(
    child: DataFrame, parent: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the fully non-null ``child`` keys missing from ``parent``, with ``row_count``."""
    return count_by_key(child.filter(all_not_null(*key)), key).join(
        parent, list(key), "left_anti"
    )


@dataclass(frozen=True)
class KeyProfile:
    """Summary statistics for an integer key.

    ``offenders`` is the number of rows that violate the primary key constraint. ``spans`` maps each
    key column to the range from its minimum to its maximum value.
    """

    rows: int
    offenders: int
    spans: Mapping[str, range]

    def covers(self, child: KeyProfile) -> bool:
        """Return whether this single-column key provably contains every value used by ``child``.

        Unique values that fill their range are contiguous, so a bounds check can replace a join.
        """
        ((column, parent_range),) = self.spans.items()
        child_range = child.spans[column]
        is_contiguous = (
            not self.offenders and self.rows == parent_range.stop - parent_range.start
        )
        return not child_range or (
            is_contiguous
            and child_range[0] in parent_range
            and child_range[-1] in parent_range
        )


def profile_key(rows: DataFrame, key: Sequence[str]) -> KeyProfile:
    """Count primary key violations and compute the value range of each key column.

    A key with no nulls and as many distinct hashes as rows is valid. The exact per-key count runs
    only if that check fails.
    """
    n_rows, n_non_null, *bounds = rows.agg(
        count("*"),
        count_if(all_not_null(*key)),
        *(array(F.min(column), F.max(column)) for column in key),
    ).collect()[0]
    n_violations = 0
    if not n_rows == n_non_null == count_distinct_hashes(rows, key, n_rows):
        (n_violations,) = (
            find_primary_key_violations(rows, key).agg(F.sum("row_count")).collect()[0]
        )
    ranges = (range(0) if low is None else range(low, high + 1) for low, high in bounds)
    return KeyProfile(n_rows, n_violations or 0, dict(zip(key, ranges)))
