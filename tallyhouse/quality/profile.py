"""Column profiling for large source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    explode,
    grouping,
    lit,
    struct,
    when,
)

from tallyhouse.operators.grouping import aggregate_high_cardinality
from tallyhouse.operators.joins import union_by_name
from tallyhouse.schemas import STRING
from tallyhouse.sources.tables import STAR_SOURCES, Sources

# Low-cardinality threshold: a task can hold counts for about this many values per column.
FEW_VALUES = 100_000


def _count_values_multi_column(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts = rows.groupingSets([[column] for column in columns], *columns).agg(
        coalesce(*(when(grouping(name) == 0, name) for name in columns)).alias(
            "column_name"
        ),
        count("*").alias("row_count"),
    )
    value = coalesce(*(col(column).cast(STRING) for column in columns)).alias("value")
    return counts.select("column_name", value, "row_count")


def _count_values_single_column(rows: DataFrame, column: str) -> DataFrame:
    counts = aggregate_high_cardinality(rows, [column], count("*").alias("row_count"))
    value = col(column).cast(STRING).alias("value")
    return counts.select(lit(column).alias("column_name"), value, "row_count")


def _compute_value_counts(table: str, rows: DataFrame) -> DataFrame:
    """Return each column's distinct values as strings, with their exact ``row_count``.

    Columns are classified by approximate distinct count: low-cardinality columns share one pass,
    and the rest are aggregated separately. Values are grouped in their native types, so only
    distinct values are cast to string.
    """
    columns = rows.columns
    estimates = rows.agg(
        *(approx_count_distinct(column, 0.2) for column in columns)
    ).first()
    low_cardinality = [
        column for column, estimate in zip(columns, estimates) if estimate <= FEW_VALUES
    ]
    counts = [
        _count_values_single_column(rows, column)
        for column in columns
        if column not in low_cardinality
    ]
    if low_cardinality:
        counts.append(_count_values_multi_column(rows, low_cardinality))
    # Add a zero count for every column so that an empty table still appears in the result.
    zero_counts = rows.sparkSession.range(1, numPartitions=1).select(
        explode(lit(columns)).alias("column_name"), lit(0).alias("row_count")
    )
    return union_by_name([*counts, zero_counts]).withColumn("table_name", lit(table))


def profile_source_columns(
    spark: SparkSession, source_dir: str, *, tables: Sequence[str] = STAR_SOURCES
) -> DataFrame:
    """Count each source column's nulls and distinct values, and find its most frequent value.

    Run this before a load to detect skewed keys or columns that a feed no longer populates.
    All counts are exact. Ties for the most frequent value are broken by string order.
    """
    sources = Sources(spark, source_dir)
    counts = union_by_name(
        _compute_value_counts(table, sources.read(table)) for table in tables
    )
    row_count = col("row_count")
    value = col("value")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-row_count).alias("rank"), value))
    )
    return counts.groupBy("table_name", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
        count(value).alias("distinct_count"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rank"]).alias("top_count"),
    )
