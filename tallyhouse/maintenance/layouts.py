"""Partitioned and bucketed copies of the source tables that speed up reads in place of indexes."""

import math

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
)

from tallyhouse.functions.columns import isin_null_safe
from tallyhouse.operators.integrity import count_by_key
from tallyhouse.operators.sizing import estimate_bytes, measured
from tallyhouse.schemas import VOTES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import CatalogTable, build_table_name
from tallyhouse.sources.store import Store, Table
from tallyhouse.sources.tables import Sources

VOTES_BY_EDITION = Table("votes_by_edition", VOTES, partition_by="edition_year")

FILE_BYTES = 128 * 2**20
BUCKET_BYTES = 256 * 2**20
FEWEST_BUCKETS, MOST_BUCKETS = 8, 100_000


def layout_by_edition(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write a copy of the votes partitioned by edition and sorted by participant and date.

    This enables partition pruning on edition and file skipping on participant. The input partition
    ID is the last range key, so even one participant's busiest date is split across several tasks.
    """
    range_cols = ("edition_year", "participant_name", "vote_date", "input_partition")
    votes = Sources(spark, source_dir).read("votes")
    # Set the count explicitly, or Spark would coalesce ranges of highly compressible repeated votes.
    num_partitions = max(
        estimate_bytes(votes) // FILE_BYTES, spark.sparkContext.defaultParallelism
    )
    salted = votes.withColumn("input_partition", spark_partition_id())
    partitioned = salted.repartitionByRange(num_partitions, *range_cols)
    return Store(spark, target).replace(
        VOTES_BY_EDITION, partitioned.sortWithinPartitions(*range_cols[:-1])
    )


def _compute_bucket_count(votes: DataFrame) -> int:
    """Size buckets by in-memory rather than compressed size, as one task sorts a whole bucket."""
    return min(
        max(math.ceil(measured(votes).bytes / BUCKET_BYTES), FEWEST_BUCKETS),
        MOST_BUCKETS,
    )


def _find_hot_viewers(votes: DataFrame, buckets: int) -> list[int | None]:
    """Return viewer IDs that each fill over half a bucket (always fewer than ``2 * buckets``)."""
    threshold = votes.count() / (2 * buckets)
    hot_keys = count_by_key(votes, ["viewer_id"]).filter(col("row_count") > threshold)
    return [row.viewer_id for row in hot_keys.collect()]


def _create_bucketed_writer(rows: DataFrame, buckets: int) -> DataFrameWriter:
    return rows.write.bucketBy(buckets, "viewer_id")


def bucket_votes(copy: CatalogTable, votes: DataFrame, buckets: int) -> None:
    """Recreate ``copy`` from the votes, bucketed by viewer.

    Rows with hot keys bypass the shuffle and go to the ``is_busy=true`` partition, where they can
    be read file by file instead of as one oversized bucket.
    """
    hot_ids = _find_hot_viewers(votes, buckets)
    flagged = votes.withColumn(
        "is_busy", isin_null_safe("viewer_id", hot_ids).eqNullSafe(True)
    )
    regular_votes = flagged.filter(~col("is_busy")).repartition(buckets, "viewer_id")
    all_votes = (
        regular_votes.union(flagged.filter("is_busy")) if hot_ids else regular_votes
    )
    copy.recreate(_create_bucketed_writer(all_votes, buckets).partitionBy("is_busy"))


def bucket_viewers(copy: CatalogTable, viewers: DataFrame, buckets: int) -> None:
    """Recreate ``copy`` from the viewers, bucketed like the votes so that joins need no shuffle."""
    copy.recreate(
        _create_bucketed_writer(viewers.repartition(buckets, "viewer_id"), buckets)
    )


def compute_viewer_totals(votes: CatalogTable, viewers: CatalogTable) -> DataFrame:
    """Return every viewer with their vote row and scored vote counts, from the bucketed tables."""

    def count_votes(df: DataFrame, alias: str) -> DataFrame:
        counts = struct(
            count("*").alias("vote_rows"), count("vote").alias("total_votes")
        )
        return df.groupBy("viewer_id").agg(counts.alias(alias))

    bucketed_votes = votes.read()
    file_votes = votes.spark.read.schema(bucketed_votes.schema).parquet(
        votes.location()
    )
    # There are fewer than 2 * buckets hot keys, which bounds the size of this broadcast.
    hot_totals = broadcast(count_votes(file_votes.filter("is_busy"), "busy"))
    regular_totals = count_votes(bucketed_votes.filter(~col("is_busy")), "ordinary")
    joined = (
        viewers.read()
        .join(regular_totals, "viewer_id", "left")
        .join(hot_totals, "viewer_id", "left")
    )
    total_cols = {
        name: coalesce(f"ordinary.{name}", f"busy.{name}", lit(0))
        for name in ("vote_rows", "total_votes")
    }
    return joined.withColumns(total_cols).drop("ordinary", "busy")


def layout_by_viewer(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    prefix: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write identically bucketed copies of votes and viewers, and return vote totals per viewer.

    Creates or replaces the catalog tables ``<prefix>_votes`` and ``<prefix>_viewers``. The default
    prefix is ``build_table_name("by_viewer", target or source_dir)``.
    """
    sources = Sources(spark, source_dir)
    prefix = prefix or build_table_name("by_viewer", target or source_dir)
    buckets = buckets or _compute_bucket_count(sources.read("votes"))
    votes = CatalogTable(spark, f"{prefix}_votes", target)
    viewers = CatalogTable(spark, f"{prefix}_viewers", target)
    run_concurrently(
        spark,
        lambda: bucket_votes(votes, sources.read("votes"), buckets),
        lambda: bucket_viewers(viewers, sources.read("viewers"), buckets),
    )
    return compute_viewer_totals(votes, viewers)
