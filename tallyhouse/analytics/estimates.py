"""Approximate aggregations using bounded-size sketches, and stratified sampling for audits."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.analytics.turnout import get_viewer_editions
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.tariff import TARIFF, Tariff, vote_cost
from tallyhouse.operators.integrity import count_by_key
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.schemas import BINARY, LONG, STRING, VOTES, build_schema
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.store import Store, Table
from tallyhouse.sources.tables import Sources

VOTER_SKETCHES = Table(
    "voter_sketches", build_schema(edition_year=LONG, vote_mode=STRING, sketch=BINARY)
)

# 2^14 HyperLogLog registers give a standard error of 0.8% using at most 16 KB.
REACH_SKETCH_PRECISION = 14


def _add_salt(df: DataFrame) -> DataFrame:
    """Add a ``lane`` salt for two-stage aggregation, so no task merges every mapper's sketch."""
    num_buckets = math.isqrt(get_shuffle_partitions(df.sparkSession))
    return df.withColumn("lane", spark_partition_id() % num_buckets)


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct voters per edition and mode, per edition and overall from sketches."""
    grouping_sets = {
        "mode": ["edition_year", "vote_mode"],
        "edition": ["edition_year"],
        "all": [],
    }
    voters = hll_sketch_estimate(hll_union_agg("sketch")).alias("voters")
    totals = union_by_name(
        sketches.groupBy(*group_cols).agg(lit(level).alias("level"), voters)
        for level, group_cols in grouping_sets.items()
    )
    return totals.select("level", "edition_year", "vote_mode", "voters")


def approx_voter_reach(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Store a HyperLogLog sketch of voters per edition and mode, and estimate reach from them."""
    sources = Sources(spark, source_dir)
    votes = sources.listed(
        sources.read("votes").filter(all_not_null("viewer_id")), "edition_year"
    )
    sketches = (
        _add_salt(votes)
        .groupBy("edition_year", "vote_mode", "lane")
        .agg(hll_sketch_agg("viewer_id", REACH_SKETCH_PRECISION).alias("sketch"))
        .groupBy("edition_year", "vote_mode")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    return estimate_reach_from_sketches(
        Store(spark, target).replace(VOTER_SKETCHES, sketches)
    )


def approx_spend_quantiles(
    spark: SparkSession,
    source_dir: str,
    *,
    percents: Sequence[int] = (50, 90, 99),
    tariff: Tariff = TARIFF,
) -> DataFrame:
    """Estimate percentiles of spend per paying viewer in each edition.

    Each estimate is an actual viewer's spend, within 0.05% of the target rank.
    """
    cost = vote_cost(tariff)
    paid_votes = (
        Sources(spark, source_dir)
        .read("votes")
        .filter(all_not_null("viewer_id") & (cost > 0))
    )
    viewer_spend = paid_votes.groupBy("edition_year", "viewer_id").agg(
        F.sum(cost).alias("spend")
    )
    edition_stats = viewer_spend.groupBy("edition_year").agg(
        count("*").alias("payers"),
        percentile_approx("spend", [p / 100 for p in percents], 2000).alias("spends"),
    )
    quantiles = explode(map_from_arrays(lit(list(percents)), "spends"))
    return edition_stats.select("*", quantiles.alias("percent", "spend")).select(
        "edition_year", "percent", "payers", "spend"
    )


def approx_heavy_voters(
    spark: SparkSession, source_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find the accounts that cast at least ``share`` of an edition's votes, in one pass.

    Only frequent-item sketches are shuffled. Their count error is less than ``share / 4`` of the
    edition's votes, so a threshold of ``0.75 * share`` finds every heavy hitter and excludes all
    accounts below ``share / 2``.
    """
    # A sketch that tracks n items has a count error of at most 2.625 / n of its input rows.
    max_items_tracked = math.ceil(12 / share)
    top_k = math.ceil(2 / share)
    partial_sketches = (
        _add_salt(get_viewer_editions(Sources(spark, source_dir)))
        .groupBy("edition_year", "lane")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(viewer_id, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    edition_sketches = partial_sketches.groupBy("edition_year").agg(
        F.sum("rows").alias("edition_rows"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_voters = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return edition_sketches.select(
        "edition_year", top_voters.alias("viewer_id", "vote_rows"), "edition_rows"
    ).filter(col("vote_rows") >= 0.75 * share * col("edition_rows"))


def audit_sample(
    spark: SparkSession, source_dir: str, *, size: int = 200, seed: int = 0
) -> DataFrame:
    """Randomly sample ``size`` votes from each known edition, with sampling weights.

    A row's random value (``lot``) is a hash of its file position, so duplicate rows are sampled
    separately and the same files produce the same sample on any cluster.
    """
    sources = Sources(spark, source_dir)
    votes = sources.read("votes")
    edition_counts = sources.listed(
        count_by_key(votes, ["edition_year"]), "edition_year"
    )
    edition_counts = broadcast_if_small(
        ScratchSpace(spark).keep(edition_counts, "edition-sizes")
    )
    row_hash = xxhash64(
        lit(seed), "_metadata.file_name", "_metadata.row_index", "received_at"
    )
    hashed_votes = votes.withColumn("lot", row_hash / 2.0**64 + 0.5).join(
        edition_counts, "edition_year"
    )

    # Pre-filter to rank only the lowest hashes. The chance that under `size` pass is below 1e-200.
    candidates = hashed_votes.filter(col("lot") * col("row_count") <= 4 * size + 1000)
    rank = row_number().over(
        Window.partitionBy("edition_year").orderBy("lot", *VOTES.names)
    )
    weight = col("row_count") / least("row_count", lit(size))
    return (
        candidates.withColumn("rank", rank)
        .filter(col("rank") <= size)
        .select(*VOTES.names, weight.alias("weight"))
    )
