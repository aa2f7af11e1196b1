"""Vote statistics from one narrow scan, used to find a load's days, voters and hot keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, grouping, xxhash64

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.integrity import count_by_key
from tallyhouse.operators.joins import LOADS_PER_PARTITION
from tallyhouse.operators.sizing import compute_partition_count
from tallyhouse.schemas import VOTE_KEY, VOTER_KEY
from tallyhouse.sources.scratch import ScratchSpace

DAY = ("edition_year", "vote_date")


@dataclass(frozen=True)
class VoteStats:
    """Vote counts (``row_count``) per day and per voter, including null keys."""

    days: DataFrame
    voters: DataFrame

    @classmethod
    def of(cls, votes: DataFrame, scratch: ScratchSpace) -> VoteStats:
        counts = votes.groupingSets([DAY, VOTER_KEY], *DAY, *VOTER_KEY).agg(
            count("*").alias("row_count"), (grouping("vote_date") == 0).alias("is_day")
        )
        counts = scratch.keep(counts, "census")
        days = counts.filter("is_day").select(*DAY, "row_count")
        return cls(days, counts.filter("NOT is_day").select(*VOTER_KEY, "row_count"))

    def plus(self, votes: DataFrame) -> VoteStats:
        """Return the statistics with ``votes`` added, without rescanning votes already counted."""

        def merge_counts(counts: DataFrame, key: tuple[str, ...]) -> DataFrame:
            combined = counts.unionByName(count_by_key(votes, key))
            return combined.groupBy(*key).agg(F.sum("row_count").alias("row_count"))

        return VoteStats(
            merge_counts(self.days, DAY), merge_counts(self.voters, VOTER_KEY)
        )


@dataclass(frozen=True)
class HotKeys:
    """Keys whose row count exceeds the skew threshold, a fraction of a shuffle partition.

    ``viewers`` holds the salt count (``ways``) for each hot ``viewer_hash``, and ``votes`` lists the
    hot vote keys. Each has fewer than ``LOADS_PER_PARTITION`` rows per shuffle partition, so both
    can be broadcast. ``n_votes`` is the total vote count across all keys.
    """

    viewers: DataFrame
    votes: DataFrame
    n_votes: int

    @classmethod
    def of(cls, votes: DataFrame, stats: VoteStats) -> HotKeys:
        """Detect hot keys. Only hot viewers can have hot vote keys, so only they are recounted."""
        spark = votes.sparkSession
        row_count = col("row_count")
        n_votes = stats.days.agg(F.sum(row_count)).collect()[0][0] or 0
        threshold = max(
            n_votes / (compute_partition_count(spark, n_votes) * LOADS_PER_PARTITION), 1
        )
        viewer_hash = xxhash64("viewer_id")
        hot_voters = stats.voters.filter(row_count > threshold).groupBy(
            viewer_hash.alias("viewer_hash")
        )
        viewer_totals = hot_voters.agg(F.sum(row_count).alias("row_count"))
        salt_counts = viewer_totals.select(
            "viewer_hash", ceil(row_count / threshold).alias("ways")
        ).toArrow()
        hot_viewers = spark.createDataFrame(salt_counts)
        keys = votes.select(*VOTE_KEY)
        if not salt_counts:
            return cls(hot_viewers, keys.limit(0), n_votes)
        candidates = keys.join(
            broadcast(hot_viewers), viewer_hash == col("viewer_hash"), "left_semi"
        )
        hot_votes = count_by_key(
            candidates.filter(all_not_null(*VOTE_KEY)), VOTE_KEY
        ).filter(row_count > threshold)
        return cls(
            hot_viewers,
            spark.createDataFrame(hot_votes.select(*VOTE_KEY).toArrow()),
            n_votes,
        )
