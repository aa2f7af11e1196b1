"""Validate votes before they are loaded into the fact table and record rejection reasons."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    spark_partition_id,
    when,
    xxhash64,
    year,
)

from tallyhouse.functions.columns import all_not_null, concat_true_names
from tallyhouse.operators.integrity import count_by_key
from tallyhouse.operators.joins import prefilter_by_batch_keys
from tallyhouse.operators.sizing import repartition_by_key, broadcast_if_small
from tallyhouse.plans.census import VoteStats, HotKeys
from tallyhouse.plans.dimensions import get_voting_days
from tallyhouse.plans.star_schema import KEY_MAPS
from tallyhouse.schemas import MAX_MODE_LENGTH, VOTE_KEY, VOTER_KEY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.store import Release
from tallyhouse.sources.tables import Sources

# Bit widths of the sort key's components: vote year, viewer ID and a hash of the full vote key.
YEAR_BITS, VIEWER_BITS, HASH_BITS = 6, 38, 19


@dataclass(frozen=True)
class Lookups:
    """Lookup tables for vote validation, each with one row per key, and the votes' ``hot`` keys.

    The name and date lookups include match counts, so an ambiguous key flags a vote instead of
    causing join fan-out.
    """

    names: DataFrame
    dates: DataFrame
    voters: DataFrame
    hot: HotKeys

    @classmethod
    def of_sources(
        cls, sources: Sources, votes: DataFrame, scratch: ScratchSpace
    ) -> Lookups:
        """Build validation-only lookups from the source tables. No star schema is required."""
        vote_stats = VoteStats.of(votes, scratch)
        dates = count_by_key(
            get_voting_days(sources, vote_stats.days), ["vote_date"], "date_matches"
        )
        stored_dates, hot_keys = run_concurrently(
            sources.spark,
            lambda: scratch.keep(dates, "dates"),
            lambda: HotKeys.of(votes, vote_stats),
        )
        names = count_by_key(
            sources.placed_participants(), ["participant_name"], "name_matches"
        )
        return cls(
            names, stored_dates, sources.placed_viewers().select("viewer_id"), hot_keys
        )

    @classmethod
    def of_star(cls, star: Release, hot_keys: HotKeys) -> Lookups:
        """Build lookups from the key maps, which include surrogate keys and each date's edition."""
        return cls(*map(star.read, KEY_MAPS), hot_keys)


def _build_sort_key() -> Column:
    """Build a bit-packed sort key that is equal for duplicate vote keys and rarely collides.

    Sorting on it first avoids most string comparisons. It also orders votes by year and then by
    viewer, which matches the fact table's storage layout.
    """
    sort_key = pmod(year("vote_date"), 2**YEAR_BITS).cast("long")
    for component, bits in (
        (col("viewer_id"), VIEWER_BITS),
        (xxhash64(*VOTE_KEY), HASH_BITS),
    ):
        sort_key = shiftleft(sort_key, bits) + component.bitwiseAND(2**bits - 1)
    return sort_key


def _flag_duplicates_and_join_voters(
    votes: DataFrame, voters: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add ``is_repeated`` and the columns of ``voters``, in one shuffle and one sort of the votes.

    Votes are partitioned by voter, which co-locates duplicates. Skewed viewers are salted by a
    hash of name and date, so duplicates stay in the same partition. Rows that need no co-location
    are spread across all salt buckets: a key containing a null is never a duplicate, and a hot
    vote key always is.

    The task count scales with the votes, and each task builds a hash table of its voters. If voters
    outnumber votes, it might not fit in memory, so a sort-merge join is used at the cost of a
    second sort.
    """
    voter_key = [column for column in VOTER_KEY if column in voters.columns]
    other_key_cols = [column for column in VOTE_KEY if column not in voter_key]

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        is_hot_viewer = xxhash64("viewer_id") == col("viewer_hash")
        with_bucket_counts = df.join(broadcast(hot_keys.viewers), is_hot_viewer, "left")
        return with_bucket_counts.withColumn("lot", salt).drop(
            *hot_keys.viewers.columns
        )

    hot_votes = broadcast(hot_keys.votes.withColumn("is_hot", lit(True)))
    with_hot_flag = votes.join(hot_votes, list(VOTE_KEY), "left")
    is_hot = isnotnull("is_hot")
    has_complete_key = all_not_null(*VOTE_KEY)
    row_hash = xxhash64(spark_partition_id(), *votes.columns)
    salt_hash = when(has_complete_key & ~is_hot, xxhash64(*other_key_cols)).otherwise(
        row_hash
    )
    n_buckets = coalesce("ways", lit(1))
    # The salt must not be constant-foldable, or the window and join cannot reuse this partitioning.
    salted_votes = repartition_by_key(
        add_salt(with_hot_flag, pmod(salt_hash, n_buckets)),
        hot_keys.n_votes,
        *voter_key,
        "lot",
    )

    key_count = count("*").over(
        Window.partitionBy(_build_sort_key(), *voter_key, "lot", *other_key_cols)
    )
    with_duplicate_flag = salted_votes.withColumn(
        "is_repeated", is_hot | (has_complete_key & (key_count > 1))
    )
    salted_voters = add_salt(
        prefilter_by_batch_keys(voters, votes, "viewer_id"),
        explode(sequence(lit(0), n_buckets - 1)),
    )
    join_strategy = "shuffle_hash" if voters.count() <= hot_keys.n_votes else "merge"
    return with_duplicate_flag.join(
        salted_voters.hint(join_strategy), [*voter_key, "lot"], "left"
    ).drop("lot", "is_hot")


def validate_votes(votes: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row per vote with validation columns and rejection ``reasons`` (empty if valid).

    The validation columns are ``name_matches``, ``date_matches``, ``has_viewer`` and
    ``is_repeated``.
    """
    voters = lookups.voters.withColumn("has_viewer", lit(True))
    enriched = _flag_duplicates_and_join_voters(votes, voters, lookups.hot)
    enriched = enriched.join(
        broadcast_if_small(lookups.names), "participant_name", "left"
    )
    enriched = enriched.join(broadcast_if_small(lookups.dates), "vote_date", "left")
    validation_cols = {
        "name_matches": coalesce("name_matches", lit(0)),
        "date_matches": coalesce("date_matches", lit(0)),
        "has_viewer": col("has_viewer").isNotNull() & col("vote_category").isNotNull(),
    }
    reasons = {
        "participant": col("name_matches") != 1,
        "time": col("date_matches") != 1,
        "viewer": ~col("has_viewer"),
        "repeated": col("is_repeated"),
        "mode": mode_too_long(),
    }
    return enriched.withColumns(validation_cols).withColumn(
        "reasons", concat_true_names(reasons)
    )


def mode_too_long() -> Column:
    return length("vote_mode") > MAX_MODE_LENGTH


def is_accepted() -> Column:
    """Return a predicate matching the votes that passed validation."""
    return col("reasons") == ""
