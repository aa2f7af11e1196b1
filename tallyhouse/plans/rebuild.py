"""Full refresh of the star schema from the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.functions.tariff import TARIFF, Tariff
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.census import VoteStats, HotKeys
from tallyhouse.plans.dimensions import extend_dimensions
from tallyhouse.plans.facts import add_facts, with_natural_keys
from tallyhouse.plans.star_schema import (
    DIMENSIONS,
    FACT_KEY,
    FACT_VOTE,
    REJECTED_VOTES,
    reset_star,
)
from tallyhouse.schemas import VOTE_KEY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.store import Draft, Release, Store
from tallyhouse.sources.tables import Sources

STAR_TABLES = (*DIMENSIONS.values(), FACT_VOTE, REJECTED_VOTES)


def write_star(
    draft: Draft, sources: Sources, votes: DataFrame, tariff: Tariff = TARIFF
) -> None:
    """Rebuild the star schema in ``draft`` from ``votes``. Raises on a key constraint violation."""
    reset_star(draft)
    with ScratchSpace(sources.spark) as scratch:
        vote_stats = VoteStats.of(votes, scratch)
        hot_keys, _ = run_concurrently(
            sources.spark,
            lambda: HotKeys.of(votes, vote_stats),
            lambda: extend_dimensions(draft, sources, vote_stats, scratch),
        )
        add_facts(draft, votes, hot_keys, tariff)


def publish_star(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    tariff: Tariff = TARIFF,
) -> Release:
    """Build the star schema from all votes and publish it to ``target`` as a single release."""
    sources = Sources(spark, source_dir)
    store = Store(spark, target)
    with store.draft() as draft:
        write_star(draft, sources, sources.read("votes"), tariff)
    return store.latest()


def rebuild_star(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild the star schema, quarantine invalid votes and return each table's row count.

    The fact and rejected vote counts sum to the source vote count. A rerun replaces the tables.
    """
    star = publish_star(spark, source_dir, target)
    return union_by_name(
        star.read(table).select(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in STAR_TABLES
    )


def load_fact_vote(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Load the fact table and return its rows with their cost, natural keys and surrogate keys."""
    star = publish_star(spark, source_dir, target)
    return with_natural_keys(star, star.read(FACT_VOTE)).select(
        *VOTE_KEY, "edition_year", "vote", "vote_mode", "cost", *FACT_KEY
    )
