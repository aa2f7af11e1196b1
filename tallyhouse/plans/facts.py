"""Load votes into the fact table and reconstruct source votes from facts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.tariff import Tariff, vote_cost
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.plans.census import HotKeys
from tallyhouse.plans.screening import Lookups, is_accepted, validate_votes
from tallyhouse.plans.star_schema import (
    DIM_PARTICIPANT,
    DIM_TIME,
    DIM_VIEWER,
    FACT_VOTE,
    REJECTED_VOTES,
    VIEWER_KEY_MAP,
    require_integrity,
)
from tallyhouse.schemas import VOTES
from tallyhouse.session import unsorted_writes
from tallyhouse.sources.store import Draft, Release, Table


def add_facts(
    draft: Draft, votes: DataFrame, hot_keys: HotKeys, tariff: Tariff
) -> DataFrame:
    """Append each vote to the fact table or quarantine. Return the new, integrity-checked facts.

    A vote is priced by its stated edition, but stored under the edition that its date belongs to.
    """
    validated = validate_votes(votes, Lookups.of_star(draft, hot_keys))
    year_cols = {"stated_year": col("edition_year"), "edition_year": col("fact_year")}
    priced = validated.withColumns({"cost": vote_cost(tariff), **year_cols})
    with unsorted_writes(priced.sparkSession):
        facts, _ = draft.append_split(priced, is_accepted(), FACT_VOTE, REJECTED_VOTES)
    require_integrity(draft, facts)
    return facts


def with_natural_keys(star: Release, facts: DataFrame) -> DataFrame:
    """Add the natural keys (viewer ID, category, participant name and date) to the facts."""
    return _join_dimensions(star, facts, VIEWER_KEY_MAP)


def facts_to_votes(star: Release, facts: DataFrame) -> DataFrame:
    """Reconstruct the source vote rows from the facts."""
    votes = with_natural_keys(star, facts).withColumn(
        "edition_year", col("stated_year")
    )
    return votes.select(*VOTES.names)


def denormalize(star: Release, facts: DataFrame) -> DataFrame:
    """Join all attributes of the three dimensions onto the facts."""
    return _join_dimensions(star, facts, DIM_VIEWER)


def _join_dimensions(star: Release, facts: DataFrame, viewer_table: Table) -> DataFrame:
    # The viewer table grows with the audience, so join it first, while the rows are still narrow.
    return (
        lookup(facts, star.read(viewer_table), ["viewer_sk"])
        .join(broadcast_if_small(star.read(DIM_PARTICIPANT)), "participant_sk")
        .join(broadcast_if_small(star.read(DIM_TIME).drop("edition_year")), "time_sk")
    )
