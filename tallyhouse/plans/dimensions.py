"""Loaders for the participant, time and viewer dimensions.

Each ``add_*`` step appends the rows missing from its dimension, assigning surrogate keys in
natural-key order. A full load runs the same step on a truncated table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.votes import category_label
from tallyhouse.operators.joins import prefilter_by_batch_keys
from tallyhouse.plans.census import VoteStats
from tallyhouse.plans.key_maps import (
    assign_surrogate_keys,
    find_new_voters,
    find_unmapped_candidates,
)
from tallyhouse.plans.star_schema import (
    DIM_PARTICIPANT,
    DIM_TIME,
    DIM_VIEWER,
    FACT_VOTE,
    PARTICIPANT_KEY_MAP,
    TIME_KEY_MAP,
    VIEWER_KEY_MAP,
    IntegrityError,
)
from tallyhouse.schemas import VOTER_KEY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.store import Draft, Store, Table
from tallyhouse.sources.tables import Sources


def get_voting_days(sources: Sources, votes: DataFrame) -> DataFrame:
    """Return the distinct (edition, date) pairs for known editions, including null dates."""
    return sources.listed(
        votes.select("edition_year", "vote_date").distinct(), "edition_year"
    )


def add_participants(
    draft: Draft, sources: Sources, scratch: ScratchSpace
) -> DataFrame:
    """Append new participants with a known county, even those without votes. Return the new rows."""
    participants = sources.with_county_name(
        sources.read("participants"), "participant_county"
    )
    new_rows = find_unmapped_candidates(
        draft, DIM_PARTICIPANT, participants.drop("county_id")
    )
    keyed = assign_surrogate_keys(
        draft, DIM_PARTICIPANT, "participant_sk", new_rows, new_rows.columns, scratch
    )
    return draft.append(DIM_PARTICIPANT, keyed)


def add_days(
    draft: Draft, sources: Sources, votes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Append the new voting days found in ``votes``. Return the new rows."""
    new_rows = find_unmapped_candidates(
        draft, DIM_TIME, get_voting_days(sources, votes)
    )
    keyed = assign_surrogate_keys(
        draft, DIM_TIME, "time_sk", new_rows, new_rows.columns, scratch
    )
    return draft.append(DIM_TIME, keyed)


def add_voters(
    draft: Draft, sources: Sources, votes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Append one row per new viewer and vote category. Return the new key map rows.

    Viewers without a known county and age group are skipped.
    """
    new_voters = find_new_voters(draft, VIEWER_KEY_MAP, votes)
    viewers = prefilter_by_batch_keys(sources.read("viewers"), votes, "viewer_id")
    enriched = sources.with_viewer_labels(new_voters.join(viewers, "viewer_id"))
    enriched = enriched.select(*VOTER_KEY, "age_group", "viewer_county")
    keyed = assign_surrogate_keys(
        draft, VIEWER_KEY_MAP, "viewer_sk", enriched, VOTER_KEY, scratch
    )
    labelled = keyed.withColumn("viewer_category", category_label(col("vote_category")))
    new_keys, _ = run_concurrently(
        sources.spark,
        lambda: draft.append(VIEWER_KEY_MAP, keyed),
        lambda: draft.append(DIM_VIEWER, labelled),
    )
    return new_keys


def extend_dimensions(
    draft: Draft, sources: Sources, stats: VoteStats, scratch: ScratchSpace
) -> DataFrame:
    """Extend all three dimensions and their key maps to cover ``stats``. Return the new days."""

    def load_participants() -> None:
        add_participants(draft, sources, scratch)
        by_name = draft.read(DIM_PARTICIPANT).groupBy("participant_name")
        key = F.min("participant_sk").alias("participant_sk")
        draft.replace(
            PARTICIPANT_KEY_MAP, by_name.agg(count("*").alias("name_matches"), key)
        )

    def load_days() -> DataFrame:
        new_days = add_days(draft, sources, stats.days, scratch)
        by_date = draft.read(DIM_TIME).groupBy("vote_date")
        key = F.min("time_sk").alias("time_sk")
        year = F.min("edition_year").alias("fact_year")
        draft.replace(
            TIME_KEY_MAP, by_date.agg(count("*").alias("date_matches"), key, year)
        )
        return new_days

    load_voters = partial(add_voters, draft, sources, stats.voters, scratch)
    return run_concurrently(sources.spark, load_voters, load_participants, load_days)[
        -1
    ]


def _clear_dimension(draft: Draft, *tables: Table) -> None:
    """Truncate a dimension for a standalone load. Raise if stored facts depend on its keys."""
    if draft.paths(FACT_VOTE):
        raise IntegrityError(
            f"The facts in {draft.root.path} point to {tables[0].name}; rebuild the whole star."
        )
    draft.clear(*tables)


def load_dim_participant(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite the participant dimension with each participant, its county name and a key."""
    with ScratchSpace(spark) as scratch, Store(spark, target).draft() as draft:
        _clear_dimension(draft, DIM_PARTICIPANT)
        return add_participants(draft, Sources(spark, source_dir), scratch)


def load_dim_time(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite the time dimension with one keyed row per voting day of a known edition."""
    sources = Sources(spark, source_dir)
    with ScratchSpace(spark) as scratch, Store(spark, target).draft() as draft:
        _clear_dimension(draft, DIM_TIME)
        return add_days(draft, sources, sources.read("votes"), scratch)


def load_dim_viewer(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite the viewer dimension and its key map, and return the two joined."""
    sources = Sources(spark, source_dir)
    with ScratchSpace(spark) as scratch, Store(spark, target).draft() as draft:
        _clear_dimension(draft, DIM_VIEWER, VIEWER_KEY_MAP)
        key_map = add_voters(draft, sources, sources.read("votes"), scratch)
    joined = key_map.join(draft.read(DIM_VIEWER), "viewer_sk")
    return joined.select(*VOTER_KEY, *DIM_VIEWER.schema.names)
