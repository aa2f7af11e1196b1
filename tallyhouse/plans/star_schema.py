"""Table definitions and integrity constraints for the star schema."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.integrity import (
    KeyProfile,
    find_foreign_key_violations,
    profile_key,
)
from tallyhouse.schemas import (
    DATE,
    INT,
    LONG,
    PRICE,
    STRING,
    TIMESTAMP,
    VOTES,
    build_schema,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import Draft, Release, Table

DIM_PARTICIPANT = Table(
    "dim_participant",
    build_schema(
        participant_name=STRING, participant_county=STRING, participant_sk=LONG
    ),
)
DIM_TIME = Table(
    "dim_time", build_schema(edition_year=LONG, vote_date=DATE, time_sk=LONG)
)

# The viewer dimension has no account IDs. Only its key map links a surrogate key to an account.
DIM_VIEWER = Table(
    "dim_viewer",
    build_schema(
        viewer_sk=LONG, age_group=STRING, viewer_county=STRING, viewer_category=STRING
    ),
)

# A key map has one row per natural key. A name or date can match several dimension rows; a match
# count above 1 means its surrogate key is ambiguous and should not be used.
VIEWER_KEY_MAP = Table(
    "viewer_key_map", build_schema(viewer_id=LONG, vote_category=INT, viewer_sk=LONG)
)
PARTICIPANT_KEY_MAP = Table(
    "participant_key_map",
    build_schema(participant_name=STRING, name_matches=LONG, participant_sk=LONG),
)
TIME_KEY_MAP = Table(
    "time_key_map",
    build_schema(vote_date=DATE, date_matches=LONG, time_sk=LONG, fact_year=LONG),
)
KEY_MAPS = (PARTICIPANT_KEY_MAP, TIME_KEY_MAP, VIEWER_KEY_MAP)

# edition_year is denormalised from the time dimension to enable partition pruning in reports.
# stated_year and received_at let a later load reconstruct the source vote from a fact row.
FACT_VOTE = Table(
    "fact_vote",
    build_schema(
        participant_sk=LONG,
        viewer_sk=LONG,
        time_sk=LONG,
        vote=INT,
        cost=PRICE,
        vote_mode=STRING,
        stated_year=LONG,
        received_at=TIMESTAMP,
        edition_year=LONG,
    ),
    partition_by="edition_year",
)

# Rejected votes can have arbitrary year values, so this table is not partitioned by edition.
REJECTED_VOTES = Table(
    "rejected_votes",
    build_schema(VOTES, reasons=STRING),
    stored_as={"edition_year": "stated_year"},
)

LOAD_LOG = Table(
    "load_log",
    build_schema(
        delivery=STRING,
        edition_year=LONG,
        facts_before=LONG,
        withdrawn=LONG,
        added=LONG,
        facts_after=LONG,
    ),
)

DIMENSIONS = {
    "participant_sk": DIM_PARTICIPANT,
    "viewer_sk": DIM_VIEWER,
    "time_sk": DIM_TIME,
}
FACT_KEY = tuple(DIMENSIONS)


class IntegrityError(RuntimeError):
    """Raised when a star schema violates a key constraint and must not be published."""


def reset_star(draft: Draft) -> None:
    """Truncate the star schema tables and reset the delivery history and key sequences."""
    draft.restart(*DIMENSIONS.values(), *KEY_MAPS, FACT_VOTE, REJECTED_VOTES, LOAD_LOG)


def require_key_maps(star: Release) -> None:
    """Raise if the viewer key map is missing, as it is in a restored star schema."""
    star.require(FACT_VOTE)
    if not star.paths(VIEWER_KEY_MAP):
        raise IntegrityError(
            f"The star in {star.root.path} has no key maps and cannot be changed."
        )


def find_constraint_violations(star: Release, facts: DataFrame) -> dict[str, int]:
    """Return each violated primary or foreign key constraint with its count of violating rows.

    A valid star schema has contiguous keys and can be verified with one scan of each table. Facts
    are joined to a dimension only when the key profiles cannot rule out orphans.
    """

    def profile_dimension(key_col: str) -> KeyProfile:
        return profile_key(star.read(DIMENSIONS[key_col]), [key_col])

    fact_profile, *dim_profiles = run_concurrently(
        facts.sparkSession,
        partial(profile_key, facts, FACT_KEY),
        *(partial(profile_dimension, key_col) for key_col in DIMENSIONS),
    )
    violations = {"fact_vote primary key": fact_profile.offenders}
    for (key_col, table), dim_profile in zip(DIMENSIONS.items(), dim_profiles):
        violations[f"{table.name} primary key"] = dim_profile.offenders
        if not dim_profile.covers(fact_profile):
            orphans = find_foreign_key_violations(facts, star.read(table), [key_col])
            violations[f"foreign key {key_col}"] = orphans.agg(
                F.sum("row_count")
            ).first()[0]
    return {name: count for name, count in violations.items() if count}


def require_integrity(star: Release, facts: DataFrame) -> None:
    """Raise if the dimensions of ``star`` or the given ``facts`` violate a key constraint."""
    if violations := find_constraint_violations(star, facts):
        raise IntegrityError(f"Rows that break a constraint: {violations}")
