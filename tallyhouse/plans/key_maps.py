"""Assign surrogate keys and keep them stable across loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.joins import prefilter_by_batch_keys
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.schemas import INT, LONG, VOTER_KEY, build_schema
from tallyhouse.sources.deliveries import split_by_arrival
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.store import Draft, Store, Table
from tallyhouse.sources.tables import Sources

VOTER_KEYS = Table(
    "voter_keys",
    build_schema(viewer_id=LONG, vote_category=INT, load_no=INT, viewer_sk=LONG),
)


def find_unmapped_candidates(
    draft: Draft, key_map: Table, candidates: DataFrame
) -> DataFrame:
    """Return candidates not in the key map (null-safe). Each duplicate needs its own key."""
    if not draft.paths(key_map):
        return candidates
    return candidates.exceptAll(draft.read(key_map).select(*candidates.columns))


def _get_key_high_water_mark(draft: Draft, key_map: Table, key_col: str) -> int:
    max_stored_key = (
        draft.read(key_map).agg(F.max(key_col)).first()[0]
        if draft.paths(key_map)
        else None
    )
    return max(max_stored_key or 0, draft.marks.get(key_map.mark("highest key"), 0))


def reserve_issued_keys(draft: Draft, key_map: Table, key_col: str) -> None:
    """Save the high-water mark. Call before deleting key map rows so keys are never reused."""
    draft.marks[key_map.mark("highest key")] = _get_key_high_water_mark(
        draft, key_map, key_col
    )


def assign_surrogate_keys(
    draft: Draft,
    key_map: Table,
    key_col: str,
    df: DataFrame,
    order_by: Sequence[str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Add sequential keys to ``df`` as ``key_col``, starting above the map's high-water mark."""
    return add_row_numbers(
        df,
        order_by,
        key_col,
        scratch,
        start=_get_key_high_water_mark(draft, key_map, key_col) + 1,
    )


def get_distinct_voters(votes: DataFrame) -> DataFrame:
    """Return the distinct (viewer, category) pairs. A null category counts as a distinct value."""
    return votes.filter(col("viewer_id").isNotNull()).select(*VOTER_KEY).distinct()


def find_new_voters(draft: Draft, key_map: Table, votes: DataFrame) -> DataFrame:
    """Return the voters not yet in the key map. Small batches avoid shuffling the whole map."""
    if not draft.paths(key_map):
        return get_distinct_voters(votes)
    existing_voters = prefilter_by_batch_keys(
        draft.read(key_map).select(*VOTER_KEY), votes, "viewer_id"
    )
    return get_distinct_voters(votes).exceptAll(existing_voters)


def add_voter_keys(store: Store, votes: DataFrame, load_no: int) -> None:
    """Assign the next surrogate keys to new voters in ``votes``. Rerunning a load is idempotent."""
    with ScratchSpace(store.spark) as scratch, store.draft() as draft:
        new_voters = find_new_voters(draft, VOTER_KEYS, votes)
        keyed_voters = assign_surrogate_keys(
            draft, VOTER_KEYS, "viewer_sk", new_voters, VOTER_KEY, scratch
        )
        draft.append(VOTER_KEYS, keyed_voters.withColumn("load_no", lit(load_no)))


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign deterministic keys to all (viewer, category) pairs, from 1 in natural key order."""
    voters = get_distinct_voters(Sources(spark, source_dir).read("votes"))
    return add_row_numbers(voters, VOTER_KEY, "viewer_sk", ScratchSpace(spark))


def extend_key_map(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    cutoffs: Sequence[str] = ("2018-01-01", "2021-01-01"),
) -> DataFrame:
    """Extend a stored key map incrementally, preserving existing surrogate keys.

    The votes are split into loads by arrival time at ``cutoffs``. Returns the final key map,
    including the number of the load that added each (viewer, category) pair.
    """
    store = Store(spark, target)
    loads = split_by_arrival(Sources(spark, source_dir).read("votes"), *cutoffs)
    for load_no, votes in enumerate(loads, start=1):
        add_voter_keys(store, votes, load_no)
    return store.read(VOTER_KEYS)
