"""Incrementally load a delivery of votes into an existing star schema.

A new vote can change the validation result of an earlier one in two ways: by duplicating its key,
or by mapping its date to another edition. Only the affected votes are deleted from the fact and
quarantine tables and revalidated with the delivery, so the result matches a full rebuild. Only
edition partitions with deleted rows are rewritten; everything else is appended.

New participants and viewers are added as they appear, and :func:`retry_rejects` reprocesses their
previously rejected votes. To update one that has facts, see :mod:`tallyhouse.plans.corrections`.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.functions.columns import isin_null_safe, all_not_null
from tallyhouse.functions.tariff import TARIFF, Tariff
from tallyhouse.operators.integrity import count_by_key_per_frame
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.plans.census import VoteStats, HotKeys
from tallyhouse.plans.dimensions import extend_dimensions
from tallyhouse.plans.facts import add_facts, facts_to_votes
from tallyhouse.plans.rebuild import write_star
from tallyhouse.plans.star_schema import (
    DIM_TIME,
    FACT_KEY,
    FACT_VOTE,
    LOAD_LOG,
    PARTICIPANT_KEY_MAP,
    REJECTED_VOTES,
    TIME_KEY_MAP,
    VIEWER_KEY_MAP,
    require_key_maps,
)
from tallyhouse.plans.summary import has_summary, refresh_summary
from tallyhouse.schemas import VOTE_KEY, VOTER_KEY, VOTES
from tallyhouse.session import run_concurrently, unsorted_writes
from tallyhouse.sources.deliveries import split_by_arrival
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.store import Draft, Release, Store, Table, get_partition_values
from tallyhouse.sources.tables import Sources

DEFAULT_CUTOFF = "2021-01-01"

# Once corrections have been applied, later loads must also use corrected viewers and participants.
CORRECTED_MARKER = FACT_VOTE.mark("corrected in")


def _filter_keys_on_known_dates(
    star: Release, votes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the incoming keys on previously loaded dates, which could duplicate a stored vote."""
    dates = union_by_name(
        star.read(table).select("vote_date") for table in (DIM_TIME, REJECTED_VOTES)
    )
    dates = broadcast_if_small(scratch.keep(dates.distinct(), "known-dates"))
    keys = votes.filter(all_not_null(*VOTE_KEY)).join(dates, "vote_date", "left_semi")
    return scratch.keep(keys.select(*VOTE_KEY).distinct(), "keys")


def take_out(
    draft: Draft,
    table: Table,
    df: DataFrame,
    filter_values: DataFrame,
    keys: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Delete and return the table's rows that match ``filter_values`` or the distinct ``keys``.

    ``filter_values`` should be small (e.g. dates or participants), while ``keys`` can be any size.
    ``df`` is the whole table, or only the partitions that may contain a match.
    """
    flagged = lookup(
        df, keys.withColumn("has_key", lit(True)), keys.columns, "left"
    ).join(
        broadcast_if_small(filter_values.distinct().withColumn("has_code", lit(True))),
        filter_values.columns,
        "left",
    )
    is_match = coalesce("has_key", "has_code", lit(False))
    deleted_rows = scratch.keep(
        flagged.filter(is_match).select(*df.columns), table.name
    )
    with unsorted_writes(df.sparkSession):
        draft.take_out(table, deleted_rows, staying=flagged.filter(~is_match))
    return deleted_rows


def _delete_facts(
    draft: Draft,
    star: Release,
    dates: DataFrame,
    keys: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Delete and return facts matching ``dates`` or natural ``keys``, pruning other editions."""
    dim_time = star.read(DIM_TIME)
    affected_days = dim_time.join(
        dates.union(keys.select("vote_date")).distinct(), "vote_date"
    )
    facts = star.read(FACT_VOTE).filter(
        isin_null_safe("edition_year", get_partition_values(FACT_VOTE, affected_days))
    )
    fact_keys = (
        lookup(keys, star.read(VIEWER_KEY_MAP), VOTER_KEY)
        .join(broadcast_if_small(star.read(PARTICIPANT_KEY_MAP)), "participant_name")
        .join(broadcast_if_small(star.read(TIME_KEY_MAP)), "vote_date")
    )
    fact_keys = scratch.keep(fact_keys.select(*FACT_KEY), "fact-keys")
    time_keys = dim_time.join(dates, "vote_date", "left_semi").select("time_sk")
    return take_out(draft, FACT_VOTE, facts, time_keys, fact_keys, scratch)


def log_load(
    draft: Draft,
    delivery: str,
    before: DataFrame,
    withdrawn: DataFrame,
    added: DataFrame,
) -> None:
    """Append a load's per-edition fact row counts to the load log."""
    after = draft.read(FACT_VOTE)
    counts = count_by_key_per_frame(
        ["edition_year"],
        facts_before=before,
        withdrawn=withdrawn,
        added=added,
        facts_after=after,
    )
    draft.append(LOAD_LOG, counts.withColumn("delivery", lit(delivery)))


def _extend_star(
    draft: Draft,
    sources: Sources,
    votes: DataFrame,
    label: str,
    tariff: Tariff,
    scratch: ScratchSpace,
) -> None:
    """Load ``votes`` into ``draft``, log the load as ``label`` and refresh any existing summary."""
    require_key_maps(draft)
    sources = replace(
        sources, corrected=sources.corrected or CORRECTED_MARKER in draft.marks
    )
    star = draft.snapshot()
    vote_stats = VoteStats.of(votes, scratch)
    keys, new_days = run_concurrently(
        sources.spark,
        lambda: _filter_keys_on_known_dates(star, votes, scratch),
        lambda: extend_dimensions(draft, sources, vote_stats, scratch),
    )
    dates = new_days.select("vote_date")
    deleted_facts, deleted_rejects = run_concurrently(
        sources.spark,
        lambda: _delete_facts(draft, star, dates, keys, scratch),
        lambda: take_out(
            draft, REJECTED_VOTES, star.read(REJECTED_VOTES), dates, keys, scratch
        ),
    )
    affected_votes = facts_to_votes(star, deleted_facts).unionByName(
        deleted_rejects.select(*VOTES.names)
    )
    affected_votes = scratch.keep(affected_votes, "reopened")
    pending_votes = votes.unionByName(affected_votes)
    added_facts = add_facts(
        draft,
        pending_votes,
        HotKeys.of(pending_votes, vote_stats.plus(affected_votes)),
        tariff,
    )
    log_load(draft, label, star.read(FACT_VOTE), deleted_facts, added_facts)
    if has_summary(draft):
        refresh_summary(draft)


def _get_delivery_marker(delivery: str) -> str:
    return FACT_VOTE.mark(f"delivery {delivery}")


def initialize_star(
    store: Store,
    sources: Sources,
    votes: DataFrame,
    delivery: str,
    tariff: Tariff = TARIFF,
) -> Release:
    """Run the initial load from a named delivery, replacing any star schema in ``store``."""
    with store.draft() as draft:
        write_star(draft, sources, votes, tariff)
        facts = draft.read(FACT_VOTE)
        log_load(
            draft,
            delivery,
            before=facts.limit(0),
            withdrawn=facts.limit(0),
            added=facts,
        )
        draft.marks[_get_delivery_marker(delivery)] = draft.number
    return store.latest()


def load_delivery(
    store: Store,
    sources: Sources,
    votes: DataFrame,
    delivery: str,
    tariff: Tariff = TARIFF,
) -> Release:
    """Load a named delivery of votes into ``store``, initializing the star schema if needed.

    Existing surrogate keys are preserved and each key sequence continues. A delivery name that was
    already loaded is skipped; a full rebuild resets that history. Returns the first release that
    contained the delivery.
    """
    star = store.latest()
    marker = _get_delivery_marker(delivery)
    if FACT_VOTE.name not in star.folders:
        return initialize_star(store, sources, votes, delivery, tariff)
    if marker not in star.marks:
        with ScratchSpace(store.spark) as scratch, store.draft() as draft:
            _extend_star(draft, sources, votes, delivery, tariff, scratch)
            draft.marks[marker] = draft.number
    return store.release(store.latest().marks[marker])


def retry_rejects(
    store: Store,
    sources: Sources,
    repair: Callable[[DataFrame], DataFrame] | None = None,
    tariff: Tariff = TARIFF,
) -> None:
    """Reprocess all rejected votes against the current sources, after an optional ``repair``."""
    rejects = store.read(REJECTED_VOTES).select(*VOTES.names)
    with ScratchSpace(store.spark) as scratch, store.draft() as draft:
        if repair:
            rejects = scratch.keep(repair(rejects).select(*VOTES.names), "repaired")
        draft.clear(REJECTED_VOTES)
        _extend_star(draft, sources, rejects, f"replay {draft.number}", tariff, scratch)


def load_split_at_cutoff(store: Store, sources: Sources, cutoff: str) -> Release:
    """Load a new star schema in two deliveries split at ``cutoff`` and return the first release."""
    initial_votes, incremental_votes = split_by_arrival(sources.read("votes"), cutoff)
    initial_release = initialize_star(store, sources, initial_votes, f"before {cutoff}")
    load_delivery(store, sources, incremental_votes, f"from {cutoff}")
    return initial_release


def incremental_star_load(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load the votes received before ``cutoff``, then load the rest incrementally.

    The initial load replaces any star schema in ``target``. Returns the incremental load's fact
    counts per edition: before, withdrawn, added and after.
    """
    store = Store(spark, target)
    load_split_at_cutoff(store, Sources(spark, source_dir), cutoff)
    return (
        store.read(LOAD_LOG)
        .filter(col("delivery") == f"from {cutoff}")
        .drop("delivery")
    )
