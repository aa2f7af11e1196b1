"""Apply viewer and participant corrections to a stored star schema and revalidate their votes.

A correction retroactively replaces a viewer or participant record. Dimension rows get the new
attributes under their existing surrogate keys. If a correction leaves a record without a known
county or age group, its facts are quarantined; if it fixes one, its rejected votes are loaded. No
other votes are reprocessed, and the result matches a full rebuild from the corrected sources.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.tariff import TARIFF, Tariff
from tallyhouse.functions.votes import category_label
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.plans.census import VoteStats, HotKeys
from tallyhouse.plans.dimensions import extend_dimensions
from tallyhouse.plans.facts import add_facts, facts_to_votes, denormalize
from tallyhouse.plans.incremental import CORRECTED_MARKER, log_load, take_out
from tallyhouse.plans.key_maps import reserve_issued_keys
from tallyhouse.plans.rebuild import publish_star
from tallyhouse.plans.star_schema import (
    DIM_PARTICIPANT,
    DIM_VIEWER,
    FACT_VOTE,
    REJECTED_VOTES,
    VIEWER_KEY_MAP,
    require_integrity,
    require_key_maps,
)
from tallyhouse.plans.summary import rebuild_summary
from tallyhouse.schemas import VOTE_KEY, VOTES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.store import Draft, Store
from tallyhouse.sources.tables import Sources


class CorrectionResult(NamedTuple):
    """The facts newly loaded and the votes withdrawn as a result of corrections."""

    recovered: DataFrame
    withdrawn: DataFrame


def _correct_acts(
    draft: Draft, sources: Sources, corrections: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Rewrite each corrected participant as one row with its lowest key. Return the deleted keys."""
    reserve_issued_keys(draft, DIM_PARTICIPANT, "participant_sk")
    existing = draft.read(DIM_PARTICIPANT)
    keys = existing.groupBy("participant_name").agg(
        F.min("participant_sk").alias("participant_sk")
    )
    corrected = sources.with_county_name(corrections, "participant_county").join(
        keys, "participant_name"
    )
    unchanged = existing.join(corrections, "participant_name", "left_anti")
    updated = draft.replace(
        DIM_PARTICIPANT, unchanged.unionByName(corrected.drop("county_id"))
    )
    deleted_keys = existing.select("participant_sk").join(
        updated, "participant_sk", "left_anti"
    )
    return scratch.keep(deleted_keys, "acts-gone")


def _correct_viewers(
    draft: Draft, sources: Sources, corrections: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Update the attributes of corrected viewers. Return the deleted keys."""
    reserve_issued_keys(draft, VIEWER_KEY_MAP, "viewer_sk")
    key_map = draft.read(VIEWER_KEY_MAP)
    keyed = scratch.keep(lookup(key_map, corrections, ["viewer_id"]), "restated-keys")
    label = category_label(col("vote_category"))
    corrected = sources.with_viewer_labels(keyed).withColumn("viewer_category", label)
    deleted_keys = keyed.select("viewer_sk").join(corrected, "viewer_sk", "left_anti")
    deleted_keys = scratch.keep(deleted_keys, "viewers-gone")
    unchanged = lookup(
        draft.read(DIM_VIEWER), keyed.select("viewer_sk"), ["viewer_sk"], "left_anti"
    )
    draft.replace(
        DIM_VIEWER, unchanged.unionByName(corrected.select(*DIM_VIEWER.schema.names))
    )
    draft.take_out(
        VIEWER_KEY_MAP,
        deleted_keys,
        lookup(key_map, deleted_keys, ["viewer_sk"], "left_anti"),
    )
    return deleted_keys


def apply_corrections(
    store: Store, sources: Sources, tariff: Tariff = TARIFF
) -> CorrectionResult:
    """Apply all corrections to the star schema in ``store``. Rerunning changes no rows."""
    spark = store.spark
    scratch = ScratchSpace(store.spark)
    sources = replace(sources, corrected=True)
    participants, viewers = (
        scratch.keep(sources.restated(t), t) for t in ("participants", "viewers")
    )
    participant_names = participants.select("participant_name")
    viewer_ids = viewers.select("viewer_id")
    with store.draft() as draft:
        require_key_maps(draft)
        star = draft.snapshot()
        facts = star.read(FACT_VOTE)
        rejects = star.read(REJECTED_VOTES)
        deleted_participant_keys, deleted_viewer_keys = run_concurrently(
            spark,
            lambda: _correct_acts(
                draft, sources, broadcast_if_small(participants), scratch
            ),
            lambda: _correct_viewers(draft, sources, viewers, scratch),
        )
        orphaned_facts, rejects_to_retry = run_concurrently(
            spark,
            lambda: take_out(
                draft,
                FACT_VOTE,
                facts,
                deleted_participant_keys,
                deleted_viewer_keys,
                scratch,
            ),
            lambda: take_out(
                draft, REJECTED_VOTES, rejects, participant_names, viewer_ids, scratch
            ),
        )
        withdrawn = scratch.keep(facts_to_votes(star, orphaned_facts), "withdrawn")
        pending = withdrawn.unionByName(rejects_to_retry.select(*VOTES.names))
        stats = VoteStats.of(pending, scratch)
        extend_dimensions(draft, sources, stats, scratch)
        recovered = add_facts(draft, pending, HotKeys.of(pending, stats), tariff)

        require_integrity(draft, draft.read(FACT_VOTE))
        log_load(draft, f"corrections {draft.number}", facts, orphaned_facts, recovered)
        rebuild_summary(draft)
        draft.marks[CORRECTED_MARKER] = draft.number
    return CorrectionResult(recovered, withdrawn)


def replay_quarantine(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Build the star schema, apply corrections and report the outcome of every rejected vote.

    ``outcome`` is ``recovered`` (with the new fact's edition and labels), ``withdrawn`` if the vote
    loaded only before the corrections, or ``rejected`` if it never loaded.
    """
    store = Store(spark, publish_star(spark, source_dir, target).root.path)
    recovered, withdrawn = apply_corrections(store, Sources(spark, source_dir))
    star = store.latest()
    recovered_with_ids = lookup(recovered, star.read(VIEWER_KEY_MAP), ["viewer_sk"])
    label_cols = ("edition_year", "age_group", "viewer_county", "participant_county")
    # A withdrawn vote was previously a fact, so its key is unique.
    withdrawn = withdrawn.select(*VOTE_KEY)
    rejects = star.read(REJECTED_VOTES).select(*VOTE_KEY)
    outcomes = {
        "rejected": lookup(rejects, withdrawn, VOTE_KEY, "left_anti"),
        "withdrawn": withdrawn,
        "recovered": denormalize(star, recovered_with_ids).select(
            *VOTE_KEY, *label_cols
        ),
    }
    return union_by_name(
        df.withColumn("outcome", lit(outcome)) for outcome, df in outcomes.items()
    )
