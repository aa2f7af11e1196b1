"""Quarantine invalid votes, and repair recoverable ones by normalization and deduplication."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, rtrim, struct, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.tariff import TARIFF, Tariff, vote_cost
from tallyhouse.functions.votes import MODES
from tallyhouse.operators.integrity import count_by_key_per_frame
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.rebuild import write_star
from tallyhouse.plans.screening import Lookups, is_accepted, validate_votes
from tallyhouse.plans.star_schema import FACT_VOTE, REJECTED_VOTES
from tallyhouse.quality.names import match_names_collated
from tallyhouse.schemas import STRING, VOTE_KEY, VOTES, build_schema
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.store import Store, Table
from tallyhouse.sources.tables import Sources

ACCEPTED_VOTES = Table("accepted_votes", VOTES)
QUARANTINED_VOTES = Table("quarantined_votes", build_schema(VOTES, reasons=STRING))


def first_arrivals(votes: DataFrame) -> DataFrame:
    """Return the earliest received row per vote key, with the key's row count as ``copies``.

    Ties are broken by lowest score, then mode, then edition, nulls last. Rows with a null key
    column cannot be identified as duplicates and are all kept. Uses an aggregate rather than a
    window, so a heavily duplicated key is partially aggregated before the shuffle.
    """
    sort_columns = [col("received_at")]
    for column in ("vote", "vote_mode", "edition_year"):
        sort_columns += [col(column).isNull().alias(f"lacks_{column}"), col(column)]
    earliest_votes = (
        votes.filter(all_not_null(*VOTE_KEY))
        .groupBy(*VOTE_KEY)
        .agg(F.min(struct(*sort_columns)).alias("first"), count("*").alias("copies"))
        .select(*VOTE_KEY, "first.*", "copies")
    )
    null_key_votes = votes.filter(~all_not_null(*VOTE_KEY)).withColumn("copies", lit(1))
    return earliest_votes.select(*VOTES.names, "copies").unionByName(null_key_votes)


def dedupe_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate votes before a load, keeping the earliest received row for each key."""
    return first_arrivals(Sources(spark, source_dir).read("votes"))


def quarantine_votes(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write accepted and rejected votes to separate tables; return the rejects with all reasons."""
    sources = Sources(spark, source_dir)
    votes = sources.read("votes")
    with ScratchSpace(spark) as scratch, Store(spark, target).draft() as draft:
        validated_votes = validate_votes(
            votes, Lookups.of_sources(sources, votes, scratch)
        )
        draft.clear(ACCEPTED_VOTES, QUARANTINED_VOTES)
        draft.append_split(
            validated_votes, is_accepted(), ACCEPTED_VOTES, QUARANTINED_VOTES
        )
    return draft.read(QUARANTINED_VOTES)


def quarantine_summary(
    spark: SparkSession, source_dir: str, *, tariff: Tariff = TARIFF
) -> DataFrame:
    """Summarize rejected votes by source edition year and combination of rejection reasons.

    ``share`` is the fraction of all the edition's rows, and ``lost_income`` is the total price of
    the rejected votes.
    """
    sources = Sources(spark, source_dir)
    votes = sources.read("votes")
    summary = (
        validate_votes(votes, Lookups.of_sources(sources, votes, ScratchSpace(spark)))
        .groupBy("edition_year", "reasons")
        .agg(
            count("*").alias("vote_rows"), F.sum(vote_cost(tariff)).alias("lost_income")
        )
    )
    share = col("vote_rows") / F.sum("vote_rows").over(
        Window.partitionBy("edition_year")
    )
    return summary.withColumn("share", share).filter(~is_accepted())


def normalize_and_deduplicate_votes(
    sources: Sources, scratch: ScratchSpace
) -> DataFrame:
    """Normalize names and modes to their canonical spelling, then keep the earliest vote per key.

    A name is corrected only if it matches exactly one participant, ignoring case, accents and
    trailing spaces. Modes are matched ignoring case and trailing spaces.
    """
    name_corrections = (
        match_names_collated(sources.spark, sources.root)
        .filter(col("voted_name") != col("matched_name"))
        .select(col("voted_name").alias("participant_name"), "matched_name")
    )
    votes = sources.read("votes")
    votes = lookup(
        votes, scratch.keep(name_corrections, "spellings"), ["participant_name"], "left"
    )
    normalized_mode = lower(rtrim("vote_mode"))
    canonical_modes = (when(normalized_mode == mode.lower(), mode) for mode in MODES)
    corrected_columns = {
        "participant_name": coalesce("matched_name", "participant_name"),
        "vote_mode": coalesce(*canonical_modes, "vote_mode"),
    }
    return first_arrivals(votes.withColumns(corrected_columns).select(*VOTES.names))


def rebuild_star_repaired(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild the star schema from repaired votes and reconcile row counts by source edition year.

    Votes are normalized and deduplicated first, so far fewer are quarantined. For each edition,
    ``dropped_copies``, ``rejected`` and ``loaded`` sum to ``vote_rows``.
    """
    sources = Sources(spark, source_dir)
    with ScratchSpace(spark) as scratch, Store(spark, target).draft() as draft:
        votes = scratch.keep(
            normalize_and_deduplicate_votes(sources, scratch).drop("copies"), "repaired"
        )
        write_star(draft, sources, votes)
    counts = count_by_key_per_frame(
        ["edition_year"],
        vote_rows=sources.read("votes"),
        rejected=draft.read(REJECTED_VOTES),
        loaded=draft.read(FACT_VOTE).withColumn("edition_year", col("stated_year")),
    )
    duplicate_count = col("vote_rows") - col("rejected") - col("loaded")
    return counts.withColumn("dropped_copies", duplicate_count)
