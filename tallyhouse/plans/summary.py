"""A pre-aggregated summary of the fact table that speeds up reports.

Its grain is one row per edition, participant and viewer segment, so it does not grow with vote
volume. Reports read it while it is current and fall back to the fact table when it is stale; the
results are the same either way.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.columns import isin_null_safe
from tallyhouse.functions.votes import counted_vote
from tallyhouse.operators.joins import join_and_sum
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.plans.rebuild import publish_star
from tallyhouse.plans.star_schema import DIM_PARTICIPANT, DIM_VIEWER, FACT_VOTE
from tallyhouse.schemas import AMOUNT, LONG, STRING, build_schema
from tallyhouse.sources.store import Draft, Release, Store, Table, partition_in

SUMMARY_GRAIN = build_schema(
    edition_year=LONG,
    participant_sk=LONG,
    age_group=STRING,
    viewer_county=STRING,
    viewer_category=STRING,
)
MEASURES = build_schema(total_votes=LONG, total_income=AMOUNT)
VOTE_SUMMARY = Table("vote_summary", build_schema(SUMMARY_GRAIN, MEASURES))

# Marker listing the fact partition folders that the summary was built from.
SUMMARISED_MARKER = "summarised facts"


def _aggregate_facts(
    star: Release, facts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    measures = {"total_votes": counted_vote(), "total_income": col("cost")}
    return join_and_sum(
        facts, star.read(DIM_VIEWER), "viewer_sk", group_cols, **measures
    )


def _roll_up_summary(summary: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return summary.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in MEASURES.names)
    )


def has_summary(star: Release) -> bool:
    """Return whether a summary and its source folder marker exist. The summary may be stale."""
    return VOTE_SUMMARY.name in star.folders and SUMMARISED_MARKER in star.marks


def get_vote_totals(star: Release, *group_cols: str) -> DataFrame:
    """Return ``total_votes`` and ``total_income`` grouped by any of the summary's grain columns.

    Filter and select on the result: Spark prunes the editions and measures that are not needed.
    """
    if has_summary(star) and star.marks[SUMMARISED_MARKER] == star.partition_folders(
        FACT_VOTE
    ):
        totals = _roll_up_summary(star.read(VOTE_SUMMARY), group_cols)
    else:
        totals = _aggregate_facts(star, star.read(FACT_VOTE), group_cols)
    return totals.withColumn("total_income", col("total_income").cast(AMOUNT))


def refresh_summary(draft: Draft) -> None:
    """Incrementally refresh the summary from the facts in ``draft``, creating it if needed.

    Reads only the facts appended and the edition partitions rewritten since the last refresh.
    """
    draft.require(FACT_VOTE)
    if not has_summary(draft):
        draft.clear(VOTE_SUMMARY)
        draft.marks[SUMMARISED_MARKER] = []
    current_folders = draft.partition_folders(FACT_VOTE)
    processed_folders = set(draft.marks[SUMMARISED_MARKER])
    rewritten_years = set(
        map(partition_in, processed_folders.difference(current_folders))
    )
    pending_folders = [
        folder
        for folder in current_folders
        if folder not in processed_folders or partition_in(folder) in rewritten_years
    ]

    retained_totals = draft.read(VOTE_SUMMARY).filter(
        ~isin_null_safe("edition_year", rewritten_years).eqNullSafe(True)
    )
    new_totals = _aggregate_facts(
        draft, draft.read_folders(FACT_VOTE, pending_folders), SUMMARY_GRAIN.names
    )
    draft.replace(
        VOTE_SUMMARY,
        _roll_up_summary(retained_totals.unionByName(new_totals), SUMMARY_GRAIN.names),
    )
    draft.marks[SUMMARISED_MARKER] = current_folders


def rebuild_summary(draft: Draft) -> None:
    """Fully recompute the summary, if any. Required after updating existing dimension rows."""
    if has_summary(draft):
        del draft.marks[SUMMARISED_MARKER]
        refresh_summary(draft)


def build_vote_summary(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Build the star schema and store the pre-aggregated totals used by all reports.

    Returns votes and income by edition, participant, age group, viewer county and category.
    """
    star = publish_star(spark, source_dir, target)
    with Store(spark, star.root.path).draft() as draft:
        refresh_summary(draft)
    summary_with_names = draft.read(VOTE_SUMMARY).join(
        broadcast_if_small(draft.read(DIM_PARTICIPANT)), "participant_sk"
    )
    return summary_with_names.select(
        "edition_year",
        "participant_name",
        "age_group",
        "viewer_county",
        "viewer_category",
        *MEASURES.names,
    )
