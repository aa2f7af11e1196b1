"""Participant standings by day, by jury versus audience, and by county.

All window functions here run on aggregated rows, so their input size depends on the number of
participants, counties and days in an edition rather than the number of votes.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, row_number, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.votes import AUDIENCE, JURY, has_valid_score
from tallyhouse.operators.integrity import count_by_key
from tallyhouse.operators.joins import join_and_sum
from tallyhouse.schemas import VOTE_KEY
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.tables import Sources


def get_tallied_votes(sources: Sources, votes: DataFrame) -> DataFrame:
    """Return distinct votes with a complete key, a score, and a known edition and participant."""
    complete_votes = votes.filter(all_not_null(*VOTE_KEY, "vote")).select(
        "edition_year", *VOTE_KEY
    )
    return sources.listed(complete_votes, "edition_year", "participant_name").distinct()


def running_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each participant's cumulative votes and rank after every voting day of an edition.

    Participants also have rows for days on which they received no votes. Ties share a rank.
    """
    sources = Sources(spark, source_dir)
    key_cols = ["edition_year", "vote_date", "participant_name"]
    daily_counts = count_by_key(
        get_tallied_votes(sources, sources.read("votes")), key_cols, "day_votes"
    )
    daily_counts = ScratchSpace(spark).keep(daily_counts, "daily-votes")
    days = daily_counts.select("edition_year", "vote_date").distinct()
    participants = daily_counts.select("edition_year", "participant_name").distinct()

    running_window = Window.partitionBy("edition_year", "participant_name").orderBy(
        "vote_date"
    )
    rank_window = Window.partitionBy("edition_year", "vote_date").orderBy(
        desc("running_votes")
    )
    return (
        days.join(participants, "edition_year")
        .join(daily_counts, key_cols, "left")
        .fillna(0, ["day_votes"])
        .withColumn("running_votes", F.sum("day_votes").over(running_window))
        .withColumn("place", F.rank().over(rank_window))
    )


def jury_versus_audience(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare audience and jury mean scores and ranks for each participant and edition."""
    sources = Sources(spark, source_dir)
    panels = {"audience": AUDIENCE, "jury": JURY}
    category = col("vote_category")
    mean_scores = (
        sources.read("votes")
        .filter(has_valid_score() & category.isin(*panels.values()))
        .groupBy("edition_year", "participant_name")
        .agg(
            *(
                avg(when(category == code, col("vote"))).alias(f"{panel}_mean")
                for panel, code in panels.items()
            )
        )
    )
    ranked = sources.listed(mean_scores, "edition_year", "participant_name")
    for panel in panels:
        mean = col(f"{panel}_mean")
        rank = F.rank().over(
            Window.partitionBy("edition_year").orderBy(mean.desc_nulls_last())
        )
        ranked = ranked.withColumn(f"{panel}_place", when(mean.isNotNull(), rank))
    return ranked


def _count_votes_by_county(sources: Sources, *group_cols: str) -> DataFrame:
    """Count scored votes by viewer county and ``group_cols``, keeping only known key values."""
    totals = join_and_sum(
        sources.read("votes").filter(all_not_null("vote")),
        sources.read("viewers"),
        on="viewer_id",
        by=["county_id", *group_cols],
        total_votes=lit(1),
    )
    return sources.listed(totals, "county_id", *group_cols)


def county_favourites(
    spark: SparkSession, source_dir: str, *, places: int = 3
) -> DataFrame:
    """Return the top participants by vote count per county and edition, with their vote shares."""
    vote_counts = _count_votes_by_county(
        Sources(spark, source_dir), "edition_year", "participant_name"
    )
    county_window = Window.partitionBy("edition_year", "county_id")
    rank = row_number().over(
        county_window.orderBy(desc("total_votes"), "participant_name")
    )
    return vote_counts.select(
        "edition_year",
        "county_id",
        rank.alias("place"),
        "participant_name",
        "total_votes",
        (col("total_votes") / F.sum("total_votes").over(county_window)).alias("share"),
    ).filter(col("place") <= places)


def county_vote_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how strongly each county favours each county's participants, including its own.

    ``share`` is the fraction of the viewer county's votes. ``lift`` divides it by the participant
    county's national share, so a value above 1 indicates above-average support.
    """
    sources = Sources(spark, source_dir)
    flows = (
        _count_votes_by_county(sources, "participant_name")
        .join(sources.home_counties(), "participant_name")
        .groupBy(col("county_id").alias("viewer_county_id"), "participant_county_id")
        .agg(F.sum("total_votes").alias("total_votes"))
    )
    flows = ScratchSpace(spark).keep(flows, "flows")
    vote_sum = F.sum("total_votes")
    share = col("total_votes") / vote_sum.over(Window.partitionBy("viewer_county_id"))
    national_share = (
        vote_sum.over(Window.partitionBy("participant_county_id"))
        / flows.agg(vote_sum).scalar()
    )
    return flows.withColumns({"share": share, "lift": share / national_share})
