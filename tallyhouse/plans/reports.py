"""The three standard reports, computed from a stored star schema.

Vote totals count the fact rows with a non-null score; they do not sum the scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.functions.votes import AUDIENCE, CATEGORY_LABELS
from tallyhouse.plans.rebuild import publish_star
from tallyhouse.plans.star_schema import DIM_PARTICIPANT
from tallyhouse.plans.summary import get_vote_totals
from tallyhouse.sources.store import Release

# Default editions for the home-county and income reports.
HOME_COUNTY_YEAR = 2022
INCOME_YEARS = (2013, 2019)


def _is_audience() -> Column:
    return col("viewer_category") == CATEGORY_LABELS[AUDIENCE]


def age_and_county_report(star: Release) -> DataFrame:
    """Return vote counts by edition, age group and viewer county."""
    return get_vote_totals(star, "edition_year", "age_group", "viewer_county").drop(
        "total_income"
    )


def home_county_report(star: Release, year: int = HOME_COUNTY_YEAR) -> DataFrame:
    """Return each participant's total and audience vote counts from their home county."""
    total_votes = col("total_votes")
    return (
        get_vote_totals(
            star, "edition_year", "participant_sk", "viewer_county", "viewer_category"
        )
        .filter(col("edition_year") == year)
        .join(star.read(DIM_PARTICIPANT), "participant_sk")
        .filter(col("viewer_county") == col("participant_county"))
        .groupBy("participant_name", "participant_county")
        .agg(
            F.sum(total_votes).alias("total_votes"),
            F.sum(when(_is_audience(), total_votes).otherwise(0)).alias(
                "audience_votes"
            ),
        )
    )


def income_report(
    star: Release, years: Sequence[int] = INCOME_YEARS, audience_only: bool = False
) -> DataFrame:
    """Return income by edition, viewer county and category; null where no vote has a price."""
    totals = get_vote_totals(star, "edition_year", "viewer_county", "viewer_category")
    income = totals.filter(col("edition_year").isin(*years)).drop("total_votes")
    return income.filter(_is_audience()) if audience_only else income


def votes_by_age_and_county(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Build the star schema and report vote counts by edition, age group and viewer county."""
    return age_and_county_report(publish_star(spark, source_dir, target))


def home_county_votes(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    year: int = HOME_COUNTY_YEAR,
) -> DataFrame:
    """Build the star schema and report each participant's home-county votes for one edition."""
    return home_county_report(publish_star(spark, source_dir, target), year)


def income_by_county(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    years: Sequence[int] = INCOME_YEARS,
    audience_only: bool = False,
) -> DataFrame:
    """Build the star schema and report income by viewer county and category for ``years``."""
    return income_report(publish_star(spark, source_dir, target), years, audience_only)
