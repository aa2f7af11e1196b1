"""Voter turnout and retention.

To avoid skew, votes are first reduced to one row per viewer and edition, so even the most active
account contributes at most one row per edition to a join or window.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    grouping,
    grouping_id,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.integrity import count_by_key
from tallyhouse.operators.joins import cross_join_codes
from tallyhouse.sources.tables import Sources

DEMOGRAPHIC_COLUMNS = ("county_id", "age_group_id")


def get_viewer_editions(sources: Sources) -> DataFrame:
    """Return the viewer and edition of each vote with a non-null viewer ID and a known edition."""
    votes = sources.read("votes").filter(all_not_null("viewer_id"))
    return sources.listed(votes.select("viewer_id", "edition_year"), "edition_year")


def count_voters_by_demographic(sources: Sources) -> DataFrame:
    """Count distinct ``voters`` per known edition, county ID and age group ID."""
    voters = (
        get_viewer_editions(sources)
        .distinct()
        .join(sources.read("viewers"), "viewer_id")
    )
    return count_by_key(voters, ["edition_year", *DEMOGRAPHIC_COLUMNS], "voters")


def turnout_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count votes and distinct voters for every grouping set of edition, age group and county.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: edition (4), age group (2), county (1).

    A viewer has one age group and one county, so voter counts are additive across both. Across
    editions, each viewer is counted only in their first. The cube therefore runs on a few thousand
    pre-aggregated rows instead of eight copies of the votes.
    """
    sources = Sources(spark, source_dir)
    edition_rank = row_number().over(
        Window.partitionBy("viewer_id").orderBy("edition_year")
    )
    base_counts = (
        sources.read("votes")
        .groupBy("viewer_id", "edition_year")
        .agg(count("vote").alias("votes"))
        .join(sources.read("viewers"), "viewer_id")
        .withColumn("is_first", edition_rank == 1)
        .groupBy("edition_year", *DEMOGRAPHIC_COLUMNS)
        .agg(
            F.sum("votes").alias("votes"),
            count("*").alias("present"),
            count_if("is_first").alias("newcomers"),
        )
    )
    voters = when(grouping("edition_year") == 1, F.sum("newcomers")).otherwise(
        F.sum("present")
    )
    dimensions = ("edition_year", "age_group", "viewer_county")
    return (
        sources.with_viewer_labels(base_counts)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("votes").alias("total_votes"),
            voters.alias("voters"),
        )
        .select("rolled_up", *dimensions, "total_votes", "voters")
    )


def turnout_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of registered viewers who voted, per edition, county and age group.

    Combinations with no voters are included. Turnout is null if there are no registered viewers.
    """
    sources = Sources(spark, source_dir)
    grid = sources.read("editions")
    grid = cross_join_codes(grid, sources.read("counties"), "county_id")
    grid = cross_join_codes(grid, sources.read("age_groups"), "age_group_id")
    registered_counts = count_by_key(
        sources.read("viewers"), DEMOGRAPHIC_COLUMNS, "registered"
    )
    return (
        grid.join(registered_counts, list(DEMOGRAPHIC_COLUMNS), "left")
        .join(count_voters_by_demographic(sources), grid.columns, "left")
        .fillna(0, ["registered", "voters"])
        .withColumn("turnout", try_divide("voters", "registered"))
    )


def voter_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute retention for each cohort of first-time voters across all later known editions."""
    sources = Sources(spark, source_dir)
    viewer_years = (
        get_viewer_editions(sources)
        .groupBy("viewer_id")
        .agg(collect_set("edition_year").alias("years"))
    )
    activity = viewer_years.select(
        array_min("years").alias("cohort_year"), explode("years").alias("year")
    )
    cohorts = (
        count_by_key(activity, ["cohort_year", "year"])
        .groupBy("cohort_year")
        .agg(
            map_from_entries(collect_list(struct("year", "row_count"))).alias("active")
        )
    )
    cohort_size = col("active")[col("cohort_year")]
    active_voters = coalesce(try_element_at("active", "edition_year"), lit(0))
    return (
        cross_join_codes(cohorts, sources.read("editions"), "edition_year")
        .filter(col("edition_year") >= col("cohort_year"))
        .select(
            "cohort_year",
            "edition_year",
            cohort_size.alias("cohort_size"),
            active_voters.alias("active_voters"),
            (active_voters / cohort_size).alias("retention"),
        )
    )
