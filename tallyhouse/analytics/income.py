"""Vote income by county and mode, by viewer, and under proposed tariff plans."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    when,
)

from tallyhouse.functions.tariff import TARIFF, Tariff, vote_cost
from tallyhouse.functions.votes import AUDIENCE
from tallyhouse.operators.integrity import count_by_key
from tallyhouse.operators.joins import cross_join_codes, join_and_sum
from tallyhouse.schemas import AMOUNT
from tallyhouse.sources.tables import Sources


def audience_income_by_mode(
    spark: SparkSession, source_dir: str, *, tariff: Tariff = TARIFF
) -> DataFrame:
    """Report audience income per edition, county and mode, with the year-over-year change.

    The change is null if the county and mode have no income row exactly one year earlier.
    """
    sources = Sources(spark, source_dir)
    cost = vote_cost(tariff)
    priced_votes = sources.read("votes").filter(
        (col("vote_category") == AUDIENCE) & cost.isNotNull()
    )
    group_cols = ("edition_year", "county_id", "vote_mode")
    income = join_and_sum(
        priced_votes, sources.read("viewers"), "viewer_id", group_cols, income=cost
    )
    total = col("income").cast(AMOUNT)
    prior_year_window = (
        Window.partitionBy("county_id", "vote_mode")
        .orderBy("edition_year")
        .rangeBetween(-1, -1)
    )
    return sources.with_county_name(income, "county_name").select(
        *group_cols,
        "county_name",
        total.alias("total_income"),
        (total - F.max(total).over(prior_year_window))
        .cast(AMOUNT)
        .alias("income_change"),
    )


def viewer_statements(
    spark: SparkSession, source_dir: str, *, tariff: Tariff = TARIFF
) -> DataFrame:
    """Compute each registered viewer's bill per known edition, with a running total."""
    sources = Sources(spark, source_dir)
    votes = sources.listed(sources.read("votes"), "edition_year")
    bills = (
        votes.withColumn("cost", vote_cost(tariff))
        .groupBy("viewer_id", "edition_year")
        .agg(
            count("*").alias("vote_rows"),
            count_if(col("cost").isNull()).alias("unpriced_rows"),
            coalesce(F.sum("cost"), lit(0)).cast(AMOUNT).alias("amount"),
        )
    )
    running_total = F.sum("amount").over(
        Window.partitionBy("viewer_id").orderBy("edition_year")
    )
    matched_bills = bills.join(sources.read("viewers"), "viewer_id", "left_semi")
    return matched_bills.withColumn("amount_to_date", running_total.cast(AMOUNT))


def reprice(votes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``row_count`` and ``price`` (null if unpriced) of each vote group under each plan.

    Price depends only on edition, category and mode, so votes are pre-aggregated on those columns
    and read once regardless of the number of plans. Rules match on category and mode, with null as
    a wildcard for either. Of the matching rules that cover the year, the lowest ID takes priority.
    """
    group_cols = ("edition_year", "vote_category", "vote_mode")
    vote_groups = cross_join_codes(count_by_key(votes, group_cols), rules, "plan_name")
    for column in ("vote_category", "vote_mode"):
        lookup_keys = array_distinct(array(column, lit(None)))
        vote_groups = vote_groups.withColumn(f"sought_{column}", explode(lookup_keys))

    prefixed_rules = rules.toDF(*(f"rule_{column}" for column in rules.columns))
    year = col("edition_year")
    join_condition = (
        (col("plan_name") == col("rule_plan_name"))
        & col("sought_vote_category").eqNullSafe(col("rule_vote_category"))
        & col("sought_vote_mode").eqNullSafe(col("rule_vote_mode"))
        & (col("rule_first_year").isNull() | (year >= col("rule_first_year")))
        & (col("rule_last_year").isNull() | (year <= col("rule_last_year")))
    )
    return (
        vote_groups.join(prefixed_rules, join_condition, "left")
        .groupBy("plan_name", *group_cols, "row_count")
        .agg(min_by("rule_price", "rule_rule_id").alias("price"))
    )


def compare_tariff_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reprice all votes under each proposed plan and compare the income per edition."""
    sources = Sources(spark, source_dir)
    vote_groups = reprice(sources.read("votes"), sources.read("tariff_rules"))
    row_count = col("row_count")
    is_priced = col("price").isNotNull()
    return vote_groups.groupBy("plan_name", "edition_year").agg(
        F.sum(when(is_priced, row_count).otherwise(0)).alias("priced_votes"),
        F.sum(when(~is_priced, row_count).otherwise(0)).alias("unpriced_votes"),
        F.sum(row_count * col("price")).cast(AMOUNT).alias("total_income"),
    )
