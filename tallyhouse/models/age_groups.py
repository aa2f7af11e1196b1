"""Impute age groups so that voters with a missing one can still be included in reports."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, log, struct, transform, when

from tallyhouse.functions.columns import nested_literal, all_not_null
from tallyhouse.models.habits import MODE_COLUMNS, count_votes_by_mode
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.tables import Sources


def _predict_age_group(group_stats: list[Row]) -> Column:
    """Return a voter's most likely age group using leave-one-out naive Bayes."""

    def score_group(group: Column) -> Column:
        is_member = col("known_age_group_id").eqNullSafe(group["id"]).cast("int")
        counts = [col(mode) for mode in MODE_COLUMNS]
        totals = [
            group["votes"][i] + 1 - is_member * count for i, count in enumerate(counts)
        ]
        log_likelihood = sum(
            count * log(total / sum(totals)) for count, total in zip(counts, totals)
        )
        other_members = group["members"] - is_member
        loss = -(log(other_members) + log_likelihood)
        return when(
            other_members > 0, struct(loss.alias("misfit"), group["id"].alias("id"))
        )

    schema = "array<struct<id: bigint, members: bigint, votes: array<bigint>>>"
    model = nested_literal([group.asDict() for group in group_stats], schema)
    return array_min(transform(model, score_group))["id"]


def impute_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each voter's registered age group and the one predicted from their vote modes.

    The model is a table of vote counts by mode and age group. Each viewer's own votes are
    subtracted before scoring to prevent label leakage.
    """
    sources = Sources(spark, source_dir)
    age_groups = sources.read("age_groups").select(
        "age_group_id", col("age_group_id").alias("known_age_group_id")
    )
    voters = (
        count_votes_by_mode(sources.read("votes"))
        .join(sources.read("viewers"), "viewer_id")
        .join(broadcast_if_small(age_groups), "age_group_id", "left")
        .select("viewer_id", "known_age_group_id", *MODE_COLUMNS)
    )
    voters = ScratchSpace(spark).keep(voters, "voters")
    group_stats = (
        voters.filter(all_not_null("known_age_group_id"))
        .groupBy(col("known_age_group_id").alias("id"))
        .agg(
            F.count("*").alias("members"),
            array(*map(F.sum, MODE_COLUMNS)).alias("votes"),
        )
    )
    predicted = _predict_age_group(group_stats.collect()).alias(
        "predicted_age_group_id"
    )
    return voters.select("viewer_id", "known_age_group_id", predicted)
