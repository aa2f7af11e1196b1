"""Voter overlap between participants."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.analytics.ballots import build_ballots, index_participants
from tallyhouse.operators.cooccurrence import compute_pair_totals
from tallyhouse.sources.tables import Sources


def shared_voters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the shared voter count and Jaccard index for each participant pair per edition."""
    sources = Sources(spark, source_dir)
    participants = index_participants(sources)
    pairs = compute_pair_totals(
        build_ballots(sources, sources.read("votes"), lit(1)), "edition_year"
    )

    def count_voters(participant_col: str) -> Column:
        """Return a participant's voter count from its self-pair, which has the largest overlap."""
        return F.max("together").over(
            Window.partitionBy("edition_year", participant_col)
        )

    intersection_size = col("together")
    union_size = count_voters("item") + count_voters("other") - intersection_size
    return (
        pairs.withColumn("jaccard", intersection_size / union_size)
        .filter(col("item") < col("other"))
        .join(participants.toDF("item", "name_a"), "item")
        .join(participants.toDF("other", "name_b"), "other")
        .select(
            "edition_year",
            "name_a",
            "name_b",
            intersection_size.alias("shared_fans"),
            "jaccard",
        )
    )
