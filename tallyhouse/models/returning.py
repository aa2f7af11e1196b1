"""Predict voter retention from one edition to the next."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    log,
    row_number,
    when,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.votes import JURY
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.tables import Sources


def build_retention_examples(votes: DataFrame, viewers: DataFrame) -> DataFrame:
    """Build ``features`` and the ``returned`` label for each viewer and edition they voted in.

    Features use only the current and earlier editions; only the label uses future data.
    """
    viewer_editions = (
        votes.filter(all_not_null("viewer_id", "edition_year"))
        .groupBy("viewer_id", "edition_year")
        .agg(
            count("*").alias("votes"),
            count_if(col("vote_category") == JURY).alias("jury_votes"),
        )
        .join(
            viewers.select("viewer_id", lit(True).alias("is_listed")),
            "viewer_id",
            "left",
        )
    )
    viewer_window = Window.partitionBy("viewer_id").orderBy("edition_year")
    year = col("edition_year")
    voted_last_year = lag(year).over(viewer_window).eqNullSafe(year - 1)
    features = (
        log("votes"),
        1 / col("votes"),
        col("jury_votes") / col("votes"),
        col("is_listed").isNull(),
        voted_last_year,
        when(voted_last_year, log(lag("votes").over(viewer_window))).otherwise(0),
        log(row_number().over(viewer_window)),
        log(avg("votes").over(viewer_window)),
    )
    return viewer_editions.select(
        "viewer_id",
        "edition_year",
        array(*(feature.cast("double") for feature in features)).alias("features"),
        (lead(year).over(viewer_window) - 1).eqNullSafe(year).alias("returned"),
    )


def predict_returning_voters(
    spark: SparkSession, source_dir: str, *, first_year: int = 2013, year: int = 2022
) -> DataFrame:
    """Return each ``year`` voter's probability of voting next edition, with the actual outcome.

    Trains a logistic regression on voters from ``first_year`` through ``year - 1``.
    """
    sources = Sources(spark, source_dir)
    votes = sources.read("votes").filter(
        col("edition_year").between(first_year, year + 1)
    )
    examples = build_retention_examples(votes, sources.read("viewers"))
    examples = ScratchSpace(spark).keep(
        examples.filter(col("edition_year") <= year), "examples"
    )
    examples = examples.withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": col("returned").cast("double"),
        }
    )
    training = examples.filter(col("edition_year") < year)
    voters = examples.filter(col("edition_year") == year)

    total_count, returned_count = training.agg(count("*"), count_if("returned")).first()
    if 0 < returned_count < total_count:
        regression = LogisticRegression(
            regParam=1e-3, maxIter=20, tol=1e-4, probabilityCol="odds"
        )
        voters = regression.fit(training).transform(voters)
        probability = vector_to_array(col("odds"))[1]
    else:
        # A classifier needs both classes in the training data, so fall back to a smoothed rate.
        probability = lit((returned_count + 1) / (total_count + 2))
    return voters.select("viewer_id", "returned", probability.alias("probability"))
