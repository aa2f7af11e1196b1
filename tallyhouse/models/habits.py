"""Per-viewer vote mode features shared by the age group and segmentation models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.votes import MODES

MODE_COLUMNS = tuple(mode.lower() for mode in MODES)


def count_votes_by_mode(votes: DataFrame) -> DataFrame:
    """Count each viewer's votes in each of the four known modes."""
    counts = (count_if(col("vote_mode") == mode).alias(mode.lower()) for mode in MODES)
    return votes.filter(all_not_null("viewer_id")).groupBy("viewer_id").agg(*counts)
