"""Forecast an edition's daily vote counts for capacity planning.

Editions share a seasonal pattern: volume spikes on show nights and peaks at the final. Days are
aligned across editions by weekday and weeks left in the season, and the resulting seasonal index is
scaled by a level extrapolated from recent editions. The model runs on one row per edition and day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    lag,
    median,
    struct,
    weekday,
    when,
)

from tallyhouse.operators.integrity import count_by_key
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.tables import Sources

# Dates separated from an edition's main run of voting days by a longer gap are out of season.
MAX_BREAK_DAYS = 21

# Damping factor for yearly growth, and the number of recent editions used to estimate that growth.
TREND_DAMPING = 0.5
TREND_EDITIONS = 3


def _add_season_features(days: DataFrame) -> DataFrame:
    """Add ``weekday`` and ``weeks_left``, derived from dates only and null outside the season."""
    date_window = Window.partitionBy("edition_year").orderBy("vote_date")
    gap_days = datediff("vote_date", lag("vote_date").over(date_window))
    runs = days.withColumn("opens_run", gap_days > MAX_BREAK_DAYS).withColumn(
        "run_no", count_if("opens_run").over(date_window)
    )
    run_window = Window.partitionBy("edition_year", "run_no")
    run_stats = struct(
        count("*").over(run_window),
        F.max("vote_date").over(run_window).alias("last_day"),
    )
    with_run_stats = runs.withColumn("run", run_stats)
    in_season = col("run") == F.max("run").over(Window.partitionBy("edition_year"))
    return with_run_stats.select(
        *days.columns,
        when(in_season, weekday("vote_date")).alias("weekday"),
        when(in_season, floor(datediff("run.last_day", "vote_date") / 7)).alias(
            "weeks_left"
        ),
    )


def _forecast_level(levels: list[tuple[int, float]], year: int) -> float:
    """Forecast mean votes per in-season day in ``year`` from earlier ``(year, mean)`` pairs."""
    if not levels:
        return 0.0
    recent = sorted(levels)[-TREND_EDITIONS:]
    (first_year, first_level), (last_year, last_level) = recent[0], recent[-1]
    yearly_growth = (last_level / first_level) ** (1 / max(last_year - first_year, 1))
    return last_level * yearly_growth ** (TREND_DAMPING * (year - last_year))


def forecast_daily_votes(
    spark: SparkSession, source_dir: str, *, first_year: int = 2013, year: int = 2023
) -> DataFrame:
    """Return the forecast and actual vote counts for each voting day of ``year``.

    The forecast uses the target edition's dates but not its vote counts.
    """
    edition = col("edition_year")
    votes = (
        Sources(spark, source_dir)
        .read("votes")
        .filter(edition.between(first_year, year))
    )
    days = count_by_key(votes, ["edition_year", "vote_date"], "actual")
    days = days.filter(edition.between(F.year("vote_date") - 1, F.year("vote_date")))
    days = ScratchSpace(spark).keep(_add_season_features(days), "days")

    season_mean = avg(when(col("weekday").isNotNull(), col("actual")))
    levels = (
        days.filter(edition < year).groupBy("edition_year").agg(season_mean).collect()
    )
    ratio_to_mean = col("actual") / season_mean.over(Window.partitionBy("edition_year"))
    day_median = median("past").over(Window.partitionBy("weekday", "weeks_left"))
    weekday_median = median("past").over(Window.partitionBy("weekday"))
    seasonal_index = coalesce(
        day_median, weekday_median, col("weekday").isNotNull().cast("double")
    )
    return (
        days.withColumn("past", when(edition < year, ratio_to_mean))
        .withColumn("forecast", seasonal_index * _forecast_level(levels, year))
        .filter(edition == year)
        .select("vote_date", "actual", "forecast")
    )
