"""Weight each edition's voters to match the demographics of registered viewers."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.turnout import count_voters_by_demographic
from tallyhouse.operators.integrity import count_by_key
from tallyhouse.sources.tables import Sources

MARGINS = ("age_group_id", "county_id")
RAKING_ITERATIONS = 25


def _rake(cells: pd.DataFrame) -> pd.DataFrame:
    weight = pd.Series(1.0, index=cells.index)
    for _ in range(RAKING_ITERATIONS):
        for margin in MARGINS:
            weighted_totals = (
                (cells["voters"] * weight).groupby(cells[margin]).transform("sum")
            )
            weight *= cells[f"{margin}_population"] / weighted_totals
    return cells[["edition_year", *MARGINS, "voters"]].assign(weight=weight)


def rake_voter_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight each edition's voters to match ``Sources.placed_viewers`` by age group and county.

    Each of the 25 raking iterations scales the weights to the age group totals, then to the county
    totals. Spark first aggregates the votes by age group and county, and raking runs on those cells.
    """
    sources = Sources(spark, source_dir)
    population = count_by_key(sources.placed_viewers(), MARGINS).withColumns(
        {
            f"{margin}_population": F.sum("row_count").over(Window.partitionBy(margin))
            for margin in MARGINS
        }
    )
    cells = count_voters_by_demographic(sources).join(population, list(MARGINS))
    return cells.groupBy("edition_year").applyInPandas(
        _rake,
        "edition_year bigint, age_group_id bigint, county_id bigint, voters bigint, weight double",
    )
