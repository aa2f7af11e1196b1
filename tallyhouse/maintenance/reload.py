"""Reload one edition partition of a stored table to pick up late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.functions.columns import isin_null_safe
from tallyhouse.functions.tariff import TARIFF, Tariff, vote_cost
from tallyhouse.functions.votes import received_before
from tallyhouse.schemas import PRICE, VOTES, build_schema
from tallyhouse.sources.store import Store, Table
from tallyhouse.sources.tables import Sources

PRICED_VOTES = Table(
    "priced_votes", build_schema(VOTES, cost=PRICE), partition_by="edition_year"
)


def store_priced_votes(store: Store, votes: DataFrame, tariff: Tariff = TARIFF) -> None:
    """Price the votes and overwrite the entire priced votes table."""
    store.replace(PRICED_VOTES, votes.withColumn("cost", vote_cost(tariff)))


def replace_edition(
    store: Store, votes: DataFrame, year: int | None, tariff: Tariff = TARIFF
) -> None:
    """Overwrite one edition's partition from ``votes`` without reading or writing the others."""
    edition = votes.filter(isin_null_safe("edition_year", [year])).withColumn(
        "cost", vote_cost(tariff)
    )
    with store.draft() as draft:
        draft.replace_partitions(PRICED_VOTES, [year], edition)


def reload_edition(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    year: int = 2021,
    cutoff: str = "2022-01-01",
) -> DataFrame:
    """Write the priced votes received before ``cutoff``, then fully reload one edition.

    Returns the row count, total income and latest arrival time per edition in the stored table.
    """
    votes = Sources(spark, source_dir).read("votes")
    store = Store(spark, target)
    store_priced_votes(store, votes.filter(received_before(cutoff)))
    replace_edition(store, votes, year)
    editions = store.read(PRICED_VOTES).groupBy("edition_year")
    return editions.agg(
        count("*").alias("vote_rows"),
        F.sum("cost").alias("total_income"),
        F.max("received_at").alias("last_received_at"),
    )
