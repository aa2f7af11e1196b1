"""Staging tables built through appends, schema evolution and column updates.

If ``table`` is omitted, a job derives the name from its target, falling back to its source
directory. In either case, a rerun replaces the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.tariff import TARIFF, Tariff, vote_cost
from tallyhouse.functions.votes import AUDIENCE
from tallyhouse.schemas import INT, PRICE
from tallyhouse.sources.catalog import CatalogTable, build_table_name
from tallyhouse.sources.tables import Sources


def price_staged_votes(staged: CatalogTable, tariff: Tariff = TARIFF) -> None:
    """Populate a staging table's ``cost`` column, adding it first if missing. Idempotent."""
    if "cost" not in staged.read().columns:
        staged.add_column("cost", PRICE)
    staged.update("cost", vote_cost(tariff))


def price_votes(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    table: str | None = None,
    tariff: Tariff = TARIFF,
) -> DataFrame:
    """Stage all votes in a catalog table, add a cost column and populate it from the tariff."""
    staged = CatalogTable(
        spark, table or build_table_name("priced_votes", target or source_dir), target
    )
    staged.recreate(Sources(spark, source_dir).read("votes").write)
    price_staged_votes(staged, tariff)
    return staged.read()


def evolve_staging_table(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Stage the audience votes, then evolve the schema and append the other categories.

    Rows staged before the ``vote_category`` column was added keep a null in that column.
    """
    votes = Sources(spark, source_dir).read("votes")
    is_audience = col("vote_category").eqNullSafe(AUDIENCE)
    initial_cols = ("viewer_id", "participant_name", "vote_date")
    evolved_cols = ("vote_category", "vote_date", "participant_name", "viewer_id")

    staged = CatalogTable(
        spark, table or build_table_name("staged_votes", target or source_dir), target
    )
    staged.recreate_empty(like=votes.select(*initial_cols))
    staged.append_by_position(votes.filter(is_audience).select(*initial_cols))
    staged.add_column("vote_category", INT)
    staged.append_to_columns(
        votes.filter(~is_audience).select(*evolved_cols), evolved_cols
    )
    return staged.read()
