"""Data quality checks on source tables. Each returns its violations, or no rows for clean input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from tallyhouse.functions.columns import any_of
from tallyhouse.functions.tariff import TARIFF, Tariff, vote_cost
from tallyhouse.functions.votes import is_invalid_year
from tallyhouse.operators.integrity import (
    find_foreign_key_violations,
    count_by_key,
    find_primary_key_violations,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.schemas import (
    MAX_LABEL_LENGTH,
    MAX_MODE_LENGTH,
    MAX_NAME_LENGTH,
    VOTE_KEY,
    VOTER_KEY,
)
from tallyhouse.sources.tables import PARENT_TABLES, Sources

# (child table, column) pairs whose values must exist in a parent table.
FOREIGN_KEYS = (
    ("votes", "viewer_id"),
    ("votes", "participant_name"),
    ("votes", "edition_year"),
    ("viewers", "age_group_id"),
    ("viewers", "county_id"),
    ("participants", "county_id"),
)


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find vote keys that violate the fact table's primary key through duplicates or nulls."""
    return find_primary_key_violations(
        Sources(spark, source_dir).read("votes"), VOTE_KEY
    )


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find non-null foreign key values missing from their parent table, with their row counts."""
    sources = Sources(spark, source_dir)

    def find_orphans(table: str, column: str) -> DataFrame:
        parent = sources.read(PARENT_TABLES[column])
        return find_foreign_key_violations(
            sources.read(table), parent, [column]
        ).select(
            lit(f"{table}.{column}").alias("child_column"),
            col(column).cast("string").alias("missing_value"),
            "row_count",
        )

    return union_by_name(find_orphans(table, column) for table, column in FOREIGN_KEYS)


def find_domain_violations(
    table: str, rows: DataFrame, **conditions: Column
) -> DataFrame:
    """Count rows per distinct value matching its column's violation condition, in one pass."""
    violation_structs = (
        when(
            condition,
            struct(
                lit(f"{table}.{column}").alias("column_name"),
                col(column).cast("string").alias("bad_value"),
            ),
        )
        for column, condition in conditions.items()
    )
    invalid_rows = rows.filter(any_of(conditions.values()))
    violations = invalid_rows.select(inline(array_compact(array(*violation_structs))))
    return count_by_key(violations, violations.columns)


def check_column_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find source values that violate the star schema's length limits or year range."""
    sources = Sources(spark, source_dir)
    invalid_year = is_invalid_year(col("edition_year"))
    name_too_long = length("participant_name") > MAX_NAME_LENGTH
    conditions_by_table = {
        "votes": {
            "vote_mode": length("vote_mode") > MAX_MODE_LENGTH,
            "participant_name": name_too_long,
            "edition_year": invalid_year,
        },
        "participants": {"participant_name": name_too_long},
        "counties": {"county_name": length("county_name") > MAX_LABEL_LENGTH},
        "age_groups": {"age_group": length("age_group") > MAX_LABEL_LENGTH},
        "editions": {"edition_year": invalid_year},
    }
    return union_by_name(
        find_domain_violations(table, sources.read(table), **conditions)
        for table, conditions in conditions_by_table.items()
    )


def check_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the names, dates and voters whose dimension lookup matches zero or multiple rows.

    Votes are aggregated by key before the joins, so only distinct keys are looked up.
    """
    sources = Sources(spark, source_dir)
    votes = sources.read("votes")

    name_counts = count_by_key(
        sources.placed_participants(), ["participant_name"], "found"
    )
    names = count_by_key(votes, ["participant_name"]).join(
        name_counts, "participant_name", "left"
    )

    editions = sources.read("editions").withColumn("is_listed", lit(True))
    daily_counts = count_by_key(votes, ["edition_year", "vote_date"]).join(
        editions, "edition_year", "left"
    )
    dates = daily_counts.groupBy("vote_date").agg(
        count_if(col("is_listed") & col("vote_date").isNotNull()).alias("found"),
        F.sum("row_count").alias("row_count"),
    )

    valid_viewers = sources.placed_viewers().select("viewer_id", lit(1).alias("found"))
    voters = count_by_key(votes, VOTER_KEY).join(valid_viewers, "viewer_id", "left")
    voters = voters.withColumn(
        "found", when(col("vote_category").isNotNull(), col("found"))
    )

    lookups = {"participant": names, "time": dates, "viewer": voters}
    results = union_by_name(
        keys.withColumn("lookup", lit(name)) for name, keys in lookups.items()
    )
    return results.select(
        "lookup",
        "participant_name",
        "vote_date",
        *VOTER_KEY,
        coalesce("found", lit(0)).alias("match_count"),
        col("row_count").alias("vote_rows"),
    ).filter(col("match_count") != 1)


def tariff_gaps(
    spark: SparkSession, source_dir: str, *, tariff: Tariff = TARIFF
) -> DataFrame:
    """Count unbilled votes for each year and mode that has no price in the tariff.

    ``gap`` indicates what no rule covers: the ``year``, the ``mode`` or ``both``.
    """
    year_known = any_of(
        col("edition_year").between(*rule.years) for rule in tariff if rule.years
    )
    mode_known = any_of(
        col("vote_mode").isin(*rule.modes) for rule in tariff if rule.modes
    )
    gap = when(year_known, "mode").when(mode_known, "year").otherwise("both")
    unpriced_votes = (
        Sources(spark, source_dir).read("votes").filter(vote_cost(tariff).isNull())
    )
    return unpriced_votes.groupBy("edition_year", "vote_mode").agg(
        gap.alias("gap"),
        count("*").alias("vote_rows"),
        count_distinct("viewer_id").alias("voters"),
    )
