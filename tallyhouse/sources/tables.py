"""The contest's source tables, read with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse import schemas
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.operators.timelines import get_latest_per_key

SOURCE_SCHEMAS = {
    "votes": schemas.VOTES,
    "viewers": schemas.VIEWERS,
    "participants": schemas.PARTICIPANTS,
    "counties": schemas.COUNTIES,
    "age_groups": schemas.AGE_GROUPS,
    "editions": schemas.EDITIONS,
    "vote_docs": schemas.VOTE_DOCS,
    "viewer_changes": schemas.VIEWER_CHANGES,
    "tariff_rules": schemas.TARIFF_RULES,
    "viewer_corrections": schemas.VIEWER_CORRECTIONS,
    "participant_corrections": schemas.PARTICIPANT_CORRECTIONS,
}
STAR_SOURCES = (
    "votes",
    "viewers",
    "participants",
    "counties",
    "age_groups",
    "editions",
)

# The parent table that each foreign key references.
PARENT_TABLES = {
    "viewer_id": "viewers",
    "participant_name": "participants",
    "county_id": "counties",
    "age_group_id": "age_groups",
    "edition_year": "editions",
}

# The corrections table and join key for each table that supports corrections.
CORRECTION_TABLES = {
    "viewers": ("viewer_corrections", "viewer_id"),
    "participants": ("participant_corrections", "participant_name"),
}


@dataclass(frozen=True)
class Sources:
    """A directory with one Parquet file or directory per source table, named ``<table>.parquet``.

    Referential integrity is not enforced. A foreign key is valid if it exists in its parent table.
    With ``corrected``, viewers and participants are read with their corrections applied.
    """

    spark: SparkSession
    root: str
    corrected: bool = False

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        df = self.spark.read.schema(SOURCE_SCHEMAS[table]).parquet(self.path(table))
        if self.corrected and table in CORRECTION_TABLES:
            (_, key), corrections_df = CORRECTION_TABLES[table], self.restated(table)
            return df.join(corrections_df, key, "left_anti").unionByName(corrections_df)
        return df

    def restated(self, table: str) -> DataFrame:
        """Return the latest correction for each corrected viewer or participant."""
        corrections_table, key = CORRECTION_TABLES[table]
        return get_latest_per_key(
            self.read(corrections_table), [key], ["correction_id"]
        ).drop("correction_id")

    def listed(self, df: DataFrame, *foreign_keys: str) -> DataFrame:
        """Return the rows whose ``foreign_keys`` (act, county, age group or edition) are valid."""
        column_order = df.columns
        for key in foreign_keys:
            df = df.join(
                broadcast_if_small(self.read(PARENT_TABLES[key])), key, "left_semi"
            )
        return df.select(*column_order)

    def placed_viewers(self) -> DataFrame:
        """Return viewers with a valid county and age group. Only these enter the star schema."""
        return self.listed(self.read("viewers"), "county_id", "age_group_id")

    def placed_participants(self) -> DataFrame:
        """Return participant rows with a valid county, including duplicates."""
        return self.listed(self.read("participants"), "county_id")

    def home_counties(self) -> DataFrame:
        """Return ``participant_county_id`` for names that have exactly one valid-county row."""
        return (
            self.placed_participants()
            .groupBy("participant_name")
            .agg(
                F.min("county_id").alias("participant_county_id"),
                count("*").alias("bearers"),
            )
            .filter(col("bearers") == 1)
            .drop("bearers")
        )

    def with_county_name(
        self,
        df: DataFrame,
        output_col: str,
        join_key: str = "county_id",
        how: str = "inner",
    ) -> DataFrame:
        """Add the county name as ``output_col``. An inner join drops unmatched rows."""
        return df.join(
            broadcast_if_small(self.read("counties").toDF(join_key, output_col)),
            join_key,
            how,
        )

    def with_viewer_labels(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``age_group`` and ``viewer_county``. An inner join drops unmatched rows."""
        labelled_df = df.join(
            broadcast_if_small(self.read("age_groups")), "age_group_id", how
        )
        return self.with_county_name(labelled_df, "viewer_county", how=how)
