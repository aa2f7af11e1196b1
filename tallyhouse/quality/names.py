"""Normalized and fuzzy matching of misspelled participant names.

Both jobs aggregate votes by name first, so each distinct spelling is compared only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.names import normalise_name
from tallyhouse.operators.edit_distance import find_fuzzy_matches
from tallyhouse.operators.integrity import find_foreign_key_violations, count_by_key
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.tables import Sources


def _read_participant_names(sources: Sources, table: str) -> DataFrame:
    return (
        sources.read(table)
        .select("participant_name")
        .filter(all_not_null("participant_name"))
    )


def match_names_collated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match voted names to participants, ignoring case, accents and trailing spaces.

    ``matched_name`` is the canonical spelling if exactly one participant row matches, else null.
    """
    sources = Sources(spark, source_dir)
    vote_counts = count_by_key(
        _read_participant_names(sources, "votes").toDF("voted_name"),
        ["voted_name"],
        "vote_rows",
    )
    known_names = (
        _read_participant_names(sources, "participants")
        .withColumn("folded", normalise_name(col("participant_name")))
        .groupBy("folded")
        .agg(count("*").alias("bearers"), F.min("participant_name").alias("spelling"))
    )
    matched = vote_counts.withColumn("folded", normalise_name(col("voted_name"))).join(
        known_names, "folded", "left"
    )
    return matched.select(
        "voted_name",
        "vote_rows",
        coalesce("bearers", lit(0)).alias("match_count"),
        when(col("bearers") == 1, col("spelling")).alias("matched_name"),
    )


def suggest_participant_names(
    spark: SparkSession, source_dir: str, *, max_distance: int = 3
) -> DataFrame:
    """Suggest the closest known name within ``max_distance`` edits, if any, for each unknown name.

    Ties in edit distance are broken by code point order.
    """
    sources = Sources(spark, source_dir)
    known_names = _read_participant_names(sources, "participants").distinct()
    unknown_names = find_foreign_key_violations(
        _read_participant_names(sources, "votes"), known_names, ["participant_name"]
    )
    unknown_names = ScratchSpace(spark).keep(
        unknown_names.toDF("voted_name", "vote_rows"), "unknown-names"
    )
    best_matches = (
        find_fuzzy_matches(
            unknown_names.select("voted_name"),
            known_names.toDF("suggested_name"),
            max_distance,
        )
        .groupBy("voted_name")
        .agg(F.min(struct("distance", "suggested_name")).alias("nearest"))
    )
    return unknown_names.join(best_matches, "voted_name", "left").select(
        "voted_name", "vote_rows", "nearest.suggested_name", "nearest.distance"
    )
