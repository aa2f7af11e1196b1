"""Aggregate votes into one compact ballot row per viewer and edition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, posexplode, sort_array, struct

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.sources.tables import Sources


def index_participants(sources: Sources) -> DataFrame:
    """Assign each distinct participant name a zero-based index, ``act``, in code point order.

    Shuffling the index instead of the name makes rows several times smaller.
    """
    names = sources.read("participants").agg(
        collect_set("participant_name").alias("names")
    )
    return names.select(
        posexplode(sort_array("names")).alias("act", "participant_name")
    )


def build_ballots(sources: Sources, votes: DataFrame, level: Column) -> DataFrame:
    """Collect (participant index, ``level``) pairs into ``entries`` per viewer and known edition.

    The set is aggregated map-side and holds each participant once per level, so its size is bounded
    by the participants and levels, regardless of how often the viewer voted.
    """
    valid_votes = sources.listed(
        votes.filter(all_not_null("viewer_id")), "edition_year"
    )
    entry = struct(col("act").alias("item"), level.alias("level"))
    return (
        valid_votes.join(
            broadcast_if_small(index_participants(sources)), "participant_name"
        )
        .groupBy("viewer_id", "edition_year")
        .agg(collect_set(entry).alias("entries"))
    )
