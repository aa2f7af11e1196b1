"""Fuzzy string joins on edit distance, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
)


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def find_fuzzy_matches(
    probes: DataFrame, references: DataFrame, max_distance: int
) -> DataFrame:
    """Return all probe/reference pairs within ``max_distance`` edits, with their ``distance``.

    Each input must have a single column of distinct, non-null strings, and the names must differ.

    Each reference string is split into ``max_distance + 1`` segments, so a match must contain one
    segment unchanged and near its original position. Candidates come from an equi-join on segments
    and are verified by Levenshtein distance. The bounds on a segment's shift follow Pass-Join
    (Li, Deng, Wang and Feng, 2011) and produce no false negatives.
    """
    (probe_col,), (ref_col,) = probes.columns, references.columns
    ref_length = col("known_length")
    segment_idx = col("piece_no")

    def segment_start(index: Column) -> Column:
        return floor(ref_length * index / (max_distance + 1)).cast("int")

    def extract_segment(column: str, shift: Column | int) -> Column:
        segment_length = segment_start(segment_idx + 1) - segment_start(segment_idx)
        return (
            col(column)
            .substr(segment_start(segment_idx) + shift + 1, segment_length)
            .alias("piece")
        )

    ref_segments = (
        references.withColumn("known_length", length(ref_col))
        .withColumn("piece_no", _explode_range(0, max_distance))
        .select(ref_col, ref_length, segment_idx, extract_segment(ref_col, 0))
    )

    # Some unchanged segment has at most segment_idx edits before it and the remaining edits after it.
    shift = col("shift")
    length_diff = length(probe_col) - ref_length
    probe_segments = (
        probes.withColumn(
            "known_length",
            _explode_range(
                length(probe_col) - max_distance, length(probe_col) + max_distance
            ),
        )
        .withColumn("piece_no", _explode_range(0, max_distance))
        .withColumn("shift", _explode_range(-segment_idx, segment_idx))
        .filter(
            (F.abs(length_diff - shift) <= max_distance - segment_idx)
            & (segment_start(segment_idx) + shift >= 0)
        )
        .select(probe_col, ref_length, segment_idx, extract_segment(probe_col, shift))
    )

    candidates = probe_segments.join(
        ref_segments, ["known_length", "piece_no", "piece"]
    )
    distance = levenshtein(probe_col, ref_col, max_distance).alias("distance")
    return (
        candidates.select(probe_col, ref_col, distance)
        .filter(col("distance") >= 0)
        .distinct()
    )
