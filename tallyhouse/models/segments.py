"""Cluster voters by their distribution of vote modes.

K-means over all voters needs a full scan per iteration and can converge to a poor local minimum.
Multiple initializations are therefore tried on a coarse histogram of the voters first, so that the
best one needs only a few full scans.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
)

from tallyhouse.models.habits import MODE_COLUMNS, count_votes_by_mode
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.tables import Sources

SHARE_COLUMNS = tuple(f"{column}_share" for column in MODE_COLUMNS)

# With a bin width of 1/12, four shares that sum to 1 occupy at most 1,325 bins.
HISTOGRAM_STEPS = 12
NUM_INITIALIZATIONS = 20
MAX_ITERATIONS = 50

# Stop iterating when at most this fraction of voters would change segment.
CONVERGENCE_TOLERANCE = 0.01

Centroids = list[list[float]]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids) ** 2).sum(axis=2)


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, Centroids]:
    """Run weighted k-means from one k-means++ initialization and return the cost and centroids."""
    rng = np.random.default_rng(seed)
    initial_idx, sampling_weights = [], weights
    while len(initial_idx) < k and sampling_weights.any():
        initial_idx.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[initial_idx]
        ).min(axis=1)
    centroids, cost = points[initial_idx], np.inf
    while True:
        labels = _squared_distances(points, centroids).argmin(axis=1)
        member_weights = weights * (labels == np.unique(labels)[:, None])
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        cost, previous_cost = (
            float(weights @ _squared_distances(points, centroids).min(axis=1)),
            cost,
        )
        if cost >= previous_cost:
            return cost, centroids.tolist()


def _initialize_centroids(voters: DataFrame, k: int) -> Centroids:
    bin_keys = (floor(col(share) * HISTOGRAM_STEPS) for share in SHARE_COLUMNS)
    histogram = sorted(
        voters.groupBy(*bin_keys).agg(count("*"), *map(avg, SHARE_COLUMNS)).collect()
    )
    if not histogram:
        return [[0.0] * len(SHARE_COLUMNS)]
    bins = np.array(histogram)[:, len(SHARE_COLUMNS) :]
    _, centroids = min(
        _run_weighted_kmeans(bins[:, 1:], bins[:, 0], k, seed)
        for seed in range(NUM_INITIALIZATIONS)
    )
    return sorted(centroids, reverse=True)


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the 1-based index of the centroid nearest to a voter's mode shares."""
    distances = array(
        *(
            expr(
                " + ".join(
                    f"pow({share} - {coord!r}D, 2)"
                    for share, coord in zip(SHARE_COLUMNS, centroid)
                )
            )
            for centroid in centroids
        )
    )
    return array_position(distances, array_min(distances)).cast("int")


def _fit_segments(voters: DataFrame, centroids: Centroids) -> Column:
    """Run k-means on all voters until the assignments converge and return the segment column."""
    segment = lit(0)
    for _ in range(MAX_ITERATIONS):
        assignments = voters.withColumns(
            {"old": segment, "new": _nearest_centroid(centroids)}
        )
        clusters = assignments.groupBy("new").agg(
            array(*map(avg, SHARE_COLUMNS)).alias("centre"),
            count("*").alias("members"),
            count_if(col("new") != col("old")).alias("movers"),
        )
        clusters = sorted(clusters.collect())
        if sum(row.movers for row in clusters) <= CONVERGENCE_TOLERANCE * sum(
            row.members for row in clusters
        ):
            return segment
        segment = _nearest_centroid(centroids)
        centroids = [row.centre for row in clusters]
    raise ArithmeticError(f"The segments did not settle in {MAX_ITERATIONS} passes.")


def voter_segments(
    spark: SparkSession, source_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster voters by the share of their votes cast in each mode.

    Segments are numbered from 1, roughly in descending order of Facebook share.
    """
    total = sum(map(col, MODE_COLUMNS))
    counts = count_votes_by_mode(Sources(spark, source_dir).read("votes")).filter(
        total > 0
    )
    shares = (
        (col(mode) / total).alias(share)
        for mode, share in zip(MODE_COLUMNS, SHARE_COLUMNS)
    )
    voters = ScratchSpace(spark).keep(counts, "voters").select("viewer_id", *shares)
    segment = _fit_segments(voters, _initialize_centroids(voters, segments))
    return voters.withColumn("segment", segment)
