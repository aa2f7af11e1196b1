"""Predict the score that a viewer gives an act using collaborative filtering.

A score is modelled as the global mean, plus act and viewer biases, plus the dot product of the act's
and viewer's latent factors. The parameters are fitted by alternating least squares (ALS).

The act parameters are small and are sent to the executors on each iteration. Each task solves for
its own viewers' parameters and emits only per-act sums. No scores are shuffled, and a popular act,
which would skew one block of a general-purpose factorisation, adds no extra cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    size,
    struct,
    when,
)

from tallyhouse.analytics.ballots import index_participants
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.votes import HIGHEST_SCORE, LOWEST_SCORE, has_valid_score
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.tables import Sources

MIN_ACTS_FOR_HOLDOUT = 3

# Ridge penalties for the bias and each of the three latent factors, in units of one observed score.
L2_PENALTIES = (2.0, 8.0, 8.0, 8.0)
NUM_PARAMETERS = len(L2_PENALTIES)


def _with_intercept(params: np.ndarray) -> np.ndarray:
    """Build a design matrix from act or viewer parameters by replacing the bias with 1."""
    return np.column_stack([np.ones(len(params)), params[:, 1:]])


def _build_normal_equations(
    group_idx: np.ndarray, num_groups: int, features: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the augmented least-squares matrix ``[X'X | X'y]`` for each group."""
    columns = [*features.T, target]
    sums = [
        [np.bincount(group_idx, left * right, num_groups) for right in columns]
        for left in features.T
    ]
    return np.moveaxis(np.array(sums), 2, 0)


def _solve_ridge(moments: np.ndarray) -> np.ndarray:
    return np.linalg.solve(
        moments[:, :, :-1] + np.diag(L2_PENALTIES), moments[:, :, -1:]
    )[:, :, 0]


def _unpack_ratings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a batch's ``known`` ratings into arrays of viewer row index, act and score."""
    known = batch.column("known")
    viewer_idx = np.repeat(np.arange(len(known)), known.value_lengths().to_numpy())
    ratings = known.flatten()
    return (
        viewer_idx,
        ratings.field("act").to_numpy(),
        ratings.field("score").to_numpy(),
    )


@dataclass(frozen=True)
class MatrixFactorizationModel:
    """The global mean and per-act bias and factors, from which viewer parameters are derived."""

    mean: float
    acts: np.ndarray

    def _tastes(self, batch: pa.RecordBatch) -> np.ndarray:
        viewer_idx, act_idx, score = _unpack_ratings(batch)
        residual = score - self.mean - self.acts[act_idx, 0]
        return _solve_ridge(
            _build_normal_equations(
                viewer_idx, len(batch), _with_intercept(self.acts[act_idx]), residual
            )
        )

    def _act_moments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((len(self.acts), NUM_PARAMETERS, NUM_PARAMETERS + 1))
        for batch in batches:
            viewer_idx, act_idx, score = _unpack_ratings(batch)
            viewer_params = self._tastes(batch)[viewer_idx]
            residual = score - self.mean - viewer_params[:, 0]
            moments += _build_normal_equations(
                act_idx, len(self.acts), _with_intercept(viewer_params), residual
            )
        yield pa.record_batch(
            {"slot": np.arange(moments.size), "value": moments.ravel()}
        )

    def refitted(self, viewers: DataFrame) -> MatrixFactorizationModel:
        """Run one ALS iteration over ``viewers`` and return the updated model."""
        partial_sums = viewers.select("known").mapInArrow(
            self._act_moments, "slot bigint, value double"
        )
        sums = (
            partial_sums.groupBy("slot")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("slot")
        )
        return MatrixFactorizationModel(
            self.mean,
            _solve_ridge(
                sums["value"].to_numpy().reshape(-1, NUM_PARAMETERS, NUM_PARAMETERS + 1)
            ),
        )

    def _predictions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            act_params = self.acts[batch.column("act").to_numpy()]
            score = (
                self.mean
                + act_params[:, 0]
                + (self._tastes(batch) * _with_intercept(act_params)).sum(axis=1)
            )
            predicted = pa.array(score.clip(LOWEST_SCORE, HIGHEST_SCORE))
            yield batch.drop_columns("known").append_column("predicted", predicted)

    def predict(self, viewers: DataFrame) -> DataFrame:
        """Replace each row's ``known`` scores with the ``predicted`` score for its ``act``."""
        result = viewers.drop("known").withColumn("predicted", lit(None).cast("double"))
        return viewers.mapInArrow(self._predictions, result.schema)


def fit_matrix_factorization(
    viewers: DataFrame, act_count: int, passes: int
) -> MatrixFactorizationModel:
    """Fit the model to ``known``, each viewer's array of ``(act, score)``."""
    mean = viewers.select(explode("known.score")).agg(avg("col")).first()[0]
    act_params = np.random.default_rng(0).normal(
        scale=0.5, size=(act_count, NUM_PARAMETERS)
    )
    act_params[:, 0] = 0
    if mean is None:
        return MatrixFactorizationModel((LOWEST_SCORE + HIGHEST_SCORE) / 2, act_params)
    model = MatrixFactorizationModel(mean, act_params)
    for _ in range(passes):
        model = model.refitted(viewers)
    return model


def _split_holdout(votes: DataFrame, acts: DataFrame) -> DataFrame:
    """Return each viewer's ``known`` mean scores, held-out ``act`` and its ``actual`` score."""
    ratings = (
        votes.filter(all_not_null("viewer_id") & has_valid_score())
        .join(broadcast_if_small(acts), "participant_name")
        .groupBy("viewer_id", "act")
        .agg(F.min("received_at").alias("met_at"), avg("vote").alias("score"))
    )
    histories = ratings.groupBy("viewer_id").agg(
        collect_list(struct("act", "score")).alias("pairs"),
        F.max(struct("met_at", "act", "score")).alias("newest"),
    )
    held_out = when(
        size("pairs") >= MIN_ACTS_FOR_HOLDOUT, col("newest").dropFields("met_at")
    )
    return histories.select(
        "viewer_id",
        held_out["act"].alias("act"),
        held_out["score"].alias("actual"),
        coalesce(array_remove("pairs", held_out), "pairs").alias("known"),
    )


def predict_vote_scores(
    spark: SparkSession, source_dir: str, *, passes: int = 5
) -> DataFrame:
    """Return the predicted and actual score for each viewer's held-out act.

    For viewers who scored at least three acts, the act with the latest first vote is held out from
    training.
    """
    sources = Sources(spark, source_dir)
    acts = index_participants(sources)
    viewers = ScratchSpace(spark).keep(
        _split_holdout(sources.read("votes"), acts), "histories"
    )
    model = fit_matrix_factorization(viewers, acts.count(), passes)
    predictions = model.predict(viewers.filter(all_not_null("act"))).join(
        broadcast_if_small(acts), "act"
    )
    return predictions.select("viewer_id", "participant_name", "actual", "predicted")
