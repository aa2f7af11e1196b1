"""Rate acts from viewers' pairwise preferences using a Bradley-Terry model."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.analytics.ballots import build_ballots, index_participants
from tallyhouse.functions.votes import has_valid_score
from tallyhouse.operators.cooccurrence import compute_pair_totals
from tallyhouse.sources.tables import Sources

# Pseudocount added to each act's wins over every other act, so that all strengths are finite.
PRIOR_WINS = 0.5
MAX_NEWTON_STEPS = 200


def fit_bradley_terry(wins: np.ndarray) -> np.ndarray:
    """Return maximum-likelihood strengths that sum to 1. ``wins[a, b]`` is a's wins over b."""
    comparisons = wins + wins.T
    log_strength = np.zeros(len(wins))
    # Only strength ratios are identifiable, so fix the most compared act as the reference.
    is_free = np.arange(len(wins)) != comparisons.sum(axis=1).argmax()
    for _ in range(MAX_NEWTON_STEPS):
        win_prob = 1 / (1 + np.exp(log_strength[None, :] - log_strength[:, None]))
        gradient = (wins * win_prob.T - wins.T * win_prob).sum(axis=1)
        variance = comparisons * win_prob * win_prob.T
        neg_hessian = np.diag(variance.sum(axis=1)) - variance
        step = np.linalg.solve(neg_hessian[np.ix_(is_free, is_free)], gradient[is_free])
        step_norm = np.abs(step).max(initial=0)
        log_strength[is_free] += step / max(step_norm, 1)
        if step_norm < 1e-11:
            strength = np.exp(log_strength - log_strength.max())
            return strength / strength.sum()
    raise ArithmeticError(f"The strengths did not settle in {MAX_NEWTON_STEPS} steps.")


def _rate_edition(pairs: pd.DataFrame) -> pd.DataFrame:
    wins = pairs.pivot(index="item", columns="other", values="wins").fillna(0)
    prior = PRIOR_WINS * (1 - np.eye(len(wins)))
    return pd.DataFrame(
        {
            "edition_year": pairs["edition_year"].iloc[0],
            "act": wins.index,
            "wins": wins.to_numpy().sum(axis=1),
            "strength": fit_bradley_terry(wins.to_numpy() + prior),
        }
    )


def participant_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate each edition's acts by how often a viewer scored them above another act.

    Only the order of a viewer's scores matters, so harsh and generous scorers have equal weight.
    Spark aggregates the votes into pairwise win counts, to which the Bradley-Terry model is fitted.
    """
    sources = Sources(spark, source_dir)
    ballots = build_ballots(
        sources, sources.read("votes").where(has_valid_score()), col("vote")
    )
    ratings = (
        compute_pair_totals(ballots, "edition_year")
        .groupBy("edition_year")
        .applyInPandas(
            _rate_edition, "edition_year bigint, act int, wins double, strength double"
        )
    )
    named_ratings = ratings.join(index_participants(sources), "act")
    return named_ratings.select("edition_year", "participant_name", "wins", "strength")
