"""Score accounts for signs of vote rigging to help auditors prioritize their reviews."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    hour,
    lit,
    log,
    sqrt,
    stddev_pop,
    window,
)

from tallyhouse.functions.columns import all_not_null, concat_true_names
from tallyhouse.functions.votes import HIGHEST_SCORE, LOWEST_SCORE, MODES
from tallyhouse.models.rings import flag_cooccurring_votes
from tallyhouse.operators.grouping import aggregate_high_cardinality
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.tables import Sources

NIGHT_HOURS = (2, 5)

# Pseudocount that shrinks each account's rates towards the global rates, so that a few unusual
# votes have little effect.
SMOOTHING_COUNT = 10

RATES = ("rapid", "lockstep", "night", "mode", "score")


def _aggregate_account_activity(votes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Count each account's total ``vote_rows`` and those matching each indicator in ``RATES``."""
    indicators = {
        "lockstep": col("has_company"),
        "night": hour("received_at").between(*NIGHT_HOURS),
        "mode": ~col("vote_mode").isin(*MODES).eqNullSafe(True),
        "score": (col("vote") <= LOWEST_SCORE) | (col("vote") >= HIGHEST_SCORE),
    }
    minute = window("received_at", "1 minute")["start"]
    minute_counts = aggregate_high_cardinality(
        flag_cooccurring_votes(votes, scratch).withColumn("minute", minute),
        ["viewer_id", "minute"],
        count("*").alias("vote_rows"),
        (count("*") - 1).alias("rapid"),
        *(count_if(condition).alias(name) for name, condition in indicators.items()),
        profile=votes.filter(all_not_null("viewer_id")).withColumn("minute", minute),
    )
    totals = (F.sum(name).alias(name) for name in ("vote_rows", *RATES))
    return minute_counts.groupBy("viewer_id").agg(*totals)


def _compute_z_scores(accounts: DataFrame) -> dict[str, Column]:
    """Return each signal's z-score across accounts, with negative values clipped to zero."""
    vote_count = col("vote_rows")
    global_rates = accounts.agg(
        *((F.sum(name) / F.sum(vote_count)).alias(name) for name in RATES)
    ).first()
    metrics = {"volume": log(vote_count)}
    for name in RATES:
        rate = (col(name) + SMOOTHING_COUNT * (global_rates[name] or 0.0)) / (
            vote_count + SMOOTHING_COUNT
        )
        # The square root stabilizes the variance across rare and common indicators.
        metrics[name] = sqrt(rate)
    stats = accounts.agg(
        *(array(avg(m), stddev_pop(m)) for m in metrics.values())
    ).first()
    return {
        name: greatest((metric - mean) / stddev, lit(0.0)) if stddev else lit(0.0)
        for (name, metric), (mean, stddev) in zip(metrics.items(), stats)
    }


def flag_suspicious_voters(
    spark: SparkSession, source_dir: str, *, threshold: float = 4.0
) -> DataFrame:
    """Compute an anomaly score for every account that is registered or has voted.

    Six signals measure how many standard deviations an account is above the mean:

    - ``volume``: number of votes;
    - ``rapid``: share of votes that follow another within the same minute;
    - ``lockstep``: share cast for the same act in the same microsecond as another account's;
    - ``night``: share received from 02:00 to 05:59;
    - ``mode``: share with a mode that is not listed in the tariff;
    - ``score``: share with the minimum, the maximum or an out-of-range score.

    ``suspicion`` is the L2 norm of the signals. An account is flagged when any signal reaches
    ``threshold``, and ``reasons`` lists the signals that do.
    """
    sources = Sources(spark, source_dir)
    scratch = ScratchSpace(spark)
    accounts = scratch.keep(
        _aggregate_account_activity(sources.read("votes"), scratch), "accounts"
    )
    z_scores = _compute_z_scores(accounts)
    signals = {name: col(f"{name}_signal") for name in z_scores}
    signal_exprs = (value.alias(f"{name}_signal") for name, value in z_scores.items())
    scored = accounts.select("viewer_id", "vote_rows", *signal_exprs)
    registered = sources.read("viewers").select(
        "viewer_id", lit(True).alias("is_registered")
    )
    all_accounts = registered.join(scored, "viewer_id", "full").fillna(0).fillna(False)
    return all_accounts.withColumns(
        {
            "suspicion": sqrt(sum(signal**2 for signal in signals.values())),
            "is_flagged": greatest(*signals.values()) >= threshold,
            "reasons": concat_true_names(
                {name: value >= threshold for name, value in signals.items()}
            ),
        }
    )
