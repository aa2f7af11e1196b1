"""Recount each edition as an instant-runoff election.

Eliminating one act at a time would take one pass over the ballots per act. Instead, each pass takes
a candidate elimination order and counts the ballots transferred between acts under that order.
Simulating the runoff on this small transfer table either confirms the candidate or yields a new one
that is correct for at least one more elimination, and usually many. A confirmed order is exact.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.analytics.ballots import build_ballots, index_participants
from tallyhouse.functions.votes import has_valid_score
from tallyhouse.schemas import INT, LONG, build_schema
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.tables import Sources

# Sentinel transfer source for a ballot's first preference, which does not come from another act.
VOTER = -1

RANKING_SCHEMA = build_schema(edition_year=LONG, act=INT, place=INT, ballots=LONG)

# Maps each edition year to its acts in elimination order.
EliminationOrders = dict[int, list[int]]


def _compute_transfers(
    ballots: pa.ListArray, order: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source and target of each ballot transfer under the elimination ``order``."""
    entries = ballots.flatten()
    ballot_idx = np.repeat(np.arange(len(ballots)), ballots.value_lengths().to_numpy())
    act = entries.field("item").to_numpy()
    act = act[np.lexsort((act, -entries.field("level").to_numpy(), ballot_idx))]

    elimination_round = np.zeros(max(order) + 1, dtype=np.int64)
    elimination_round[list(order)] = np.arange(len(order))
    # An act receives a ballot only if it is eliminated after every act ranked above it.
    elimination_key = ballot_idx * len(order) + elimination_round[act]
    receives_ballot = np.diff(np.maximum.accumulate(elimination_key), prepend=-1) > 0
    ballot_idx = ballot_idx[receives_ballot]
    target = act[receives_ballot]
    is_first = np.diff(ballot_idx, prepend=-1) > 0
    return np.where(is_first, VOTER, np.roll(target, 1)), target


def _compute_batch_transfers(
    orders: EliminationOrders, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        years = batch.column("edition_year").to_numpy()
        for year in np.unique(years):
            source, target = _compute_transfers(
                batch.column("entries").filter(years == year), orders[year]
            )
            yield pa.record_batch(
                {
                    "edition_year": np.full(len(source), year),
                    "giver": source,
                    "taker": target,
                }
            )


def _simulate_runoff(acts: Sequence[int], transfers: pd.DataFrame) -> pd.DataFrame:
    """Simulate a runoff from transfer counts and return each act's place and final tally."""
    # Sort descending so that argmin breaks ties by eliminating the act that is last by name.
    acts = pd.Index(sorted(acts, reverse=True))
    matrix = transfers.pivot(index="giver", columns="taker", values="count")
    *outgoing, tallies = (
        matrix.reindex(index=[*acts, VOTER], columns=acts).fillna(0).to_numpy(float)
    )
    ranking = []
    for place in range(len(acts), 0, -1):
        eliminated = tallies.argmin()
        ranking.append((acts[eliminated], place, int(tallies[eliminated])))
        tallies = tallies + outgoing[eliminated]
        tallies[eliminated] = np.inf
    return pd.DataFrame(ranking, columns=["act", "place", "ballots"])


def _recount(ballots: DataFrame, candidate_orders: EliminationOrders) -> pd.DataFrame:
    """Rank each edition's acts using the ballot transfers implied by ``candidate_orders``."""

    def simulate_edition(transfers: pd.DataFrame) -> pd.DataFrame:
        year = transfers["edition_year"].iloc[0]
        return _simulate_runoff(candidate_orders[year], transfers).assign(
            edition_year=year
        )

    transfer_rows = ballots.where(
        col("edition_year").isin(*candidate_orders)
    ).mapInArrow(
        partial(_compute_batch_transfers, candidate_orders),
        "edition_year bigint, giver int, taker int",
    )
    transfers = transfer_rows.groupBy(*transfer_rows.columns).count()
    return (
        transfers.groupBy("edition_year")
        .applyInPandas(simulate_edition, RANKING_SCHEMA)
        .toPandas()
    )


def _get_elimination_orders(
    acts: pd.DataFrame, by: str, ascending: bool
) -> EliminationOrders:
    editions = acts.sort_values([by, "act"], ascending=[ascending, False]).groupby(
        "edition_year"
    )
    return {int(year): edition["act"].tolist() for year, edition in editions}


def _compute_eliminations(ballots: DataFrame) -> Iterator[dict[str, int]]:
    """Yield each act's place and final tally once its edition's elimination order converges."""
    entries = ballots.select("edition_year", explode("entries.item").alias("act"))
    entry_counts = entries.groupBy("edition_year", "act").count().toPandas()
    candidate_orders = _get_elimination_orders(entry_counts, by="count", ascending=True)
    while candidate_orders:
        rankings = _recount(ballots, candidate_orders)
        new_orders = _get_elimination_orders(rankings, by="place", ascending=False)
        candidate_orders = {
            year: order
            for year, order in new_orders.items()
            if order != candidate_orders[year]
        }
        yield from rankings[~rankings["edition_year"].isin(candidate_orders)].to_dict(
            "records"
        )


def instant_runoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recount each edition as an instant-runoff election with one ranked ballot per viewer.

    A ballot ranks acts by the viewer's highest score for them, then by name. Each round eliminates
    the act with the fewest ballots; on a tie, the last by name. ``place`` is 1 for the winner, and
    ``ballots`` is an act's tally in its last round.
    """
    sources = Sources(spark, source_dir)
    ballots = build_ballots(
        sources, sources.read("votes").where(has_valid_score()), col("vote")
    )
    with ScratchSpace(spark) as scratch:
        rankings = list(
            _compute_eliminations(scratch.keep(ballots.drop("viewer_id"), "ballots"))
        )
    return (
        spark.createDataFrame(
            pa.Table.from_pylist(rankings, to_arrow_schema(RANKING_SCHEMA))
        )
        .join(index_participants(sources), "act")
        .select("edition_year", "participant_name", "place", "ballots")
    )
