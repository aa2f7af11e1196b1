"""Detect rings of accounts that repeatedly vote for the same act at the same timestamp.

Two accounts are linked when they share two *events*. An event (the ``occasion`` column) is an act
and an arrival time, and a *visit* is a distinct account-event pair. Enumerating all account pairs is
quadratic in the size of an event, and a ring only needs enough edges to stay connected, so the
search is pruned in three exact steps:

1. Drop events with a single account, and accounts with a single shared event.
2. Compare each account only with the hub (highest-degree account) of each of its events. If all of
   an event's accounts are linked to its hub, they are already in one ring and the event is dropped.
   This resolves a bot farm of any size in linear time.
3. In the remaining graph, two accounts and two shared events form a 4-cycle. Find each cycle only
   from its highest-degree node (Chiba and Nishizeki, 1985), so that high-degree events and accounts
   are never expanded into pairs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.grouping import aggregate_high_cardinality
from tallyhouse.operators.integrity import count_by_key, find_duplicate_keys
from tallyhouse.operators.joins import lookup
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.tables import Sources

EVENT_KEY = ("participant_name", "received_at")


def flag_cooccurring_votes(votes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return votes with a viewer id, setting ``has_company`` if another account shares the event.

    Events are compared by hash to keep rows narrow in this full scan of the votes. A hash collision
    can only cause false positives.
    """
    votes = votes.filter(all_not_null("viewer_id")).withColumn(
        "digest", xxhash64(*EVENT_KEY)
    )
    is_shared = (F.min("viewer_id") < F.max("viewer_id")).alias("has_company")
    events = aggregate_high_cardinality(
        votes.filter(all_not_null(*EVENT_KEY)), ["digest"], is_shared
    )
    shared_events = events.filter("has_company")
    return lookup(
        votes, scratch.keep(shared_events, "crowded"), ["digest"], "left"
    ).drop("digest")


def _get_shared_visits(votes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return distinct ``account`` and ``occasion`` id pairs for shared events, with both degrees."""
    cooccurring = flag_cooccurring_votes(votes, scratch).filter("has_company")
    visits = cooccurring.select(
        col("viewer_id").alias("account"), *EVENT_KEY
    ).distinct()
    visits = scratch.keep(visits, "visits")

    accounts = count_by_key(visits, ["account"], "account_degree").filter(
        "account_degree > 1"
    )
    events = count_by_key(visits, EVENT_KEY, "occasion_degree").filter(
        "occasion_degree > 1"
    )
    indexed_events = events.withColumn("occasion", monotonically_increasing_id())
    shared_visits = lookup(visits, scratch.keep(indexed_events, "occasions"), EVENT_KEY)
    shared_visits = lookup(shared_visits, accounts, ["account"], profile=visits)
    return scratch.keep(shared_visits.drop(*EVENT_KEY), "shared-visits")


def _link_to_hubs(
    visits: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the edges to each event's hub account, and the visits to unresolved events."""
    hub_account = max_by("account", struct("account_degree", "account"))
    hubs = visits.groupBy("occasion").agg(hub_account.alias("host"))
    spokes = lookup(visits, hubs, ["occasion"]).filter(col("account") != col("host"))
    spokes = scratch.keep(spokes.select("occasion", "account", "host"), "guests")
    edges = scratch.keep(find_duplicate_keys(spokes, ["account", "host"]), "host-links")
    unresolved = (
        lookup(spokes, edges, edges.columns, "left_anti").select("occasion").distinct()
    )
    return edges, scratch.keep(
        lookup(visits, unresolved, ["occasion"], "left_semi"), "unsettled"
    )


def _find_wedges(visits: DataFrame, endpoint_col: str, middle_col: str) -> DataFrame:
    """Return the two-edge paths ``top`` - middle - ``other`` where ``top`` has the highest degree.

    With m visits, a middle node of degree d has fewer than 2m / d higher-degree neighbours, which
    bounds the number of paths by m * sqrt(m). Degree ties are broken by node kind, then by id.
    """
    endpoint_rank, middle_rank = (
        struct(
            col(f"{side}_degree").alias("degree"),
            lit(side).alias("kind"),
            col(side).alias("id"),
        )
        for side in (endpoint_col, middle_col)
    )
    top_edges = visits.filter(endpoint_rank > middle_rank).select(
        middle_col, endpoint_rank.alias("top")
    )
    paths = lookup(
        visits.select(middle_col, endpoint_rank.alias("other")), top_edges, [middle_col]
    )
    return paths.filter(col("other") < col("top")).select(
        col("top.id").alias("top"), col("other.id").alias("other"), middle_col
    )


def _find_cycle_edges(visits: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return enough edges to connect every pair of accounts that shares two events."""
    endpoints = ["top", "other"]
    account_edges = find_duplicate_keys(
        _find_wedges(visits, "account", "occasion"), endpoints
    )

    # Accounts sharing the same two events form a clique, so a star around the lowest id suffices.
    wedges = _find_wedges(visits, "occasion", "account")
    event_pairs = wedges.groupBy(*endpoints).agg(
        F.min("account").alias("first"), count("*").alias("size")
    )
    account_edges, event_pairs = run_concurrently(
        scratch.spark,
        lambda: scratch.keep(account_edges, "cycle-links"),
        lambda: scratch.keep(event_pairs.filter(col("size") > 1), "occasion-pairs"),
    )
    return account_edges.union(
        lookup(wedges, event_pairs, endpoints).select("account", "first")
    )


def find_rings(votes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each linked viewer with their ring's id (its smallest viewer id) and size."""
    edges, unresolved = _link_to_hubs(_get_shared_visits(votes, scratch), scratch)
    if not unresolved.isEmpty():
        edges = edges.union(_find_cycle_edges(unresolved, scratch))
    return connected_components(edges, scratch).toDF(
        "viewer_id", "ring_id", "ring_size"
    )


def voting_rings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts that repeatedly vote for the same act in the same microsecond into rings."""
    return find_rings(Sources(spark, source_dir).read("votes"), ScratchSpace(spark))
