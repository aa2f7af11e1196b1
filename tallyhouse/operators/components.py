"""Connected components of a graph with integer nodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``node`` in the ``(a, b)`` edges with its ``component`` and component ``size``.

    A component is identified by its smallest node. The graph is contracted until no edges remain,
    by merging each node into its minimum neighbour under a new pseudo-random order at each step
    (Bögeholz, Brand and Todor, 2020). This takes a logarithmic number of steps for any graph,
    including long chains. Each step is materialized to scratch space.
    """
    edges = scratch.keep(_normalize_edges(edges), "edges")
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = scratch.keep(
            _find_min_neighbours(edges, step=len(mappings)), "merger"
        )
        relabelled = lookup(edges, mapping.toDF("a", "new_a"), ["a"])
        relabelled = lookup(
            relabelled, mapping.toDF("b", "new_b"), ["b"], profile=edges
        )
        edges = scratch.keep(
            _normalize_edges(relabelled.select("new_a", "new_b")), "edges"
        )
        mappings.append(mapping)

    labels = mappings.pop().toDF("node", "label")
    for mapping in reversed(mappings):
        joined = lookup(
            mapping, labels.toDF("merged_into", "label"), ["merged_into"], "left"
        )
        label = coalesce("label", "merged_into").alias("label")
        labels = scratch.keep(joined.select("node", label), "labels")

    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup(labels, components, ["label"]).select("node", "component", "size")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    endpoints = edges.columns
    ordered = edges.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    )
    return ordered.filter(col("a") != col("b")).distinct()


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, as ``merged_into``.

    The first step orders by node id, which immediately resolves any component whose nodes are all
    adjacent to its smallest one. Later steps order by hash.
    """

    def sort_key(node_col: str) -> Column:
        return xxhash64(lit(step), node_col) if step else col(node_col)

    min_endpoint = when(sort_key("a") <= sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", sort_key("offer")).alias("merged_into")
    )
