"""Near-duplicate detection using SuperMinHash LSH bands, exact verification and union-find.

1. Documents with identical shingle sets are deduplicated.
2. Sets that share a band are candidates. A band's smallest id is its *leader*, and all bands with
   the same leader form a *leader group*, so a text is shuffled once per group, not once per band.
3. Leader groups are split into *cells* of bounded size. A cell verifies candidates on their full
   sets, skips pairs already connected in its union-find, and returns one edge per member.
4. The edges are merged into connected components across cells.
5. In groups that were split, shingle counts prune members that overlap too little with other
   components to link to one, such as pages that share only a template.
6. Among the remaining members, the group's *main* part needs no internal comparisons. It is either
   the largest component or all the *low-overlap* sets, which have too many unique shingles to link
   to each other. Only the rest, the *outliers*, are also compared with the other blocks. No link
   is lost, and a huge group of near duplicates, or of pages from one template, takes linear work.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    flatten_list_array,
    run_offsets,
    slice_text_batches,
)
from tallyhouse.llm.superminhash import (
    compute_band_keys,
    rows_per_band,
    build_shingle_sets,
    compute_signatures,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import ScratchSpace

# Overhead added to each member's shingle count, which also bounds the number of members per block.
MEMBER_WEIGHT = 1000

SKETCH_SCHEMA = "doc_id bigint, version int, n_shingles bigint, fingerprint binary, bands array<bigint>"

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sizing parameters for the near-duplicate search.

    Two texts are linked if the Jaccard index of their sets of ``shingle_words``-word shingles is at
    least ``threshold``. The signature's ``slots`` are banded so that a pair exactly at the
    threshold is missed with probability at most ``miss_rate``. ``block_weight`` is roughly how many
    shingles of a leader group one task holds at a time, and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    slots: int = 128
    miss_rate: float = 1e-6
    block_weight: int = 500_000

    def is_reached(self, overlap: Counts, total: Counts) -> Counts:
        """Check whether ``overlap / total`` is at least ``threshold``, using exact arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return overlap * ratio.denominator >= total * ratio.numerator


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one
    kept. A to Z are lower-cased, and texts are never truncated. A text shorter than a shingle
    counts as one shingle. A null or blank text has no shingles and no links. Rows with the same id
    are one document, linked through any of their texts. A row with a null id has no links, has a
    null component and is kept. Other columns are ignored, and empty input returns no rows.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        return ScratchSpace(docs.sparkSession).keep(
            _compute_groups(docs, similarity, scratch), "groups"
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, with all their columns."""
    duplicates = (
        find_near_duplicate_groups(docs, similarity)
        .filter(~col("kept"))
        .select("doc_id")
    )
    # The number of duplicates grows with the corpus, so never broadcast them.
    return docs.join(
        duplicates.hint("merge"), docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _compute_groups(
    docs: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long"), F.hash("text").alias("version"), "text"
    )
    sketches = scratch.keep(_compute_sketches(texts, similarity), "sketches")

    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representative = F.min(struct("doc_id", "version", "n_shingles", "bands")).alias(
        "earliest"
    )
    distinct_sets = (
        sketches.filter(is_linkable).groupBy("fingerprint").agg(representative)
    )
    distinct_sets = scratch.keep(
        distinct_sets.select("fingerprint", "earliest.*"), "sets"
    )

    candidates = _find_candidates(distinct_sets, texts, scratch)
    fingerprint_nodes = distinct_sets.select("fingerprint", col("doc_id").alias("node"))
    for components in _iter_component_mappings(candidates, similarity, scratch):
        fingerprint_nodes = scratch.keep(
            _relabel_nodes(fingerprint_nodes, components), "classes"
        )

    doc_fingerprints = sketches.select("doc_id", "n_shingles", "fingerprint")
    component = when(is_linkable, col("node")).otherwise(col("doc_id"))
    return lookup(doc_fingerprints, fingerprint_nodes, ["fingerprint"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    band_rows = rows_per_band(
        similarity.slots, similarity.threshold, similarity.miss_rate
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = TokenizedTexts(batch["text"], fold_case=True)
            shingles, sizes = build_shingle_sets(words, similarity.shingle_words)
            band_keys = compute_band_keys(
                compute_signatures(shingles, sizes, similarity.slots), band_rows
            )
            shingle_sets = np.split(shingles, run_offsets(sizes)[1:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "n_shingles": sizes,
                    "fingerprint": [
                        hashlib.blake2b(shingle_set, digest_size=16).digest()
                        for shingle_set in shingle_sets
                    ],
                    "bands": to_list_array(
                        band_keys.ravel(),
                        np.arange(len(batch) + 1) * band_keys.shape[1],
                    ),
                }
            )

    return texts.mapInArrow(sketch_batches, SKETCH_SCHEMA)


def _find_candidates(
    distinct_sets: DataFrame, texts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each set that shares a band, with its ``text``, shared ``bands`` and ``leaders``."""
    band_keys = distinct_sets.select(
        "doc_id", "version", "n_shingles", explode("bands").alias("band")
    )
    band_stats = band_keys.groupBy("band").agg(
        F.min("doc_id").alias("leader"), count("*").alias("sets")
    )
    shared_bands = scratch.keep(
        band_stats.filter(col("sets") > 1).drop("sets"), "bands"
    )
    candidates = (
        lookup(band_keys, shared_bands, ["band"])
        .groupBy("doc_id", "version")
        .agg(
            collect_set("leader").alias("leaders"),
            collect_set("band").alias("bands"),
            F.max("n_shingles").alias("n_shingles"),
        )
        .join(texts, ["doc_id", "version"])
        .dropDuplicates(["doc_id", "version"])
    )
    return scratch.keep(candidates.drop("version"), "texts").withColumn(
        "node", col("doc_id")
    )


def _explode_by_leader(candidates: DataFrame) -> DataFrame:
    """Return one row per candidate and ``leader``, with the ``weight`` it adds to that group."""
    weighted = candidates.withColumn("weight", col("n_shingles") + MEMBER_WEIGHT)
    return weighted.withColumn("leader", explode("leaders")).drop("leaders")


def _iter_component_mappings(
    candidates: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Yield ``node`` to ``component`` mappings that, applied in order, merge all linked documents."""

    def count_blocks(weight: Column) -> Column:
        return ceil(weight / similarity.block_weight)

    members = _explode_by_leader(candidates)
    leader_groups = members.groupBy("leader").agg(
        count_blocks(F.sum("weight")).alias("blocks")
    )
    oversized_groups = scratch.keep(leader_groups.filter(col("blocks") > 1), "crowded")
    edges = _links(_build_leader_cells(members, oversized_groups), similarity)
    components = scratch.keep(connected_components(edges, scratch), "components")
    yield components
    if oversized_groups.isEmpty():
        return

    oversized_members = lookup(
        members.select("leader", "doc_id", "node"),
        oversized_groups,
        ["leader"],
        "left_semi",
    )
    nodes = _relabel_nodes(
        oversized_members.select("doc_id", "node").distinct(), components
    )
    unresolved = lookup(
        candidates.drop("node"), scratch.keep(nodes, "nodes"), ["doc_id"]
    )
    remaining_candidates = _prune_candidates(
        scratch.keep(unresolved, "unsettled"), similarity, scratch
    )
    members = _explode_by_leader(
        remaining_candidates.withColumn("is_aloof", _has_low_overlap(similarity))
    )
    remaining_members = scratch.keep(
        lookup(members, oversized_groups, ["leader"], "left_semi"), "crowd"
    )
    low_overlap_weight = F.sum(when(col("is_aloof"), col("weight")).otherwise(0)).alias(
        "aloof"
    )
    component_weights = remaining_members.groupBy("leader", "node").agg(
        F.sum("weight").alias("weight"), low_overlap_weight
    )
    main_weight = greatest(F.max("weight"), F.sum("aloof"))
    largest_component = max_by("node", struct("weight", "node"))
    layout = component_weights.groupBy("leader").agg(
        when(F.max("weight") == main_weight, largest_component).alias("main"),
        count_blocks(main_weight).alias("main_blocks"),
        count_blocks(F.sum("weight") - main_weight).alias("stray_blocks"),
    )
    groups_with_outliers = scratch.keep(
        layout.filter(col("stray_blocks") > 0), "divided"
    )
    if not groups_with_outliers.isEmpty():
        edges = _links(
            _build_outlier_cells(remaining_members, groups_with_outliers), similarity
        )
        yield scratch.keep(connected_components(edges, scratch), "components")


def _prune_candidates(
    candidates: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Keep only the candidates that could link to a candidate with a different ``node``.

    A link requires at least the threshold fraction of a set's shingles to appear in the other set,
    so a set is pruned if its node shares fewer than that with all other nodes combined. No pairs
    are enumerated, and a shingle common to every text is partially aggregated before the shuffle.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = TokenizedTexts(batch["text"], fold_case=True)
            shingles, sizes = build_shingle_sets(words, similarity.shingle_words)
            nodes = np.repeat(batch["node"].to_numpy(), sizes)
            yield pa.record_batch({"node": nodes, "shingle": shingles.view(np.int64)})

    texts = candidates.select("node", "text")
    node_shingles = texts.mapInArrow(
        explode_shingles, "node bigint, shingle bigint"
    ).distinct()
    shingle_stats = node_shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), count("*").alias("nodes")
    )
    unshared = shingle_stats.filter(col("nodes") == 1).select(
        "node", lit(-1).alias("n_shared")
    )
    count_deltas = node_shingles.select("node", lit(1).alias("n_shared")).union(
        unshared
    )
    shared_counts = scratch.keep(
        count_deltas.groupBy("node").agg(F.sum("n_shared").alias("n_shared")), "sums"
    )
    could_link = similarity.is_reached(col("n_shared"), col("n_shingles"))
    return scratch.keep(
        lookup(candidates, shared_counts, ["node"]).filter(could_link), "contenders"
    )


def _has_low_overlap(similarity: SimilarityConfig) -> Column:
    """Check whether a set's best possible Jaccard index with an equal-sized set is below threshold.

    The best case is a set that contains all its shared shingles. Two sets from different nodes have
    at most the mean of their ``n_shared`` in common, so their Jaccard index is bounded by the
    higher of their best cases. Two low-overlap sets therefore never link.
    """
    size = col("n_shingles")
    max_overlap = least("n_shared", size)
    return ~similarity.is_reached(max_overlap, 2 * size - max_overlap)


def _relabel_nodes(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(rows, components.select("node", "component"), ["node"], "left")
    return joined.withColumn("node", coalesce("component", "node")).drop("component")


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("leader", "doc_id"), n_blocks)


def _build_leader_cells(members: DataFrame, oversized_groups: DataFrame) -> DataFrame:
    """Build one cell per block of each leader group, replicating the leader to every cell."""
    n_blocks = coalesce("blocks", lit(1))
    is_leader = col("doc_id") == col("leader")
    block_ids = when(is_leader, sequence(lit(0), n_blocks - 1)).otherwise(
        array(_assign_block(n_blocks))
    )
    assignments = lookup(members, oversized_groups, ["leader"], "left").withColumn(
        "block", explode(block_ids)
    )
    return assignments.withColumn("partner", col("block"))


def _build_outlier_cells(
    crowd: DataFrame, groups_with_outliers: DataFrame
) -> DataFrame:
    """Build cells that pair each outlier block with every block of its leader group.

    ``crowd`` holds the members of oversized groups that remain after pruning. Outlier blocks are
    numbered first. If a group has no ``main`` node, its main part is the low-overlap sets.
    """
    n_outlier_blocks = col("stray_blocks")
    n_main_blocks = col("main_blocks")
    is_main = coalesce(col("node") == col("main"), "is_aloof")
    n_partners = when(is_main, n_outlier_blocks).otherwise(
        n_outlier_blocks + n_main_blocks
    )
    return (
        lookup(crowd, groups_with_outliers, ["leader"])
        .withColumn(
            "block",
            when(is_main, n_outlier_blocks + _assign_block(n_main_blocks)).otherwise(
                _assign_block(n_outlier_blocks)
            ),
        )
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
    )


class _EncodedSets:
    """A cell's sets, dictionary-encoded for vectorised one-to-many intersection."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        distinct, self._codes = np.unique(elements, return_inverse=True)
        self._is_held = np.zeros(len(distinct), bool)
        self._bounds = run_offsets(sizes)
        self.sizes = sizes

    def overlaps(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        query_codes = self._codes[self._bounds[index] : self._bounds[index + 1]]
        starts = run_offsets(self.sizes[other_indices])
        shifts = np.repeat(
            self._bounds[other_indices] - starts[:-1], self.sizes[other_indices]
        )
        self._is_held[query_codes] = True
        is_shared = self._is_held[self._codes[shifts + np.arange(starts[-1])]]
        self._is_held[query_codes] = False
        return np.add.reduceat(is_shared, starts[:-1], dtype=np.int64)


def _links(seats: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges from each ``node`` to the smallest node of its verified component in a cell.

    ``seats`` holds one row per assignment of a member to a cell.
    """

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        words = TokenizedTexts(cell["text"], fold_case=True)
        shingles = _EncodedSets(*build_shingle_sets(words, similarity.shingle_words))
        bands = _EncodedSets(*flatten_list_array(cell["bands"]))
        nodes = cell["node"].to_numpy()
        block_ids = cell["block"].to_numpy()
        # In a two-block cell, compare only across blocks; each block also has its own cell.
        side = block_ids if block_ids.min() < block_ids.max() else np.arange(len(nodes))
        roots = nodes.copy()
        for i in range(1, len(nodes)):
            candidates = np.flatnonzero((roots[:i] != roots[i]) & (side[:i] != side[i]))
            candidates = candidates[bands.overlaps(i, candidates) > 0]
            intersection_sizes = shingles.overlaps(i, candidates)
            union_sizes = (
                shingles.sizes[i] + shingles.sizes[candidates] - intersection_sizes
            )
            matches = candidates[similarity.is_reached(intersection_sizes, union_sizes)]
            if len(matches):
                roots_to_merge = np.unique(roots[np.append(matches, i)])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
        return pa.table({"a": nodes[roots != nodes], "b": roots[roots != nodes]})

    low = least("block", "partner")
    high = greatest("block", "partner")
    cells = seats.select(
        "leader", low.alias("low"), high.alias("high"), "node", "block", "bands", "text"
    )
    return cells.groupBy("leader", "low", "high").applyInArrow(
        find_cell_edges, "a bigint, b bigint"
    )
