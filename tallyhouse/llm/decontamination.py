"""Detect benchmark contamination in training documents with spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the terms selected by a mask and ignores the rest, so it tolerates substitutions
that break every contiguous n-gram. Document seeds are joined to benchmark seeds, and each
candidate match is verified against its surrounding terms. Document seeds are never shuffled, and
no Python runs on the executors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    get,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import (
    all_of,
    any_of,
    evaluate_once,
    get_unused_column_name,
)
from tallyhouse.llm.columns import hash_terms, text_or_empty
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.scratch import ScratchSpace


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


def _find_uncovered_substitutions(
    masks: Sequence[str], length: int, substitutions: int
) -> tuple[int, ...] | None:
    """Return substitution positions within ``length`` terms for which no mask matches, if any."""
    placements = [
        {shift + offset for offset in _mask_offsets(mask)}
        for mask in masks
        for shift in range(length - len(mask) + 1)
    ]
    for positions in combinations(range(length), substitutions):
        if not any(placement.isdisjoint(positions) for placement in placements):
            return positions
    return None


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap if ``window`` aligned terms have at most ``substitutions`` mismatches.

    A position past the end of either text counts as a mismatch, so the default also covers every
    exact match of 13 terms. In a mask, ``#`` is a hashed term and ``-`` an ignored one. The masks
    must be lossless: for any set of mismatch positions, at least one mask must still match.

    An item shorter than the window is compared in full, with the same proportion of mismatches
    allowed, rounded down. Items with fewer than ``min_terms`` terms are skipped. By default this
    excludes single words, which are too short to count as quotations.
    """

    window: int = 16
    substitutions: int = 3
    masks: tuple[str, ...] = ("##-#-###", "###---#--##")
    min_terms: int = 2

    def __post_init__(self):
        if (
            uncovered := _find_uncovered_substitutions(
                self.masks, self.window, self.substitutions
            )
        ) is not None:
            raise ValueError(
                f"The masks miss an overlap with substitutions at {uncovered}."
            )
        if not 1 <= self.min_terms <= self.window:
            raise ValueError("min_terms must be at least 1 and at most the window.")

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return lossless masks for ``length`` terms, where ``length`` is at most the window size.

        If the configured masks are not lossless at this length, fall back to the lossless submask
        or contiguous mask with the most hashed terms.
        """
        max_substitutions = length * self.substitutions // self.window
        if _find_uncovered_substitutions(self.masks, length, max_substitutions) is None:
            return self.masks
        submasks = dict.fromkeys(
            mask[start:stop].strip("-")
            for mask in ("#" * length, *self.masks)
            for start, stop in combinations(range(len(mask) + 1), 2)
        )
        lossless = (
            submask
            for submask in submasks
            if _find_uncovered_substitutions([submask], length, max_substitutions)
            is None
        )
        return (max(lossless, key=lambda submask: submask.count("#")),)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    seeds_per_pass: int = 1_000_000,
) -> DataFrame:
    """Flag documents whose ``text`` overlaps the ``text`` of a benchmark item under ``rule``.

    Terms are case-insensitive runs of letters and digits. Items shorter than the rule's window use
    shorter masks, which are only computed if the benchmark has such items. Adds or replaces the
    columns ``contaminated``, ``item_ids`` (sorted) and ``matched_terms`` (the zero-based positions
    of the terms that match an item).

    The benchmark is broadcast in batches of about ``seeds_per_pass`` seeds, with one scan of the
    documents per batch. Texts are never truncated; null and empty texts on either side match
    nothing. Each row is evaluated on its own text, even if its ``doc_id`` is null or duplicated.
    An item with a null ``item_id`` still flags documents but is omitted from ``item_ids``. An
    empty benchmark flags no rows, and empty input produces empty output.
    """
    scratch = ScratchSpace(docs.sparkSession)
    doc_key = struct("doc_id", xxhash64("text").alias("version"))

    item_lengths = benchmark.select(
        least(size(hash_terms(text_or_empty())), lit(rule.window))
    )
    lengths = {
        rule.window,
        *(n for (n,) in item_lengths.distinct().collect() if n >= rule.min_terms),
    }
    masks_by_length = {n: rule.masks_for(n) for n in sorted(lengths)}
    masks = sorted(
        {mask for length_masks in masks_by_length.values() for mask in length_masks}
    )

    length = least("n_terms", lit(rule.window))
    min_matches = (length - floor(length * rule.substitutions / rule.window)).alias(
        "needed"
    )
    mask_applies = any_of(
        (length == n) & col("mask").isin(*map(masks.index, length_masks))
        for n, length_masks in masks_by_length.items()
    )
    item_seeds = _extract_seeds(benchmark, col("item_id"), rule.window, masks).filter(
        mask_applies
    )
    item_seeds = item_seeds.withColumnRenamed("owner", "item_id")
    item_seeds = item_seeds.select(
        "seed", "item_id", col("context").alias("expected"), min_matches
    ).distinct()
    item_seeds = scratch.keep(item_seeds, "seeds")
    n_passes = max(math.ceil(item_seeds.count() / seeds_per_pass), 1)
    batch_id = pmod(xxhash64(*item_seeds.columns), lit(n_passes))

    doc_seeds = _extract_seeds(docs, doc_key, rule.window, masks)
    candidates = union_by_name(
        doc_seeds.join(broadcast(item_seeds.filter(batch_id == n)), "seed")
        for n in range(n_passes)
    )
    verified_positions = _verified_terms(rule.window, masks)
    overlaps = (
        candidates.select("owner", "item_id", explode(verified_positions).alias("term"))
        .groupBy("owner")
        .agg(
            struct(
                sort_array(collect_set("item_id")).alias("item_ids"),
                sort_array(collect_set("term")).alias("matched_terms"),
            )
        )
    )

    key_col = get_unused_column_name(docs, "owner")
    overlap_col = get_unused_column_name(docs, "found")
    overlaps = scratch.keep(overlaps.toDF(key_col, overlap_col), "overlaps")
    array_cols = {
        n: coalesce(col(overlap_col)[n], array()) for n in ("item_ids", "matched_terms")
    }
    # The overlaps grow with the corpus, so they are never broadcast. Computing the join key first
    # means the text column is only shuffled if the caller uses it downstream.
    flagged = docs.withColumn(key_col, doc_key).join(
        overlaps.hint("merge"), key_col, "left"
    )
    return flagged.withColumns(
        {"contaminated": isnotnull(overlap_col), **array_cols}
    ).drop(key_col, overlap_col)


def _seed_margin(window: int, masks: Sequence[str]) -> int:
    """Return the maximum number of terms that can precede a seed within a window."""
    return window - min(map(len, masks))


def _extract_seeds(
    texts: DataFrame, row_key: Column, window: int, masks: Sequence[str]
) -> DataFrame:
    """Return one ``seed`` per mask and position ``at``, with the ``context`` to verify a match."""

    def null_padding(length: int) -> Column:
        return array_repeat(lit(None).cast("long"), length)

    def hash_seed(mask_index: int, mask: str) -> Column:
        terms = [
            get("terms", position + margin + offset) for offset in _mask_offsets(mask)
        ]
        return when(all_of(map(isnotnull, terms)), xxhash64(lit(mask_index), *terms))

    position = col("at")
    margin = _seed_margin(window, masks)
    padded = concat(
        null_padding(margin), hash_terms(text_or_empty()), null_padding(window)
    )
    n_terms = size("terms") - margin - window
    seeds = array(
        *(hash_seed(mask_index, mask) for mask_index, mask in enumerate(masks))
    )
    context = F.slice("terms", position + 1, margin + window)
    return (
        texts.select(row_key.alias("owner"), explode(array(padded)).alias("terms"))
        .withColumn("at", explode(sequence(lit(0), n_terms)))
        .select("*", posexplode(seeds).alias("mask", "seed"))
        .filter(col("seed").isNotNull())
        .select(
            "owner",
            "at",
            "mask",
            "seed",
            context.alias("context"),
            n_terms.alias("n_terms"),
        )
    )


def _verified_terms(window: int, masks: Sequence[str]) -> Column:
    """Return a candidate's matching document positions from the windows with enough matches."""
    margin = _seed_margin(window, masks)
    offsets = sequence(lit(0), lit(margin + window - 1))
    matching_offsets = F.filter(
        offsets, lambda offset: get("context", offset) == get("expected", offset)
    )

    def filter_to_valid_windows(matches: Column) -> Column:
        def get_window_matches(start: Column) -> Column:
            return F.filter(
                matches, lambda offset: offset.between(start, start + window - 1)
            )

        windows = transform(sequence(lit(0), lit(margin)), get_window_matches)
        valid_windows = F.filter(
            windows, lambda window_matches: size(window_matches) >= col("needed")
        )
        return array_distinct(flatten(valid_windows))

    verified_offsets = evaluate_once(matching_offsets, filter_to_valid_windows)
    return transform(verified_offsets, lambda offset: offset + col("at") - margin)
