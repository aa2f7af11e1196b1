"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues whose differences take every value modulo a period. When two
documents share a passage, both therefore reach a cover position at the same word within one period.
Short *anchors* are hashed only at those positions, about a fifth of the total. Each anchor shared
by two documents is then extended left and right to every full window containing it, and only those
windows are compared.

Each comparison takes one shuffle of packed hashes. Tasks pre-aggregate their own rows and emit one
entry per hash, so even a passage found in a third of the corpus causes no bucket skew, and document
pairs are never enumerated.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    octet_length,
    when,
)

from tallyhouse.functions.columns import get_unused_column_name
from tallyhouse.llm.arrays import (
    MIX_TWO,
    TokenizedTexts,
    to_list_array,
    flatten_list_array,
    run_offsets,
    run_bounds,
    mix_hash64,
    slice_text_batches,
)
from tallyhouse.llm.columns import with_struct_fields
from tallyhouse.session import get_shuffle_partitions

# Approximate amount of input text per bucket. A bucket's hashes must fit in task memory.
BUCKET_TEXT_BYTES = 4 * 2**20

# Periods with a perfect difference set, in which each nonzero difference occurs exactly once.
PERFECT_PERIODS = (1, 3, 7, 13, 21, 31)

PACKED_SCHEMA = (
    "bucket bigint, doc_ids array<bigint>, hashes array<bigint>, settled boolean"
)
SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


class HashEntries(NamedTuple):
    """Hashes and their document ids. ``routes`` are bucketing keys, equal for equal passages."""

    doc_ids: np.ndarray
    hashes: np.ndarray
    routes: np.ndarray


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences take every value modulo ``period``."""
    candidates = (
        (0, 1, *rest) for n in count() for rest in combinations(range(2, period), n)
    )
    cover = next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )
    return cover[:period]


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a smaller ``doc_id``.

    Windows are matched against the original input, so the earliest document containing a passage
    always keeps it, and repeats within a single document are ignored. Whitespace between retained
    words is unchanged. Adds ``n_removed`` and ``removed`` (half-open spans of zero-based word
    positions), replacing columns of those names.

    Texts are never truncated. Null, empty and short texts are unchanged. Rows with the same id are
    not deduplicated against each other, and rows with a null id are excluded from matching. Empty
    input gives empty output. Windows match when their 64-bit hashes are equal within a bucket
    assigned by a second hash, so the false positive rate does not grow with the corpus.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    period = max(p for p in PERFECT_PERIODS if p == 1 or 3 * p <= 2 * window)
    on_cover = np.isin(np.arange(period), difference_cover(period))

    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        4 * get_shuffle_partitions(docs.sparkSession), text_bytes // BUCKET_TEXT_BYTES
    )
    doc_id = col("doc_id").cast("long")
    hashes_col = get_unused_column_name(docs, "hashes")
    input_cols = {
        "doc_id": doc_id,
        "text": when(col(hashes_col).isNotNull(), col("text")),
    }

    def join_shared_hashes(matches: DataFrame) -> DataFrame:
        return docs.join(matches.toDF("doc_id", hashes_col), "doc_id", "left").select(
            docs["*"], hashes_col
        )

    texts = docs.select(doc_id, "text").filter(col("doc_id").isNotNull())
    hash_anchors = partial(_build_anchor_entries, on_cover=on_cover, window=window)
    with_anchors = join_shared_hashes(
        _find_shared_hashes(texts, hash_anchors, num_buckets, tell_earliest=True)
    )

    seeds = with_anchors.select(
        *(v.alias(k) for k, v in input_cols.items()), col(hashes_col).alias("hashes")
    )
    hash_windows = partial(_extend_anchors, on_cover=on_cover, window=window)
    with_duplicates = join_shared_hashes(
        _find_shared_hashes(seeds, hash_windows, num_buckets, tell_earliest=False)
    )

    @arrow_udf(f"text string, n_removed bigint, removed {SPANS_TYPE}")
    def remove_windows_udf(
        doc_ids: pa.Array, doc_texts: pa.Array, hashes: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch(
            {"doc_id": doc_ids, "text": doc_texts, "hashes": hashes}
        )
        return pa.concat_arrays(
            [_remove_windows(rows, window) for rows in slice_text_batches([batch])]
        )

    cleaned = remove_windows_udf(*input_cols.values(), hashes_col)
    return with_struct_fields(
        with_duplicates, cleaned.withField("text", coalesce(cleaned["text"], "text"))
    ).drop(hashes_col)


def _find_shared_hashes(
    rows: DataFrame,
    build_entries: Callable[[pa.RecordBatch], HashEntries],
    num_buckets: int,
    tell_earliest: bool,
) -> DataFrame:
    """Return, per ``doc_id``, the ``hashes`` from ``build_entries`` found in an earlier document.

    With ``tell_earliest``, hashes shared with a later document are included too.
    """

    def find_duplicates(
        doc_ids: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the matched entry indices, plus one index and the minimum doc id per hash."""
        order = np.argsort(hashes)
        bounds = run_bounds(hashes[order])
        compared_ids = doc_ids[order]
        group_starts = bounds[:-1]
        sizes = np.diff(bounds)
        min_doc_ids = np.minimum.reduceat(compared_ids, group_starts)
        if tell_earliest:
            compared_ids = np.repeat(
                np.maximum.reduceat(compared_ids, group_starts), sizes
            )
        return (
            order[compared_ids != np.repeat(min_doc_ids, sizes)],
            order[group_starts],
            min_doc_ids,
        )

    def pack_entries(entries: HashEntries, settled: bool) -> pa.RecordBatch:
        bucket = (entries.routes % np.uint64(num_buckets)).astype(np.int64)
        order = np.lexsort((entries.doc_ids, bucket))
        bounds = run_bounds(bucket[order])
        list_arrays = [
            to_list_array(values[order], bounds)
            for values in (entries.doc_ids, entries.hashes)
        ]
        columns = [
            bucket[order[bounds[:-1]]],
            *list_arrays,
            np.full(len(bounds) - 1, settled),
        ]
        return pa.record_batch(columns, ["bucket", "doc_ids", "hashes", "settled"])

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, hashes, routes in map(build_entries, slice_text_batches(batches)):
            match_idx, unique_idx, min_doc_ids = find_duplicates(doc_ids, hashes)
            yield pack_entries(
                HashEntries(min_doc_ids, hashes[unique_idx], routes[unique_idx]),
                settled=False,
            )
            yield pack_entries(
                HashEntries(
                    doc_ids[match_idx],
                    hashes[match_idx],
                    mix_hash64(doc_ids[match_idx]),
                ),
                settled=True,
            )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        (doc_ids, sizes), (hashes, _) = flatten_list_array(
            bucket["doc_ids"]
        ), flatten_list_array(bucket["hashes"])
        is_match = np.repeat(bucket["settled"].to_numpy(), sizes)
        pending_idx = np.flatnonzero(~is_match)
        is_match[
            pending_idx[find_duplicates(doc_ids[pending_idx], hashes[pending_idx])[0]]
        ] = True
        match_idx = np.flatnonzero(is_match)[np.argsort(doc_ids[is_match])]
        bounds = run_bounds(doc_ids[match_idx])
        hash_lists = to_list_array(hashes[match_idx], bounds)
        return pa.table(
            {"doc_id": doc_ids[match_idx[bounds[:-1]]], "hashes": hash_lists}
        )

    # An entry's bucket depends on the other rows in its batch, so sort the input to make task
    # retries deterministic.
    return (
        rows.sortWithinPartitions("doc_id", "text")
        .mapInArrow(combine_partition, PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, "doc_id bigint, hashes array<bigint>")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(flatten(collect_list("hashes")).alias("hashes"))
    )


def _locate_anchors(
    words: TokenizedTexts, on_cover: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, first word index and hash of every anchor."""
    width = window - len(on_cover) + 1
    text_idx, positions = words.windows(width)
    anchor_idx = np.flatnonzero(on_cover[positions % len(on_cover)])
    starts = words.bounds[text_idx[anchor_idx]] + positions[anchor_idx]
    return text_idx[anchor_idx], starts, words.run_hashes(starts, width)


def _doc_ids(rows: pa.RecordBatch) -> np.ndarray:
    return rows["doc_id"].fill_null(0).to_numpy()


def _is_in_row_hashes(
    rows: pa.RecordBatch, text_idx: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return whether each hash is in the ``hashes`` column of the row given by ``text_idx``."""
    row_hashes, sizes = flatten_list_array(rows["hashes"])
    salts = mix_hash64(np.arange(len(rows)))
    salted_hashes = pa.array(row_hashes.astype(np.uint64) + np.repeat(salts, sizes))
    return pc.is_in(hashes + salts[text_idx], value_set=salted_hashes).to_numpy(
        zero_copy_only=False
    )


def _build_anchor_entries(
    rows: pa.RecordBatch, on_cover: np.ndarray, window: int
) -> HashEntries:
    text_idx, _, hashes = _locate_anchors(
        TokenizedTexts(rows["text"]), on_cover, window
    )
    return HashEntries(_doc_ids(rows)[text_idx], hashes, hashes)


def _extend_anchors(
    rows: pa.RecordBatch, on_cover: np.ndarray, window: int
) -> HashEntries:
    """Return a hash entry for every full window that contains a shared anchor."""
    words = TokenizedTexts(rows["text"])
    text_idx, starts, hashes = _locate_anchors(words, on_cover, window)
    shared_starts = starts[_is_in_row_hashes(rows, text_idx, hashes)]
    prefix_counts = run_offsets(np.bincount(shared_starts, minlength=len(words.hashes)))

    text_idx, positions = words.windows(window)
    starts = words.bounds[text_idx] + positions
    has_anchor = prefix_counts[starts + len(on_cover)] > prefix_counts[starts]
    text_idx = text_idx[has_anchor]
    starts = starts[has_anchor]
    routes = words.run_hashes(starts, window, MIX_TWO)
    return HashEntries(
        _doc_ids(rows)[text_idx], words.run_hashes(starts, window), routes
    )


def _remove_windows(rows: pa.RecordBatch, window: int) -> pa.StructArray:
    """Remove the windows listed in each row's ``hashes``. Output ``text`` is null if unchanged."""
    words = TokenizedTexts(rows["text"])
    text_idx, positions = words.windows(window)
    is_duplicate = _is_in_row_hashes(
        rows, text_idx, words.run_hashes(words.bounds[text_idx] + positions, window)
    )
    text_idx = text_idx[is_duplicate]
    positions = positions[is_duplicate]

    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (np.diff(text_idx) != 0) | (np.diff(positions) > window)
    starts = positions[is_boundary[:-1]]
    stops = positions[is_boundary[1:]] + window
    bounds = np.searchsorted(text_idx[is_boundary[:-1]], np.arange(len(rows) + 1))
    cleaned_texts = [
        (
            _remove_spans(words, row, starts[first:last], stops[first:last])
            if last > first
            else None
        )
        for row, (first, last) in enumerate(zip(bounds, bounds[1:]))
    ]
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    fields = {
        "text": pa.array(cleaned_texts, pa.string()),
        "n_removed": np.diff(run_offsets(stops - starts)[bounds]),
        "removed": pa.ListArray.from_arrays(bounds.astype(np.int32), spans),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _remove_spans(
    words: TokenizedTexts, text_idx: int, starts: np.ndarray, stops: np.ndarray
) -> bytes:
    """Remove the given word spans from a text, along with each span's trailing whitespace."""
    first_word = words.bounds[text_idx]
    end = words.text_starts[text_idx + 1] - 1
    word_starts = np.append(words.starts[first_word : words.bounds[text_idx + 1]], end)
    retained_ranges = zip(
        [words.text_starts[text_idx], *word_starts[stops]], [*word_starts[starts], end]
    )
    cleaned = b"".join(words.data[start:stop] for start, stop in retained_ranges)
    return cleaned.rstrip() if stops[-1] == words.counts[text_idx] else cleaned
