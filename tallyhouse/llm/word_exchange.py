"""Distributed exchange clustering of the full vocabulary (Uszkoreit and Brants, 2008).

Word pair counts are sharded by word once and are not shuffled again. In each step, a shard receives
the classes of its words' neighbours and reassigns its own words using the class pair count matrix.
Only class assignments are sent between shards, and only deltas to the matrix are collected.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import count, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.arrays import run_offsets, run_bounds, mix_hash64
from tallyhouse.llm.exchange import (
    MIN_GAIN,
    MAX_RARE_COUNT,
    select_improving_changes,
    find_best_classes,
    log_likelihood,
    may_gain,
    may_move,
)
from tallyhouse.llm.packing import downcast_packed, packed, unpacked
from tallyhouse.llm.workers import with_memory_release
from tallyhouse.sources.scratch import ScratchSpace

# Sentinel word hash that marks the end of a text. Class 0 is reserved for it.
END = 0

# A shard reassigns its words in groups and updates its class pair counts after each group.
GROUPS_PER_VOCABULARY = 64
WORDS_PER_GROUP = 4096

# Maximum number of shards per task. A task processes its shards sequentially.
SHARDS_PER_TASK = 16

# Checkpoint the state after this many turns and clean up the upstream shuffle files.
TURNS_PER_CHECKPOINT = 8

# If a turn lowers the likelihood, moves are kept or rolled back in at most this many shard groups.
SHARD_GROUPS = 128

# Sender ID of the state message that a shard sends to itself.
SELF = -1


class _Shard(NamedTuple):
    """A subset of the vocabulary (``words``) and all of its word pairs, as packed arrays.

    ``sizes`` holds each word's number of left and right ``neighbours``. Neighbours are indices into
    the class array that the shard receives, and ``counts`` holds the matching pair counts.
    ``totals`` holds each word's frequency and ``loops`` how often it follows itself. ``exports``
    holds the delta-encoded indices of the words whose classes each shard needs, and ``shares`` the
    number of those words per destination shard.
    """

    number: int
    words: bytes
    start: bytes
    sizes: bytes
    neighbours: bytes
    counts: bytes
    loops: bytes
    totals: bytes
    exports: bytes
    shares: bytes


class _Inbox(NamedTuple):
    """The classes of a shard's words and their neighbours, plus the pairs of the last moved words.

    ``shares`` holds the number of ``received`` classes per source shard.
    """

    class_of: np.ndarray
    received: np.ndarray
    shares: list[int]
    moves: list[bytes]


def count_word_pairs(
    codes: np.ndarray,
    words: np.ndarray,
    start: np.ndarray,
    frequent: pd.Index,
    shards: int,
) -> Iterator[tuple[int, bytes, bytes]]:
    """Count the word pairs in a batch of complete texts, emitting each to both words' shards.

    ``codes`` holds the tokens as indices into the distinct ``words``, and ``start`` holds those
    words' initial classes. Yields the shard number, packed pairs and rare word hashes per shard. A
    ``frequent`` word is encoded by its position in that index. Any other word is encoded as a
    sentinel ID past the end of the index, and its hash is added to the rare word hashes.
    """
    order, ranks = _order_by_shard(words, shards)
    words, initial_classes, bits = words[order], start[order], len(words).bit_length()
    pair_keys, counts = _count_unique(
        _encode_bidirectional_pairs(ranks.take(codes), bits)
    )
    runs = run_bounds(pair_keys >> bits)
    row_words, sides = np.divmod(pair_keys[runs[:-1]] >> bits, 2)
    frequent_idx = frequent.get_indexer(words)
    rare_id = len(frequent) + 1
    compact_ids = np.select(
        [words == END, frequent_idx >= 0], [0, frequent_idx + 1], rare_id
    )
    bounds = np.searchsorted(
        row_words, np.searchsorted(words % shards, np.arange(shards + 1))
    )
    sizes = np.diff(runs)
    for shard in np.flatnonzero(np.diff(bounds)).tolist():
        low, high = bounds[shard : shard + 2]
        shard_words = row_words[low:high]
        pair_slice = slice(runs[low], runs[high])
        word_idx = np.append(shard_words, pair_keys[pair_slice] & (2**bits - 1))
        ids = compact_ids[word_idx]
        header = (
            [len(shard_words)],
            initial_classes[shard_words],
            sides[low:high],
            sizes[low:high],
        )
        chunk = packed(np.concatenate((*header, ids, counts[pair_slice])))
        yield shard, chunk, words[word_idx[ids == rare_id]].astype("<i8").tobytes()


def _encode_bidirectional_pairs(codes: np.ndarray, bits: int) -> np.ndarray:
    """Encode each token's left and right context rows, with the neighbour in the low ``bits``."""
    pair_keys = _get_context_row_indices(codes)
    pair_keys <<= bits
    pair_keys[0::2] |= np.roll(codes, 1)
    pair_keys[1::2] |= np.roll(codes, -1)
    return pair_keys


def _count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``keys`` and their counts. Sorts the input in place to avoid a copy."""
    keys.sort()
    bounds = run_bounds(keys)
    keys = keys[bounds[:-1]]
    return keys, np.diff(bounds)


def cluster_words(
    spark: SparkSession, pair_counts: RDD, frequent: pd.Index, shards: int, classes: int
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the words in the output of :func:`count_word_pairs`.

    Returns a DataFrame of ``word``, ``count`` and ``class``, and the class pair count matrix.

    Sweeps over the vocabulary repeat until one improves the log-likelihood per token by at most
    ``MIN_GAIN``. Concurrent moves can cancel out each other's gains, so each sweep splits the words
    into turns, and the class pair counts are updated exactly after each turn. If a turn lowers the
    likelihood, only the moves of shards that jointly improve it are kept. The number of turns is
    doubled only if there are no such shards, because every turn costs a pass over all shards.
    """
    hashes = np.append(END, frequent.to_numpy(np.int64))
    cores = spark.sparkContext.defaultParallelism
    tasks = min(shards, cores * math.ceil(shards / (cores * SHARDS_PER_TASK)))
    chunks = pair_counts.keyBy(lambda chunk: chunk[0] * tasks // shards)
    chunks = chunks.partitionBy(tasks, int)
    hashes_bc = spark.sparkContext.broadcast(hashes)
    shard_rdd = chunks.mapPartitionsWithIndex(
        with_memory_release(partial(_build_shards, hashes_bc, shards, tasks))
    )
    # Shards and messages are co-partitioned, so their union colocates each shard with its messages.
    graph = shard_rdd.partitionBy(tasks, int).persist(StorageLevel.DISK_ONLY)

    with ExitStack() as cleanup, ExitStack() as last_checkpoint:
        cleanup.callback(graph.unpersist)
        initial_messages = graph.values().flatMap(
            lambda shard: _build_messages(
                tasks, shard, downcast_packed(shard.start), []
            )
        )
        messages = initial_messages.partitionBy(tasks, int)
        pairs = (
            messages.union(graph)
            .mapPartitions(partial(_count_class_pairs, classes))
            .reduce(np.add)
        )
        chunks.cleanShuffleDependencies()

        sweep, turns, tolerance, converged, accepted_turns = (
            0,
            2,
            MIN_GAIN * pairs.sum(),
            False,
            count(1),
        )
        while not converged:
            sweep, gains = sweep + 1, []
            for turn in range(turns):
                moves = messages.union(graph).mapPartitions(
                    partial(_moved, pairs, sweep, turn, turns, tasks)
                )
                new_messages = moves.partitionBy(tasks, int)
                delta, gain = _evaluate_moves(pairs, new_messages)
                if gain < -tolerance / turns:
                    if not (
                        selected := _select_improving_moves(
                            pairs, messages, new_messages, shards
                        )
                    ):
                        turns *= 2
                        break
                    new_messages, delta, gain = selected
                gains.append(gain)
                if gain > 0:
                    messages, pairs = new_messages, pairs + delta
                    if next(accepted_turns) % TURNS_PER_CHECKPOINT == 0:
                        messages = _checkpoint_messages(
                            spark, messages, last_checkpoint
                        )
            else:
                converged = sum(gains) <= tolerance
        vocabulary = messages.union(graph).mapPartitions(
            with_memory_release(_pack_vocabulary)
        )
        packed_df = spark.createDataFrame(vocabulary, "words binary")
        words = packed_df.mapInArrow(
            _unpack_vocabulary_batches, "word bigint, count bigint, class bigint"
        )
        return ScratchSpace(spark).keep(words, "classes"), pairs


def _evaluate_moves(pairs: np.ndarray, mail: RDD) -> tuple[np.ndarray, float]:
    """Return the class pair count delta and log-likelihood gain of the moves in ``mail``."""
    # Task startup costs more than summing the moves, so coalesce to one partition per core.
    coalesced = mail.coalesce(mail.context.defaultParallelism)
    delta = coalesced.mapPartitions(
        partial(_compute_class_pair_deltas, len(pairs))
    ).reduce(np.add)
    return delta, log_likelihood(pairs + delta) - log_likelihood(pairs)


def _select_improving_moves(
    pairs: np.ndarray, mail: RDD, new_messages: RDD, shards: int
) -> tuple[RDD, np.ndarray, float] | None:
    """Keep only the moves of shard groups that jointly improve the log-likelihood.

    Returns the messages, delta and gain, or None if no such groups are found. The reported gain is
    the larger of the actual gain and the total that all groups would gain individually, so that
    deferred moves never make a sweep appear to have converged.
    """
    deltas = new_messages.mapPartitions(
        partial(_compute_shard_group_deltas, len(pairs), shards)
    )
    groups, potential_gain = select_improving_changes(
        pairs, deltas.reduceByKeyLocally(np.add)
    )
    # Neighbours moved in different groups can still cause a loss, which only exact counts reveal.
    while groups:
        merged = new_messages.union(mail).mapPartitions(
            partial(_merge_messages, groups, shards)
        )
        merged = merged.partitionBy(mail.getNumPartitions(), int)
        delta, gain = _evaluate_moves(pairs, merged)
        if gain > 0:
            return merged, delta, max(gain, potential_gain)
        groups = groups[: len(groups) // 2]
    return None


def _merge_messages(
    lots: list[int], shards: int, messages: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield new messages from the shard groups in ``lots`` and old messages from all others.

    New messages must precede old ones in ``messages``.
    """
    seen = set()
    for task, (sender, first_shard, classes, metadata) in messages:
        is_new = (sender, first_shard) not in seen
        seen.add((sender, first_shard))
        if (
            (first_shard if sender == SELF else sender) * SHARD_GROUPS // shards in lots
        ) == is_new:
            # Moves in an old state message have already been applied to the class pair counts.
            yield task, (
                sender,
                first_shard,
                classes,
                metadata if is_new or sender != SELF else [],
            )


def _checkpoint_messages(
    spark: SparkSession, mail: RDD, last_checkpoint: ExitStack
) -> RDD:
    """Save and reload the messages, releasing the previous checkpoint and upstream shuffles."""
    with last_checkpoint.pop_all():
        path = last_checkpoint.enter_context(ScratchSpace(spark)).new_path("classes")
        mail.saveAsPickleFile(path)
    mail.cleanShuffleDependencies()
    return spark.sparkContext.pickleFile(path).partitionBy(mail.getNumPartitions(), int)


def _build_shards(
    hashes: Broadcast, shards: int, tasks: int, task: int, dealt: Iterable[tuple]
) -> Iterator[tuple[int, _Shard]]:
    chunks = {
        number: [] for number in range(shards) if number * tasks // shards == task
    }
    for _, (number, *chunk) in dealt:
        chunks[number].append(chunk)
    for number in sorted(chunks):
        yield task, _build_shard(hashes.value, shards, number, chunks.pop(number))


def _order_by_shard(words: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort distinct words by shard and then hash, and each word's rank."""
    order = np.argsort(words)
    ranks = np.empty(len(words), np.int64)
    shard_ids = (words[order] % shards).astype(np.min_scalar_type(shards))
    order = order[np.argsort(shard_ids, kind="stable")]
    ranks[order] = np.arange(len(words))
    return order, ranks


def _aggregate_pair_counts(
    hashes: np.ndarray, shards: int, chunks: list[list[bytes]]
) -> tuple[np.ndarray, ...]:
    """Merge a shard's partial pair counts.

    Returns the word hashes, initial classes and neighbour hashes, followed by each pair's context
    row, neighbour index and count.
    """

    def reindex_words(
        ids: np.ndarray, rare_hashes: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's index into the shard-ordered distinct hashes, and those hashes."""
        ids, (codes, distinct_rare) = ids.astype(np.int64), pd.factorize(
            np.hstack(rare_hashes)
        )
        ids[np.flatnonzero(ids == len(hashes))] += codes
        ranks = np.bincount(ids)
        used_ids = np.flatnonzero(ranks)
        distinct = np.append(hashes, distinct_rare)[used_ids]
        order, ranks[used_ids] = _order_by_shard(distinct, shards)
        return ranks[ids], distinct[order]

    row_data = [np.empty((4, 0), np.uint8)]
    pair_data = [np.empty((2, 0), np.uint8)]
    rare_words = [hashes[:0]]
    rare_neighbours = [hashes[:0]]
    for chunk, rare_hashes in chunks:
        values, rare_hashes = downcast_packed(chunk), np.frombuffer(rare_hashes, "<i8")
        row_data.append(values[1 : 1 + 4 * int(values[0])].reshape(4, -1))
        pair_data.append(values[1 + 4 * int(values[0]) :].reshape(2, -1))
        n_rare_words = np.count_nonzero(row_data[-1][3] == len(hashes))
        rare_words.append(rare_hashes[:n_rare_words])
        rare_neighbours.append(rare_hashes[n_rare_words:])
    row_data = np.hstack(row_data)
    pair_data = np.hstack(pair_data)
    (row_classes, sides, sizes, word_ids), (neighbour_ids, partial_counts) = (
        row_data,
        pair_data,
    )
    (word_ids, words), (pair_keys, neighbour_hashes) = reindex_words(
        word_ids, rare_words
    ), reindex_words(neighbour_ids, rare_neighbours)
    initial_classes = np.empty(len(words), np.int64)
    bits = len(neighbour_hashes).bit_length()
    initial_classes[word_ids] = row_classes
    pair_keys |= np.repeat((2 * word_ids + sides) << bits, sizes)
    # Most pairs occur once per chunk, so only repeated pairs are looked up to add their counts.
    repeated_keys = pair_keys[partial_counts > 1]
    extra_counts = partial_counts[partial_counts > 1].astype(np.int64) - 1
    pair_keys, counts = _count_unique(pair_keys)
    np.add.at(counts, pair_keys.searchsorted(repeated_keys), extra_counts)
    return (
        words,
        initial_classes,
        neighbour_hashes,
        pair_keys >> bits,
        pair_keys & (2**bits - 1),
        counts,
    )


def _build_shard(
    hashes: np.ndarray, shards: int, number: int, chunks: list[list[bytes]]
) -> _Shard:
    words, initial_classes, neighbour_hashes, rows, neighbours, counts = (
        _aggregate_pair_counts(hashes, shards, chunks)
    )
    word_idx = rows >> 1
    bounds = np.searchsorted(rows, np.arange(2 * len(words) + 1))
    # Each pair is stored in both words' shards, so a shard knows which shards need each word.
    export_idx = (neighbour_hashes % shards * len(words))[neighbours] + word_idx
    export_idx = np.sort(export_idx.astype(np.min_scalar_type(shards * len(words))))
    recipients, export_idx = np.divmod(
        export_idx[run_bounds(export_idx)[:-1]].astype(np.int64), max(len(words), 1)
    )
    exports = np.diff(export_idx, prepend=0) % max(len(words), 1), np.bincount(
        recipients, minlength=shards
    )
    is_loop = neighbour_hashes[neighbours] == words[word_idx]
    loops = np.bincount(word_idx[is_loop], counts[is_loop], len(words)) / 2
    columns = (
        words,
        initial_classes,
        np.diff(bounds),
        neighbours,
        counts,
        loops.astype(np.int64),
    )
    totals = np.diff(run_offsets(counts)[bounds])[::2]
    return _Shard(number, *map(packed, (*columns, totals, *exports)))


def _build_messages(
    tasks: int, shard: _Shard, class_of: np.ndarray, moves: list
) -> Iterator[tuple]:
    """Yield the shard's state message, then a message per task with the classes its shards need."""
    class_of = class_of.astype(np.min_scalar_type(class_of.max(initial=0)))
    exported = class_of[np.cumsum(unpacked(shard.exports)) % max(len(class_of), 1)]
    bounds = run_offsets(unpacked(shard.shares))
    shard_to_task = np.arange(len(bounds) - 1) * tasks // (len(bounds) - 1)
    yield int(shard_to_task[shard.number]), (SELF, shard.number, class_of, moves)
    for task, (low, high) in enumerate(pairwise(run_bounds(shard_to_task).tolist())):
        offsets = (bounds[low : high + 1] - bounds[low]).tolist()
        yield task, (shard.number, low, exported[bounds[low] : bounds[high]], offsets)


def _build_inboxes(messages: Iterable[tuple]) -> dict[int, _Inbox]:
    """Group a task's messages into one inbox per destination shard."""
    states, received = {}, defaultdict(list)
    for _, (sender, first_shard, classes, metadata) in sorted(
        messages, key=lambda message: message[1][0]
    ):
        if sender == SELF:
            states[first_shard] = classes, metadata
        else:
            for dest, (low, high) in enumerate(pairwise(metadata), first_shard):
                received[dest].append(classes[low:high])
    return {
        dest: _Inbox(
            class_of,
            np.concatenate(received[dest]),
            list(map(len, received[dest])),
            moves,
        )
        for dest, (class_of, moves) in states.items()
    }


def _pair_shards_with_inboxes(held: Iterable[tuple]) -> Iterator[tuple[_Shard, _Inbox]]:
    """Yield each shard with its inbox. Messages must precede shards in the partition."""
    inboxes = {}
    for is_shard, items in groupby(held, lambda item: isinstance(item[1], _Shard)):
        if is_shard:
            yield from ((shard, inboxes[shard.number]) for _, shard in items)
        else:
            inboxes = _build_inboxes(items)


def _count_class_pairs(classes: int, held: Iterable) -> Iterator[np.ndarray]:
    counts = np.zeros(2 * classes**2)
    for shard, (class_of, received, *_) in _pair_shards_with_inboxes(held):
        rows = _get_context_row_indices(class_of) * classes
        flat_idx = (
            np.repeat(rows, unpacked(shard.sizes))
            + received[unpacked(shard.neighbours)]
        )
        counts += np.bincount(flat_idx, unpacked(shard.counts), len(counts))
    yield counts.reshape(classes, 2, classes)[:, 1]


def _compute_class_pair_deltas(
    classes: int, messages: Iterable[tuple]
) -> Iterator[np.ndarray]:
    """Compute a turn's exact class pair count delta using only the pairs of the moved words."""
    delta = np.zeros((classes, classes))
    for _, task_messages in groupby(messages, itemgetter(0)):
        for inbox in _build_inboxes(task_messages).values():
            if inbox.moves:
                delta += _compute_shard_delta(classes, inbox, 0, len(inbox.shares))
    yield delta


def _compute_shard_group_deltas(
    classes: int, shards: int, messages: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield each shard's group and class pair count delta if only that group's moves apply."""
    shard_to_group = np.arange(shards) * SHARD_GROUPS // shards
    for number, inbox in _build_inboxes(messages).items():
        group = int(shard_to_group[number])
        yield group, _compute_shard_delta(
            classes, inbox, *np.searchsorted(shard_to_group, (group, group + 1))
        )


def _compute_shard_delta(
    classes: int, inbox: _Inbox, first: int, stop: int
) -> np.ndarray:
    """Return a shard's class pair count delta if the moves of shards ``[first, stop)`` apply."""
    old_rows, new_rows, sizes, neighbours, old_classes, counts = map(
        unpacked, inbox.moves
    )
    low, high = run_offsets(inbox.shares)[[first, stop]]
    new_classes = np.where(
        (low <= neighbours) & (neighbours < high),
        inbox.received[neighbours],
        old_classes,
    )
    # If both words of a pair moved, each contributes half to avoid double counting.
    weights = np.where(new_classes == old_classes, counts, counts / 2)
    size = 2 * classes**2
    added = np.bincount(
        np.repeat(new_rows * classes, sizes) + new_classes, weights, size
    )
    removed = np.bincount(
        np.repeat(old_rows * classes, sizes) + old_classes, weights, size
    )
    left_delta, right_delta = (
        (added - removed).reshape(classes, 2, classes).swapaxes(0, 1)
    )
    return left_delta.T + right_delta


def _moved(
    pairs: np.ndarray, sweep: int, turn: int, turns: int, tasks: int, held: Iterable
) -> Iterator[tuple]:
    """Move each word scheduled for this turn to its best class and yield the updated messages."""
    for shard, inbox in _pair_shards_with_inboxes(held):
        words = unpacked(shard.words)
        is_active = (mix_hash64(words + sweep) % np.uint64(turns) == turn) & (
            words != END
        )
        yield from _build_messages(
            tasks, shard, *_find_best_moves(pairs.copy(), shard, inbox, is_active)
        )


def _find_best_moves(
    pairs: np.ndarray, shard: _Shard, inbox: _Inbox, is_active: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Return a shard's new class assignments and the packed pairs of the words that moved."""
    class_of = inbox.class_of.astype(np.int64)
    classes = len(pairs)
    active = np.flatnonzero(is_active)
    sizes, loops, totals = map(unpacked, (shard.sizes, shard.loops, shard.totals))
    neighbours = downcast_packed(shard.neighbours)
    counts = downcast_packed(shard.counts)
    bounds = run_offsets(sizes)
    is_rare = (totals <= MAX_RARE_COUNT) & (loops == 0)

    def locate_pairs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's number of left and right pairs, and their indices in the shard."""
        rows = _get_context_row_indices(words)
        row_sizes = sizes[rows]
        offsets = run_offsets(row_sizes)
        return row_sizes, np.repeat(bounds[rows] - offsets[:-1], row_sizes) + np.arange(
            offsets[-1]
        )

    def flag_rare_candidates(rare_words: np.ndarray) -> np.ndarray:
        row_sizes, pair_idx = locate_pairs(rare_words)
        context_idx = np.repeat((np.arange(len(row_sizes)) & 1) * classes, row_sizes)
        context_idx += inbox.received.take(neighbours.take(pair_idx))
        context_idx = np.repeat(context_idx, counts.take(pair_idx))
        return may_move(pairs, context_idx, totals[rare_words], class_of[rare_words])

    def count_contexts(words: np.ndarray) -> np.ndarray:
        row_sizes, pair_idx = locate_pairs(words)
        flat_idx = np.repeat(np.arange(len(row_sizes)) * classes, row_sizes)
        flat_idx += inbox.received.take(neighbours.take(pair_idx))
        contexts = np.bincount(
            flat_idx, counts.take(pair_idx), len(row_sizes) * classes
        )
        return contexts.reshape(-1, 2, classes)

    approx_vocab_size = len(class_of) * len(downcast_packed(shard.shares))
    group_size = min(1 + approx_vocab_size // GROUPS_PER_VOCABULARY, WORDS_PER_GROUP)
    for low, high in pairwise(run_bounds(active // group_size)):
        idx = active[low:high]
        is_candidate = ~is_rare[idx]
        is_candidate[~is_candidate] = flag_rare_candidates(idx[~is_candidate])
        contexts = count_contexts(idx := idx[is_candidate])
        is_candidate = is_rare[idx]
        common = idx[~is_rare[idx]]
        is_candidate[~is_candidate] = may_gain(
            pairs, contexts[~is_candidate], loops[common], class_of[common]
        )
        if len(idx := idx[is_candidate]):
            class_of[idx] = find_best_classes(
                pairs, contexts[is_candidate], loops[idx], class_of[idx]
            )

    moved = np.flatnonzero(class_of != inbox.class_of)
    row_sizes, pair_idx = locate_pairs(moved)
    rows = _get_context_row_indices(inbox.class_of[moved]), _get_context_row_indices(
        class_of[moved]
    )
    moves = (
        *rows,
        row_sizes,
        neighbours[pair_idx],
        inbox.received[neighbours[pair_idx]],
        counts[pair_idx],
    )
    return class_of, list(map(packed, moves))


def _get_context_row_indices(ids: np.ndarray) -> np.ndarray:
    """Return the left and right context row indices for each word or class ID."""
    rows = np.repeat(2 * ids.astype(np.int64, copy=False), 2)
    rows[1::2] += 1
    return rows


def _pack_vocabulary(held: Iterable) -> Iterator[tuple[bytes]]:
    for shard, inbox in _pair_shards_with_inboxes(held):
        words = unpacked(shard.words)
        totals = unpacked(shard.totals)
        yield (
            packed(np.stack((words, totals, inbox.class_of))[:, words != END].ravel()),
        )


def _unpack_vocabulary_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in batch["words"].to_pylist():
            yield pa.record_batch(
                np.split(unpacked(words), 3), ["word", "count", "class"]
            )
