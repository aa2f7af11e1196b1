"""Text scoring with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Tokens are the words, with A to Z lowercased, followed by an end-of-text token. Spark counts every
word and bigram, and exchange clustering assigns each word a class based on its own neighbours.

Clustering is initialised from classes of *units*: the end-of-text token and the most frequent words
each get their own unit, and all other words are bucketed into units by prefix and suffix. Only
out-of-vocabulary words are scored with their unit's class.

The vocabulary remains a DataFrame. Only its *head*, a bounded set of the most frequent words, is
sent to the tasks, which keeps those words out of the join that looks up the rest.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import nested_literal
from tallyhouse.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    run_offsets,
    mix_hash64,
    slice_text_batches,
)
from tallyhouse.llm.exchange import exchange_classes
from tallyhouse.llm.packing import downcast_packed, packed, unpacked
from tallyhouse.llm.word_exchange import END, count_word_pairs, cluster_words
from tallyhouse.llm.workers import with_memory_release
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import ScratchSpace

TIERS_PER_DOUBLING = 8

# Per-task memory bounds: text slices per bigram-counting block, and tokens per shard.
SLICES_PER_COUNT = 4
TOKENS_PER_SHARD = 1_000_000

TOKEN_BLOCKS_SCHEMA = "codes binary, words binary, counts binary, spelt binary"
UNIT_COUNTS_SCHEMA = "previous bigint, units array<bigint>, counts array<bigint>"

PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_classes double, "
    "rare array<bigint>, spelt array<bigint>, before array<bigint>, after array<bigint>"
)


@dataclass(frozen=True)
class Lexicon:
    """The hashes and counts of the most frequent words, by descending count, and the unit layout.

    Unit 0 is the end-of-text token, followed by the spelling units and then one unit per top word.
    """

    words: pd.Index
    counts: np.ndarray
    spelling_units: int
    word_units: int

    @property
    def units(self) -> int:
        return 1 + self.spelling_units + self.word_units

    def units_of(self, hashes: np.ndarray, spelt: np.ndarray) -> np.ndarray:
        """Return each word's dedicated unit, falling back to its spelling unit in ``spelt``."""
        rank = self.words[: self.word_units].get_indexer(hashes)
        return np.where(rank >= 0, 1 + self.spelling_units + rank, spelt)


@dataclass(frozen=True)
class ClassModel:
    """A model fitted by :func:`fit_class_model` on ``n_tokens`` tokens, ``n_types`` distinct.

    ``word_counts`` has a ``count`` and a ``class`` per ``word`` hash. ``head_classes`` maps lexicon
    words to classes, and ``class_of`` maps units to classes. ``transitions`` holds the class
    transition probabilities. P(word | class) is the word's count plus one, divided by the class's
    entry in ``masses``: its token count, plus its distinct token count, plus one for unseen words.
    """

    word_counts: DataFrame
    lexicon: Lexicon
    head_classes: np.ndarray
    class_of: np.ndarray
    transitions: np.ndarray
    masses: np.ndarray
    n_texts: int
    n_tokens: int
    n_types: int


def fit_class_model(
    docs_df: DataFrame,
    classes: int = 64,
    word_units: int = 1024,
    spelling_units: int = 512,
    head_words: int = 2**18,
) -> ClassModel:
    """Count every token in ``text`` and cluster the full vocabulary into ``classes`` classes.

    ``word_units`` and ``spelling_units`` control the initial classes; any word can be reassigned.
    ``head_words`` limits the vocabulary sent to the tasks and does not affect scores. Words are
    identified by a 64-bit hash. A null or empty text has only the end-of-text token, and duplicate
    rows are counted each time. Empty input produces a model with an empty vocabulary.
    """
    if classes < 2 or spelling_units < 1:
        raise ValueError("The model needs two classes and one spelling unit at least.")
    spark = docs_df.sparkSession
    sort_keys = [("count", "descending"), ("word", "ascending")]
    with ScratchSpace(spark) as scratch:
        blocks_df = scratch.keep(
            _build_token_blocks(docs_df.select("text"), spelling_units), "tokens"
        )
        word_counts_df = scratch.keep(_count_words(blocks_df), "words")
        tier_sizes = (
            word_counts_df.groupBy(_frequency_tier().alias("tier")).count().toPandas()
        )
        cumulative_sizes = tier_sizes.groupby("tier")["count"].sum()[::-1].cumsum()
        lowest_tier = min(
            cumulative_sizes.index[cumulative_sizes <= max(head_words, word_units)],
            default=np.inf,
        )
        head_vocab = (
            word_counts_df.where(_frequency_tier() >= float(lowest_tier))
            .toArrow()
            .sort_by(sort_keys)
        )
        lexicon = Lexicon(
            pd.Index(head_vocab["word"].to_numpy()),
            head_vocab["count"].to_numpy(),
            spelling_units,
            int(max(cumulative_sizes[cumulative_sizes <= word_units], default=0)),
        )
        unit_bigrams = _count_unit_bigrams(blocks_df, lexicon)
        unit_classes = exchange_classes(unit_bigrams, classes)

        n_texts = int(unit_bigrams[0].sum())
        n_tokens = int(unit_bigrams.sum())
        n_shards = max(math.ceil(n_tokens / TOKENS_PER_SHARD), 1)
        pair_counts_rdd = _count_word_pairs(blocks_df, lexicon, unit_classes, n_shards)
        vocab_df, class_bigrams = cluster_words(
            spark, pair_counts_rdd, lexicon.words, n_shards, classes
        )

    head_vocab = vocab_df.where(_frequency_tier() >= float(lowest_tier)).toArrow()
    head_classes = head_vocab.sort_by(sort_keys)["class"].to_numpy()
    types_per_class = np.zeros(classes, np.int64)
    types_per_class[0] = n_texts > 0
    for class_id, size in vocab_df.groupBy("class").count().collect():
        types_per_class[class_id] = size
    masses = class_bigrams.sum(axis=0) + types_per_class + 1
    totals = n_texts, n_tokens, int(types_per_class.sum())
    return ClassModel(
        vocab_df,
        lexicon,
        head_classes,
        unit_classes,
        _smooth_transitions(class_bigrams),
        masses,
        *totals,
    )


def score_texts(docs_df: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the model's log10 probability of the whole ``text``, and ``base_score`` is that of
    an add-one unigram baseline. ``n_known`` counts the tokens seen in training. A null or empty
    text has only the end-of-text token. Each row is scored independently, even if its id is null
    or duplicated. Other columns are ignored, and empty input produces no rows.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select(col("doc_id").cast("long"), "text")
    # Materialise the row ids so that they stay stable when tasks are rerun.
    partial_scores_df = _compute_partial_scores(texts_df, model).withColumn(
        "row", monotonically_increasing_id()
    )
    partial_scores_df = ScratchSpace(spark).keep(partial_scores_df, "scores")

    rare_words_df = partial_scores_df.select(
        "row", posexplode(arrays_zip("rare", "spelt"))
    )
    rare_words_df = rare_words_df.select(
        "row", "pos", col("col.rare").alias("word"), "col.spelt"
    )
    n_classes = len(model.masses)
    position_class_key = col("pos").cast("long") * n_classes + coalesce(
        "class", "spelt"
    )
    sorted_keys = sort_array(collect_list(position_class_key))
    # The join spreads a text's words across partitions, so map-side aggregation would not help.
    rare_stats_df = (
        lookup(rare_words_df, model.word_counts, ["word"], "left")
        .repartition("row")
        .groupBy("row")
        .agg(
            count("count").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("log_rare"),
            transform(sorted_keys, lambda key: key % n_classes).alias("classes"),
        )
    )
    log_counts = col("log_counts") + zeroifnull("log_rare")
    log_total = float(np.log10(model.n_tokens + model.n_types + 1))
    score = log_counts + col("log_classes") + zeroifnull(_score_rare_transitions(model))
    return partial_scores_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _score_rare_transitions(model: ClassModel) -> Column:
    """Sum the log10 weights of transitions into and out of rare words, using their ``classes``."""
    log_transitions = np.log10(model.transitions / model.masses)
    weights = nested_literal(log_transitions.ravel().tolist(), "array<double>")

    def get_weight(from_class: Column, to_class: Column) -> Column:
        return get(weights, (from_class * len(log_transitions) + to_class).cast("int"))

    def score_word(word_class: Column, index: Column) -> Column:
        before = get("before", index)
        after = get("after", index)
        prev_class = when(before >= 0, before).otherwise(get("classes", index - 1))
        return get_weight(prev_class, word_class) + when(
            after >= 0, get_weight(word_class, after)
        ).otherwise(0.0)

    return aggregate(transform("classes", score_word), lit(0.0), lambda acc, x: acc + x)


def _frequency_tier() -> Column:
    """Bucket a word's count on a logarithmic scale.

    The most frequent words are selected in whole tiers up to the limit, avoiding a global sort.
    """
    return floor(TIERS_PER_DOUBLING * log2("count"))


def _assign_spelling_units(
    words: TokenizedTexts, word_idx: np.ndarray, units: int
) -> np.ndarray:
    """Hash each selected word's first byte and last two bytes to a 1-based spelling unit."""
    starts = words.starts[word_idx]
    ends = words.ends[word_idx]
    first_byte = words.octets[starts].astype(np.uint64)
    last_byte = words.octets[ends - 1]
    second_last_byte = words.octets[np.maximum(ends - 2, starts)]
    spelling_key = (first_byte << np.uint64(8) | second_last_byte) << np.uint64(
        8
    ) | last_byte
    return 1 + (mix_hash64(spelling_key) % np.uint64(units)).astype(np.int64)


def _build_token_blocks(texts_df: DataFrame, spelling_units: int) -> DataFrame:
    """Encode blocks of whole texts as packed arrays, so that training tokenizes each text once.

    Blocks are dictionary-encoded: ``codes`` index into the distinct ``words``, which include the
    end-of-text token. ``counts`` and ``spelt`` hold each distinct word's count and spelling unit.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_iter = slice_text_batches(batches)
        while slices := list(islice(slice_iter, SLICES_PER_COUNT)):
            codes, hashes, units = [], [[END]], [[0]]
            for batch in slices:
                words = TokenizedTexts(batch["text"], fold_case=True)
                local_codes, unique_hashes = pd.factorize(words.hashes.view(np.int64))
                representative_idx = np.empty(len(unique_hashes), np.int64)
                representative_idx[local_codes] = np.arange(len(local_codes))
                codes.append(
                    np.insert(local_codes + sum(map(len, hashes)), words.bounds[1:], 0)
                )
                hashes.append(unique_hashes)
                units.append(
                    _assign_spelling_units(words, representative_idx, spelling_units)
                )
            merged_codes, unique_hashes = pd.factorize(np.concatenate(hashes))
            codes = merged_codes.take(np.concatenate(codes))
            spelling_unit_ids = np.empty(len(unique_hashes), np.int64)
            spelling_unit_ids[merged_codes] = np.concatenate(units)
            block = dict(
                codes=codes,
                words=unique_hashes,
                counts=np.bincount(codes),
                spelt=spelling_unit_ids,
            )
            yield pa.record_batch(
                {name: [packed(values)] for name, values in block.items()}
            )

    return texts_df.mapInArrow(with_memory_release(encode), TOKEN_BLOCKS_SCHEMA)


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for block in zip(*batch.columns):
            yield [unpacked(values.as_py()) for values in block]


def _count_words(blocks_df: DataFrame) -> DataFrame:
    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, counts in _unpack_blocks(batches):
            yield pa.record_batch({"word": words, "n": counts})

    partial_counts_df = blocks_df.select("words", "counts").mapInArrow(
        explode_blocks, "word bigint, n bigint"
    )
    return (
        partial_counts_df.where(col("word") != END)
        .groupBy("word")
        .agg(F.sum("n").alias("count"))
    )


def _count_word_pairs(
    blocks_df: DataFrame, lexicon: Lexicon, unit_classes: np.ndarray, n_shards: int
) -> RDD:
    def count_block_pairs(block: Row) -> Iterator[tuple]:
        words = unpacked(block.words)
        initial_classes = unit_classes[lexicon.units_of(words, unpacked(block.spelt))]
        return count_word_pairs(
            downcast_packed(block.codes),
            words,
            initial_classes,
            lexicon.words,
            n_shards,
        )

    return blocks_df.rdd.flatMap(count_block_pairs)


def _count_unit_bigrams(blocks_df: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Build the unit bigram count matrix. Tasks shuffle only the nonzero entries of each row."""
    n_units = lexicon.units

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat_counts = np.zeros(n_units * n_units, np.int64)
        for codes, words, spelling_unit_ids in _unpack_blocks(batches):
            token_units = lexicon.units_of(words, spelling_unit_ids).take(codes)
            np.add.at(flat_counts, np.roll(token_units, 1) * n_units + token_units, 1)
        nonzero_idx = np.flatnonzero(flat_counts)
        row_offsets = np.searchsorted(nonzero_idx, np.arange(n_units + 1) * n_units)
        list_columns = {
            "units": to_list_array(nonzero_idx % n_units, row_offsets),
            "counts": to_list_array(flat_counts[nonzero_idx], row_offsets),
        }
        yield pa.record_batch({"previous": np.arange(n_units), **list_columns})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(n_units, np.int64))
        for batch in batches:
            columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            for prev_unit, next_units, counts in zip(*columns):
                totals[prev_unit][next_units] += counts
        if totals:
            yield pa.record_batch(
                {"previous": list(totals), "counts": list(totals.values())}
            )

    counts_table = (
        blocks_df.select("codes", "words", "spelt")
        .mapInArrow(with_memory_release(count_partition), UNIT_COUNTS_SCHEMA)
        .repartition("previous")
        .mapInArrow(
            with_memory_release(merge_counts), "previous bigint, counts array<bigint>"
        )
        .toArrow()
    )
    bigrams = np.zeros((n_units, n_units), np.int64)
    for prev_unit, counts in zip(
        counts_table["previous"].to_numpy(), counts_table["counts"].to_numpy()
    ):
        bigrams[prev_unit] = counts
    return bigrams


def _smooth_transitions(class_bigrams: np.ndarray) -> np.ndarray:
    """Return transition probabilities interpolated with class priors (Witten-Bell smoothing)."""
    class_priors = (class_bigrams.sum(axis=0) + 1) / (
        class_bigrams.sum() + len(class_bigrams)
    )
    n_successors = np.maximum(np.count_nonzero(class_bigrams, axis=1), 1)[:, None]
    return (class_bigrams + n_successors * class_priors) / (
        class_bigrams.sum(axis=1, keepdims=True) + n_successors
    )


def _compute_partial_scores(texts_df: DataFrame, model: ClassModel) -> DataFrame:
    """Compute the score terms that do not need the counts or classes of a text's ``rare`` words.

    Rare words are those outside the head. Each is emitted with its fallback class (``spelt``) and
    the classes ``before`` and ``after`` it, which are -1 where the neighbour is also rare.
    """
    lexicon = model.lexicon
    unit_classes = model.class_of
    n_texts = model.n_texts
    # The end-of-text token has rank -2. Rare words have rank and class -1, and add nothing here.
    class_by_rank = np.append(model.head_classes, (0, -1))
    log_counts = np.log10(np.append(lexicon.counts, (n_texts, 0)) + 1)
    log_transitions = np.pad(np.log10(model.transitions / model.masses), (0, 1))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = TokenizedTexts(batch["text"], fold_case=True)
            rank = lexicon.words.get_indexer(words.hashes.view(np.int64))
            rare_word_idx = np.flatnonzero(rank < 0)
            fallback_classes = unit_classes[
                _assign_spelling_units(words, rare_word_idx, lexicon.spelling_units)
            ]
            rank = np.insert(rank, words.bounds[1:], -2)
            text_offsets = run_offsets(words.counts + 1)
            token_classes = class_by_rank.take(rank)
            prev_classes = np.roll(token_classes, 1)
            rare_token_idx = np.flatnonzero(token_classes < 0)
            rare_offsets = np.searchsorted(rare_token_idx, text_offsets)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": words.counts + 1,
                "n_known": words.counts - np.diff(rare_offsets) + (n_texts > 0),
                "log_counts": np.add.reduceat(log_counts.take(rank), text_offsets[:-1]),
                "log_classes": np.add.reduceat(
                    log_transitions[prev_classes, token_classes], text_offsets[:-1]
                ),
                "rare": to_list_array(words.hashes[rare_word_idx], rare_offsets),
                "spelt": to_list_array(fallback_classes, rare_offsets),
                "before": to_list_array(prev_classes[rare_token_idx], rare_offsets),
                "after": to_list_array(token_classes[rare_token_idx + 1], rare_offsets),
            }
            yield pa.record_batch(columns)

    return texts_df.mapInArrow(
        with_memory_release(score_batches), PARTIAL_SCORES_SCHEMA
    )
