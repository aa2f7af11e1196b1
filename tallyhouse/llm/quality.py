"""Quality filtering by the likelihood ratio of a text under trusted documents versus the corpus.

Both are modelled as multinomials over hashed unigrams and bigrams (Xie et al., 2023, "Data
Selection for Language Models via Importance Resampling"). Fitting is a single aggregation bounded
by the number of buckets, and scoring is a projection. No Python runs on the executors.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_replace,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.functions.columns import nested_literal, evaluate_once
from tallyhouse.llm.columns import (
    WORD_PATTERN,
    covered_length,
    hash_tokens,
    neighbours,
    hash_pairs,
    uniform_hash,
    text_or_empty,
    with_struct_fields,
    split_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = 2**14,
    smoothing: float = 5.0,
    max_trusted: int = 100_000,
) -> list[float]:
    """Return each hash bucket's log probability ratio between trusted documents and all ``docs``.

    ``trusted`` lists the ``doc_id`` of known high-quality documents. The target model is fitted on
    at most ``max_trusted`` of them, sampled by id hash, and the raw model on every row. Both are
    mixed with the uniform distribution at the same rate, ``smoothing`` trusted counts per bucket.
    Null and duplicate trusted ids are ignored. Without trusted text, all log ratios are zero.
    """
    trusted_ids = trusted.select("doc_id").dropna().distinct()
    sample_key = uniform_hash(col("doc_id"))
    candidates = trusted_ids.filter(sample_key * trusted_ids.count() < 2 * max_trusted)
    sample = candidates.orderBy(sample_key, "doc_id").limit(max_trusted)
    trusted_flags = broadcast(sample.withColumn("trusted", lit(True)))
    bucket = pmod("feature", lit(buckets))
    # Explode to one row per token to use codegen, which higher-order array functions do not.
    pos, unigram = col("pos"), F.hash("col")
    bigram = _hash_bigram(F.hash(get("tokens", pos - 1)), unigram)
    features = when(pos > 0, array(unigram, bigram)).otherwise(array(unigram))
    counts = (
        docs.select("doc_id", "text")
        .join(trusted_flags, "doc_id", "left")
        .select("trusted", explode(array(_tokenize(text_or_empty()))).alias("tokens"))
        .select("trusted", "tokens", posexplode("tokens"))
        .select("trusted", explode(features).alias("feature"))
        .groupBy(bucket.alias("bucket"))
        .agg(count("trusted").alias("target"), count("*").alias("raw"))
        .collect()
    )
    scale = sum(row.target for row in counts) / max(sum(row.raw for row in counts), 1)
    log_ratios = [0.0] * buckets
    for row in counts:
        log_ratios[row.bucket] = math.log(
            (row.target + smoothing) / (row.raw * scale + smoothing)
        )
    return log_ratios


def assess_quality(
    docs: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = -0.25,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add quality metrics and filter flags for each ``text``, replacing columns of the same names.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words in an eight-word window that occurs at least twice in the text.
    - ``log_ratio``: the mean of :func:`fit_log_ratios` over the text's unigrams and bigrams.
    - ``base_failed``: under ``min_words`` words, or over ``max_repeat_percent`` of them repeated.
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at least ``min_log_ratio``.

    Each row is scored independently on its full text, so duplicate rows get the same result and
    ids may be null. All metrics are zero for null or empty text. Empty input gives empty output.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items()),
            _mean_log_ratio(text, log_ratios).alias("log_ratio"),
        )

    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    failed = (n_words < min_words) | (100 * n_repeated > max_repeat_percent * n_words)
    flags = {
        "base_failed": failed,
        "kept": ~failed & (col("log_ratio") >= min_log_ratio),
    }
    return with_struct_fields(
        docs, evaluate_once(split_words(text), compute_metrics)
    ).withColumns(flags)


def _tokenize(text: Column) -> Column:
    """Split text into words and punctuation runs, since punctuation is a strong junk signal."""
    return split_words(regexp_replace(text, r"\p{Punct}+", " $0 "))


def _hash_bigram(first: Column, second: Column) -> Column:
    """Combine two token hashes. Equal tokens map to 0, so all repeats count as one feature."""
    return when(first == second, 0).otherwise(shiftleft(first, 1).bitwiseXOR(second))


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    ratio_lookup = nested_literal(list(log_ratios), "array<double>")
    buckets = lit(len(log_ratios))

    def add_log_ratio(acc: Column, feature: Column) -> Column:
        return acc + ratio_lookup[pmod(feature, buckets)]

    def compute_mean(unigrams: Column) -> Column:
        feature_arrays = (unigrams, neighbours(unigrams, _hash_bigram))
        total = sum(
            aggregate(features, lit(0.0), add_log_ratio) for features in feature_arrays
        )
        return total / greatest(2 * size(unigrams) - 1, lit(1))

    return evaluate_once(
        transform(_tokenize(text), lambda token: F.hash(token)), compute_mean
    )


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(items) - size(array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    window_hashes, width = hash_tokens(words), 1
    while width < REPEAT_WINDOW:
        window_hashes = hash_pairs(window_hashes, width)
        width = 2 * width

    def get_match_positions(first: Column, second: Column) -> Column:
        return when(first["hash"] == second["hash"], array(first["at"], second["at"]))

    def count_covered_words(hashes: Column) -> Column:
        indexed = transform(
            hashes, lambda x, pos: struct(x.alias("hash"), pos.alias("at"))
        )
        duplicate_starts = flatten(
            array_compact(neighbours(sort_array(indexed), get_match_positions))
        )
        length = covered_length(sort_array(duplicate_starts), REPEAT_WINDOW)
        return when(_count_duplicates(hashes) > 0, length).otherwise(0)

    return evaluate_once(window_hashes, count_covered_words)
