"""Test the class-based language model's counts, probabilities and held-out performance."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import arrays, class_model, jobs, word_exchange
from tallyhouse.llm.class_model import fit_class_model, score_texts
from tallyhouse.llm.exchange import (
    find_best_classes,
    count_class_bigrams,
    exchange_classes,
    may_gain,
    may_move,
)
from tallyhouse.llm.packing import packed, unpacked
from tests.compare import assert_close, sort_rows, rows
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, make_text_rows, generate_words

BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score")
WORD_CLASSES = (
    ["the", "a", "this"],
    ["cat", "dog", "fox", "hen"],
    ["runs", "sleeps", "eats"],
)


def _log_likelihood(
    bigrams: np.ndarray, assignments: np.ndarray, n_classes: int
) -> float:
    class_bigrams = count_class_bigrams(bigrams, assignments, n_classes)
    totals = class_bigrams.sum(axis=0)
    return (class_bigrams * np.log(class_bigrams.clip(1))).sum() - 2 * (
        totals * np.log(totals.clip(1))
    ).sum()


def test_exchange_converges_to_local_optimum():
    units = np.random.default_rng(0).zipf(1.4, 3000) % 14
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (np.roll(units, 1), units), 1)
    assignments = exchange_classes(bigrams, 5, min_gain=1e-12)
    best_score = _log_likelihood(bigrams, assignments, 5)
    for unit in range(1, 14):
        for class_id in range(1, 5):
            candidate = np.where(np.arange(14) == unit, class_id, assignments)
            assert _log_likelihood(bigrams, candidate, 5) <= best_score + 1e-6


def test_learns_part_of_speech_classes_and_word_order(table_of):
    rng = random.Random(0)
    sentences = make_text_rows(
        [rng.choice(word_class) for word_class in WORD_CLASSES] for _ in range(600)
    )
    model = fit_class_model(table_of(sentences), classes=4)
    scored_df = score_texts(table_of([(1, "The fox EATS"), (2, "eats fox the")]), model)
    (_, in_order_score), (_, reversed_score) = rows(scored_df.select("doc_id", "score"))
    assert 10**in_order_score == pytest.approx(1 / 36, rel=0.25)
    assert reversed_score < in_order_score - 8


def test_best_classes_match_brute_force():
    rng = np.random.default_rng(0)
    units = rng.zipf(1.4, 2000) % 40
    bigrams = np.zeros((40, 40))
    np.add.at(bigrams, (np.roll(units, 1), units), 1)
    assignments = np.append(0, rng.integers(1, 6, 39))
    contexts = np.stack((bigrams.T, bigrams), axis=1) @ np.eye(6)[assignments]
    class_bigrams = count_class_bigrams(bigrams, assignments, 6)
    best_classes = find_best_classes(
        class_bigrams, contexts[1:], bigrams.diagonal()[1:], assignments[1:]
    )
    for unit, best_class in enumerate(best_classes, 1):
        candidates = (
            np.where(np.arange(40) == unit, class_id, assignments)
            for class_id in range(1, 6)
        )
        assert best_class == 1 + np.argmax(
            [_log_likelihood(bigrams, candidate, 6) for candidate in candidates]
        )


@pytest.mark.parametrize("head_words", [4, 1000])
def test_clusters_rare_words_with_similar_spelling_by_context(
    table_of, monkeypatch, head_words
):
    monkeypatch.setattr(class_model, "TOKENS_PER_SHARD", 200)
    texts = [text for n in range(40) for text in (f"the x{n}nzz", f"we x{n}vzz it")] * 2
    model = fit_class_model(
        table_of(make_text_rows(texts)), 6, word_units=4, head_words=head_words
    )
    scored_df = score_texts(table_of([(1, "the x7nzz"), (2, "the x7vzz")]), model)
    (_, in_context_score), (_, out_of_context_score) = rows(
        scored_df.select("doc_id", "score")
    )
    assert 10**in_context_score == pytest.approx(1 / 80, rel=0.25)
    assert out_of_context_score < in_context_score - 3


def test_may_move_prunes_stable_words_without_false_negatives():
    rng = np.random.default_rng(0)
    assignments = np.append(0, np.tile([1, 2, 3], 300))
    units = 1 + 3 * rng.integers(0, 300, 4500) + np.arange(4500) % 3
    assignments[1:91] = rng.integers(1, 4, 90)
    words, counts = np.unique(units, return_counts=True)
    neighbour_classes = np.stack(
        (assignments[np.roll(units, 1)], 4 + assignments[np.roll(units, -1)]), axis=1
    )
    class_bigrams = np.zeros((4, 4))
    contexts = np.zeros((901, 8))
    np.add.at(class_bigrams, (neighbour_classes[:, 0], assignments[units]), 1)
    np.add.at(contexts, (units[:, None], neighbour_classes), 1)
    old_classes = assignments[words]
    is_candidate = may_move(
        class_bigrams, neighbour_classes[np.argsort(units)].ravel(), counts, old_classes
    )
    is_reassigned = (
        find_best_classes(
            class_bigrams,
            contexts[words].reshape(-1, 2, 4),
            0 * old_classes,
            old_classes,
        )
        != old_classes
    )
    assert (
        is_reassigned.any()
        and is_candidate[is_reassigned].all()
        and is_candidate.mean() < 0.25
    )


def test_class_counts_stay_exact_with_checkpoints_and_multiple_shards_per_task(
    spark, table_of, monkeypatch
):
    docs_df = table_of(
        make_text_rows(generate_words(seed, 99, 12) for seed in range(20))
    )
    n_shards = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(class_model, "TOKENS_PER_SHARD", 2000 // n_shards)
    monkeypatch.setattr(word_exchange, "TURNS_PER_CHECKPOINT", 1)
    model = fit_class_model(docs_df, 4, word_units=1, spelling_units=1)
    expected_masses = np.array([model.n_texts + 2, 1, 1, 1])
    for _, count, class_id in model.word_counts.collect():
        expected_masses[class_id] += count + 1
    assert model.masses.tolist() == expected_masses.tolist()


def test_conflicting_shard_updates_need_no_extra_turns(table_of, monkeypatch):
    original_moved = word_exchange._moved

    def assert_two_turns(pairs, sweep, turn, turns, *args):
        assert turns == 2
        return original_moved(pairs, sweep, turn, turns, *args)

    monkeypatch.setattr(word_exchange, "_moved", assert_two_turns)
    monkeypatch.setattr(class_model, "TOKENS_PER_SHARD", 200)
    texts = [generate_words(seed, 99, 17) for seed in range(20)]
    model = fit_class_model(
        table_of(make_text_rows(texts)), 5, word_units=0, spelling_units=1
    )

    assignments = {
        word_hash: class_id for word_hash, _, class_id in model.word_counts.collect()
    }
    tokenized = arrays.TokenizedTexts(pa.array(map(" ".join, texts)))
    classes = [assignments[word_hash] for word_hash in tokenized.hashes.view(np.int64)]
    token_classes = np.insert(classes, tokenized.bounds[1:], 0)
    expected_bigrams = np.zeros((5, 5))
    np.add.at(expected_bigrams, (np.roll(token_classes, 1), token_classes), 1)
    assert (
        model.transitions.tolist()
        == class_model._smooth_transitions(expected_bigrams).tolist()
    )


def test_training_reads_each_text_once(spark, table_of):
    docs_df = table_of(make_text_rows(["a b c", "b c", None, "c a"]))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    model = fit_class_model(docs_df.mapInArrow(count_rows, docs_df.schema), classes=2)
    assert (rows_read.value, model.n_texts, model.n_tokens) == (4, 4, 11)


@pytest.mark.parametrize("seed", range(5))
def test_may_gain_prunes_stable_frequent_words_without_false_negatives(seed):
    rng = np.random.default_rng(seed)
    units = 1 + 3 * (rng.zipf(1.2, 30_000) % 100) + np.arange(30_000) % 3
    units = np.repeat(
        units, 1 + (rng.random(30_000) < 0.02) * rng.integers(1, 9, 30_000)
    )
    bigrams = np.zeros((301, 301))
    np.add.at(bigrams, (np.roll(units, 1), units), 1)
    assignments = np.append(0, np.tile([1, 2, 3], 100))
    assignments[-30:] = rng.integers(1, 4, 30)
    contexts = (np.stack((bigrams.T, bigrams), axis=1) @ np.eye(4)[assignments])[1:]
    class_bigrams = count_class_bigrams(bigrams, assignments, 4)
    self_loops = bigrams.diagonal()[1:]
    old_classes = assignments[1:]
    is_candidate = may_gain(class_bigrams, contexts, self_loops, old_classes)
    is_reassigned = (
        find_best_classes(class_bigrams, contexts, self_loops, old_classes)
        != old_classes
    )
    assert (
        is_reassigned.any()
        and is_candidate[is_reassigned].all()
        and is_candidate.mean() < 0.25
    )


@pytest.mark.parametrize(
    "extreme", [0, 255, 256, 2**16, 2**24, 2**32, 2**63 - 1, -1, -(2**63)]
)
def test_packing_round_trips_integers_of_any_width(extreme):
    for values in ([], [extreme, 0, extreme // 3]):
        assert unpacked(packed(np.array(values, np.int64))).tolist() == values


def test_transitions_and_emissions_each_sum_to_one(table_of):
    model = fit_class_model(
        table_of(make_text_rows([generate_words(0, 2000, 300)])),
        classes=6,
        word_units=20,
    )
    assert model.transitions.sum(axis=1) == pytest.approx(1) and model.transitions.all()
    assert model.masses.sum() == model.n_tokens + model.n_types + 6


def test_score_matches_manual_calculation(table_of):
    model = fit_class_model(table_of([(1, "a a b")]), classes=2)
    p_start = (1 + 4 / 6) / 2
    p_stay = (2 + 2 * 4 / 6) / 5
    p_stop = (1 + 2 * 2 / 6) / 5
    p_known, p_unknown, p_end = 3 / 6, 1 / 6, 2 / 3
    (row,) = score_texts(table_of([(1, "a z")]), model).collect()
    assert 10**row.score == pytest.approx(
        p_start * p_known * p_stay * p_unknown * p_stop * p_end
    )
    assert row.perplexity == pytest.approx(10 ** (-row.score / 3))


def test_head_word_lookup_and_join_give_same_scores_on_edge_cases(
    table_of, as_if_large, monkeypatch
):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 1000)
    docs = make_text_rows(
        [*EDGE_CASE_TEXTS, *(generate_words(seed, 200, 150) for seed in range(20))]
    )
    docs += [docs[20], (None, "one w1"), (None, "unseen " * 5000)]
    train_docs = docs[:-1:2]
    baseline = brute_force.unigram_scores(
        [text for _, text in train_docs], [text for _, text in docs]
    )
    expected = sort_rows(
        (doc_id, *metrics) for (doc_id, _), metrics in zip(docs, baseline)
    )
    scores = []
    for head_words in (8, 10_000):
        model = fit_class_model(
            table_of(train_docs), 4, word_units=8, head_words=head_words
        )
        scored_df = score_texts(table_of(docs), model)
        assert_close(rows(scored_df.select(*BASE_COLUMNS)), expected)
        scores.append(rows(scored_df.select("doc_id", "n_tokens", "score")))
    assert_close(*scores)


def test_empty_training_set_leaves_all_tokens_unknown(table_of):
    scored_df = score_texts(
        table_of([(1, "a b"), (2, None)]), fit_class_model(table_of([]))
    )
    assert rows(scored_df.select(*BASE_COLUMNS)) == [(1, 3, 0, 0.0), (2, 1, 0, 0.0)]
    assert all(-100 < row.score < 0 for row in scored_df.collect())


def test_job_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir, sample
):
    docs = sorted(sample("documents", "doc_id", "text"))
    train_texts = [
        text for doc_id, text in docs if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    baseline = brute_force.unigram_scores(train_texts, [text for _, text in docs])
    scored_df = jobs.score_documents(spark, sample_dir)
    assert_close(
        rows(scored_df.select(*BASE_COLUMNS)),
        [(doc[0], *row) for doc, row in zip(docs, baseline)],
    )
    held_out = scored_df.filter("held_out").collect()
    n_train_tokens = sum(len(brute_force.words(text)) + 1 for text in train_texts)
    assert {row.train_tokens for row in held_out} == {n_train_tokens}
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
