"""Test repeated-passage removal against a brute-force reference that compares every window."""

import hashlib
import random

import pytest

from tallyhouse.llm import arrays, jobs
from tallyhouse.llm.substrings import (
    PERFECT_PERIODS,
    difference_cover,
    remove_repeated_passages,
)
from tests.compare import sort_rows, rows
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, make_text_rows, generate_words


def _assert_matches_brute_force(table_of, docs, window):
    result_rows = remove_repeated_passages(table_of(docs), window).collect()
    actual = [
        (row.doc_id, brute_force.words(row.text), row.n_removed) for row in result_rows
    ]
    expected = [
        (doc_id, remaining_words, len(brute_force.words(text)) - len(remaining_words))
        for (doc_id, text), remaining_words in zip(
            docs, brute_force.without_repeats(docs, window)
        )
    ]
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize(("size", "period"), list(enumerate(PERFECT_PERIODS, start=1)))
def test_difference_cover_generates_every_residue(size, period):
    cover = difference_cover(period)
    assert len(cover) == size
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_single_window_passage_at_every_offset_pair(table_of):
    texts = []
    for first_offset in range(31):
        passage = generate_words(first_offset, 50)
        texts.append(generate_words(100 + first_offset, first_offset) + passage)
        texts += [
            [f"{first_offset}-{second_offset}"] * second_offset + passage
            for second_offset in range(31)
        ]
        texts.append([f"short{first_offset}", *passage[1:], "too"])
    _assert_matches_brute_force(table_of, make_text_rows(texts), 50)


@pytest.mark.parametrize("window", [1, 5, 12])
def test_matches_brute_force_on_heavily_overlapping_texts(
    table_of, as_if_large, monkeypatch, window
):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 500)
    docs = make_text_rows(
        (generate_words(seed, seed, vocabulary=2) for seed in range(90)), start=-40
    )
    _assert_matches_brute_force(
        table_of, random.Random(0).sample(docs, len(docs)), window
    )


def test_handles_edge_case_texts_duplicate_rows_null_ids_and_high_frequency_passage(
    table_of,
):
    common_words = generate_words(0, 70)
    rare_text = " ".join(generate_words(1, 60))
    docs = make_text_rows(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *(generate_words(n, n % 40) + common_words for n in range(2, 300)),
        ]
    )
    docs += [
        docs[30],
        (None, rare_text),
        (None, " ".join(common_words)),
        (2**63 - 1, rare_text),
        (2**63 - 1, rare_text),
    ]
    _assert_matches_brute_force(
        table_of, [*docs, (31, " ".join(generate_words(999, 120)))], 50
    )


def test_reports_removed_spans_and_preserves_remaining_whitespace(table_of):
    docs = [
        (1, "a b c"),
        (2, " x\ty\na  b c z\n\né a b c\n"),
        (3, "a\nb\nc a b c"),
        (4, None),
    ]
    assert rows(remove_repeated_passages(table_of(docs), window=3)) == [
        (1, "a b c", 0, []),
        (2, " x\ty\nz\n\né", 6, [(2, 5), (7, 10)]),
        (3, "", 6, [(0, 6)]),
        (4, None, 0, []),
    ]


def test_job_matches_brute_force_on_sample(spark, sample_dir, sample):
    docs = sorted(sample("documents", "doc_id", "text"))
    expected = []
    for (doc_id, text), remaining_words in zip(
        docs, brute_force.without_repeats(docs, 50)
    ):
        word_count = len(brute_force.words(text))
        digest = hashlib.sha256(" ".join(remaining_words).encode())
        expected.append(
            (doc_id, word_count, word_count - len(remaining_words), digest.hexdigest())
        )
    assert rows(jobs.cut_repeated_passages(spark, sample_dir)) == expected
