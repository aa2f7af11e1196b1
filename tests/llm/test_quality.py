"""Test quality metrics against a brute-force reference, and classification on held-out labels."""

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.quality import fit_log_ratios, assess_quality
from tallyhouse.llm.tables import read_table
from tests.compare import get_physical_plan, rows
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, make_text_rows, generate_words

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
NEUTRAL_WEIGHTS = [0.0]


def test_metrics_match_brute_force_on_edge_case_and_repetitive_texts(table_of):
    docs = make_text_rows(
        [
            *EDGE_CASE_TEXTS,
            *(generate_words(seed, 40 * seed, vocabulary=2) for seed in range(8)),
        ]
    )
    metrics_df = assess_quality(table_of(docs), NEUTRAL_WEIGHTS).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert rows(metrics_df) == [
        (doc_id, *brute_force.quality_metrics(text)) for doc_id, text in docs
    ]


def test_base_rules_at_boundary_values(table_of):
    repeated_words = generate_words(0, 15)
    texts = [
        generate_words(1, 19),
        generate_words(2, 20),
        repeated_words + generate_words(3, 70) + repeated_words,
    ]
    texts.append(repeated_words + generate_words(4, 69) + repeated_words)
    scored_df = assess_quality(table_of(make_text_rows(texts)), NEUTRAL_WEIGHTS)
    expected = [(0, True, False), (1, False, True), (2, False, True), (3, True, False)]
    assert rows(scored_df.select("doc_id", "base_failed", "kept")) == expected


def test_log_ratio_is_averaged_and_threshold_is_inclusive(table_of):
    docs_df = table_of(
        make_text_rows([generate_words(0, 30), generate_words(1, 3000), None])
    )
    at_threshold_df = assess_quality(docs_df, [-0.25] * 7).select("log_ratio", "kept")
    assert rows(at_threshold_df) == [(-0.25, True), (-0.25, True), (0.0, False)]
    assert assess_quality(docs_df, [-0.26]).filter("kept").isEmpty()


@pytest.mark.parametrize("trusted", [[], [(None,), (99,)], [(0,), (0,), (1,)]])
def test_log_ratios_are_zero_when_no_or_all_documents_are_trusted(table_of, trusted):
    docs_df = table_of(make_text_rows([generate_words(0, 50), generate_words(1, 50)]))
    assert (
        fit_log_ratios(docs_df, table_of(trusted, "doc_id bigint"), buckets=16)
        == [0.0] * 16
    )


def test_predictions_match_held_out_quality_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(
        docs_df, labels_df.filter("quality = 1 AND doc_id % 2 = 0")
    )
    held_out_df = assess_quality(docs_df, log_ratios).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    predictions_df = (
        held_out_df.filter("NOT base_failed").select("quality", "kept").distinct()
    )
    assert rows(predictions_df) == [(0, False), (1, True)]


def test_job_computes_sample_metrics_without_python_udfs_or_shuffles(
    spark, sample_dir, sample
):
    scored_df = jobs.judge_documents(spark, sample_dir)
    docs = sorted(sample("documents", "doc_id", "text"))
    expected = [(doc_id, *brute_force.quality_metrics(text)) for doc_id, text in docs]
    assert rows(scored_df.select("doc_id", *METRIC_COLUMNS)) == expected
    assert not any(
        node in get_physical_plan(scored_df) for node in ("Python", "Arrow", "Exchange")
    )
