"""Test SuperMinHash against its definition, and grouping against an all-pairs comparison."""

import random

import numpy as np
import pytest

from tallyhouse.llm import jobs, near_duplicates
from tallyhouse.llm.arrays import GOLDEN, mix_hash64
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyhouse.llm.superminhash import EMPTY_SLOT, rows_per_band, compute_signatures
from tests.compare import sort_rows, rows
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_text_rows,
    generate_words,
)


def _signature_without_early_exit(elements: np.ndarray, num_slots: int) -> list[int]:
    signature = [EMPTY_SLOT] * num_slots
    for element in elements.tolist():
        permutation = list(range(num_slots))
        states = np.array(
            [(element + rank * GOLDEN) % 2**64 for rank in range(num_slots)], np.uint64
        )
        for rank, bits in enumerate(mix_hash64(states).tolist()):
            swap_index = rank + ((bits >> 32) * (num_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | bits % 2**32
            )
    return signature


def test_early_exit_does_not_change_signatures():
    sizes = np.array([0, 1, 2, 15, 16, 0, 300])
    elements = mix_hash64(np.arange(sizes.sum()))
    element_sets = np.split(elements, np.cumsum(sizes)[:-1])
    expected = [
        _signature_without_early_exit(element_set, 16) for element_set in element_sets
    ]
    assert compute_signatures(elements, sizes, 16).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    num_trials, num_slots = 2000, 64
    universe = mix_hash64(np.arange(num_trials * 40)).reshape(num_trials, 40)
    left_signatures, right_signatures = (
        compute_signatures(subset.ravel(), np.full(num_trials, 30), num_slots)
        for subset in (universe[:, :30], universe[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / num_slots


def test_maximises_rows_per_band_within_false_negative_rate():
    assert [rows_per_band(128, threshold, 1e-6) for threshold in (0.8, 0.85, 1)] == [
        4,
        5,
        128,
    ]


def test_threshold_is_inclusive_and_grouping_is_transitive(table_of):
    words = generate_words(0, 102)
    texts = [
        words,
        words[:87],
        words[:60],
        words[:75],
        generate_words(1, 102),
        generate_words(1, 86),
    ]
    groups_df = find_near_duplicate_groups(
        table_of(make_text_rows(texts)), SimilarityConfig(3, 0.85)
    )
    assert [row[2] for row in rows(groups_df)] == [0, 0, 2, 0, 4, 5]


def test_handles_edge_case_texts_duplicate_rows_and_null_ids(table_of):
    docs = make_text_rows(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "É", "é", "a b", "b a", "a\nB "], start=-3
    )
    docs += [docs[3], docs[16], (None, "one"), (None, None), (2**63 - 1, "one")]
    expected = brute_force.near_duplicate_groups(docs, 5, 80)
    assert rows(find_near_duplicate_groups(table_of(docs))) == sort_rows(expected)


@pytest.mark.parametrize("block_weight", [25_000, 10**9])
def test_groups_many_candidates_above_and_below_threshold(
    table_of, as_if_large, block_weight
):
    rng = random.Random(0)
    base_words = generate_words(0, 120)
    texts = [
        replace_words(base_words, rng.sample(range(120), rng.choice([2, 3, 4])), n)
        for n in range(90)
    ]
    texts += [replace_words(text, [rng.randrange(120)], "twin") for text in texts[::4]]
    docs = make_text_rows(rng.sample(texts, len(texts)) + [base_words] * 50)
    expected = brute_force.near_duplicate_groups(docs, 5, 80)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 80
    config = SimilarityConfig(block_weight=block_weight)
    assert rows(find_near_duplicate_groups(table_of(docs), config)) == expected


@pytest.fixture
def seated(monkeypatch):
    """Record the number of text-to-cell assignments per block in each verification pass."""
    counts_per_pass = []
    original_links = near_duplicates._links

    def links_spy(assignments_df, config):
        counts_per_pass.append(
            assignments_df.groupBy("leader", "block").count().toPandas()["count"]
        )
        return original_links(assignments_df, config)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    return counts_per_pass


def test_pages_that_share_only_a_template_are_verified_in_one_pass(table_of, seated):
    pages = [generate_words(0, 140) + generate_words(n, 60) for n in range(1, 301)]
    docs = make_text_rows([*pages, *(page + ["again"] for page in pages[::10])])
    groups_df = find_near_duplicate_groups(
        table_of(docs), SimilarityConfig(block_weight=25_000)
    )
    assert rows(groups_df) == brute_force.near_duplicate_groups(docs, 5, 80)
    assert len(seated) == 1


def test_pages_that_are_mostly_template_are_verified_in_one_pass(table_of, seated):
    docs = make_text_rows(
        generate_words(0, 172) + generate_words(n, 28) for n in range(1, 301)
    )
    groups_df = find_near_duplicate_groups(
        table_of(docs), SimilarityConfig(block_weight=25_000)
    )
    assert rows(groups_df) == brute_force.near_duplicate_groups(docs, 5, 80)
    assert len(seated) == 1


def test_template_only_document_matches_pages_without_all_pairs_comparison(
    table_of, seated
):
    pages = [
        generate_words(0, 172) + generate_words(n, 28 + n % 20) for n in range(1, 301)
    ]
    docs = make_text_rows([*pages, generate_words(0, 172)])
    expected = brute_force.near_duplicate_groups(docs, 5, 80)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 100
    assert (
        rows(
            find_near_duplicate_groups(
                table_of(docs), SimilarityConfig(block_weight=25_000)
            )
        )
        == expected
    )
    leader_pass_counts, unmatched_pass_counts = seated
    assert unmatched_pass_counts.sum() <= leader_pass_counts.sum()


def test_flags_low_overlap_only_if_similarity_to_same_size_set_is_below_threshold(
    table_of,
):
    shingle_counts_df = table_of(
        [(80, 90), (80, 91), (500, 90)], "n_shared bigint, n_shingles bigint"
    )
    assert rows(
        shingle_counts_df.where(near_duplicates._has_low_overlap(SimilarityConfig()))
    ) == [(80, 91)]


def test_prunes_candidates_only_below_threshold(table_of, scratch):
    words_a = generate_words(0, 104)
    words_b = generate_words(1, 104)
    same_node_words = generate_words(2, 104)
    texts = [
        (0, words_a),
        (1, words_a[:84]),
        (2, words_b),
        (3, words_b[:83]),
        (4, same_node_words),
        (4, same_node_words[1:]),
    ]
    candidate_rows = [(node, len(words) - 4, " ".join(words)) for node, words in texts]
    candidates_df = table_of(
        candidate_rows, "node bigint, n_shingles bigint, text string"
    )
    remaining_df = near_duplicates._prune_candidates(
        candidates_df, SimilarityConfig(), scratch
    )
    assert rows(remaining_df.select("node")) == [(0,), (1,), (3,)]


def test_large_near_duplicate_group_requires_linear_work(table_of, seated):
    docs = make_text_rows(generate_words(0, 200) + [f"tail{n}"] for n in range(3000))
    deduplicated_df = drop_near_duplicates(
        table_of(docs), SimilarityConfig(block_weight=100_000)
    )
    assert rows(deduplicated_df) == docs[:1]
    assert sum(block_counts.sum() for block_counts in seated) < 3 * len(docs)
    assert max(block_counts.max() for block_counts in seated) < 150


def test_job_matches_brute_force_on_sample(spark, sample_dir, sample):
    expected = brute_force.near_duplicate_groups(
        sample("documents", "doc_id", "text"), 3, 85
    )
    assert rows(jobs.group_near_duplicates(spark, sample_dir)) == sorted(expected)
