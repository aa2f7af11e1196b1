"""Test spaced-seed matching against exhaustive diagonal search. Benchmark items are synthetic."""

import random
from itertools import combinations

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.decontamination import OverlapRule, flag_contamination
from tests.compare import sort_rows, rows
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_text_rows,
    generate_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def test_rejects_masks_that_can_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("######",))


def test_tolerates_three_substitutions_at_any_position_but_not_four(table_of):
    item = generate_words(0, 16)
    substitutions = [*combinations(range(16), 3), *combinations(range(16), 4)]
    docs = make_text_rows(
        generate_words(1, n % 3) + replace_words(item, positions, n)
        for n, positions in enumerate(substitutions)
    )
    flagged_df = flag_contamination(
        table_of(docs), table_of(make_text_rows([item]), ITEMS_SCHEMA)
    )
    expected = [(n, len(positions) == 3) for n, positions in enumerate(substitutions)]
    assert rows(flagged_df.select("doc_id", "contaminated")) == expected


def test_tolerance_scales_with_length_for_short_items(table_of):
    items = {
        length: [f"t{length}n{i}" for i in range(length)] for length in range(2, 16)
    }
    texts, expected = [], []
    for length, item in items.items():
        max_substitutions = 0 if length < 6 else 1 if length < 11 else 2
        for n_substitutions in range(max_substitutions + 2):
            for positions in combinations(range(length), n_substitutions):
                texts.append(
                    generate_words(1, len(texts) % 3)
                    + replace_words(item, positions, "")
                    + generate_words(2, n_substitutions)
                )
                expected.append(
                    [length] if n_substitutions <= max_substitutions else []
                )
    benchmark_df = table_of(make_text_rows(items.values(), start=2), ITEMS_SCHEMA)
    flagged_df = flag_contamination(table_of(make_text_rows(texts)), benchmark_df)
    assert rows(flagged_df.select("doc_id", "item_ids")) == list(enumerate(expected))


@pytest.mark.parametrize("seeds_per_pass", [10**6, 200])
def test_matches_brute_force_on_perturbed_excerpts(
    table_of, as_if_large, seeds_per_pass
):
    rng = random.Random(0)
    items = [
        generate_words(n, length, vocabulary=9)
        for n, length in enumerate([5, 8, 12, 13, 30, 60, 90])
    ]
    texts = []
    for n in range(300):
        excerpt = rng.choice(items)[rng.choice([0, 0, 4]) :][: rng.randrange(8, 40)]
        positions = (i for i in range(len(excerpt)) if rng.random() < 0.2 * (n % 3))
        texts.append(
            generate_words(100 + n, n % 7, vocabulary=9)
            + replace_words(excerpt, positions, n)
        )
    docs = make_text_rows(texts)
    benchmark = make_text_rows(items)
    expected = [
        (
            doc_id,
            [
                item_id
                for item_id, item in benchmark
                if brute_force.overlaps(text, item)
            ],
        )
        for doc_id, text in docs
    ]
    assert 50 < sum(bool(item_ids) for _, item_ids in expected) < 250
    items = table_of(benchmark, ITEMS_SCHEMA)
    flagged_df = flag_contamination(
        table_of(docs), items, seeds_per_pass=seeds_per_pass
    )
    assert rows(flagged_df.select("doc_id", "item_ids")) == expected


def test_handles_edge_cases_in_documents_and_benchmark(table_of):
    item = generate_words(0, 20)
    null_id_text = " ".join(generate_words(1, 20))
    quoted = "See: " + ",\n".join(replace_words(item, [9], "")).upper()
    benchmark = [
        *make_text_rows([item]) * 2,
        (1, None),
        (2, ""),
        (3, "one"),
        (None, null_id_text),
    ]
    docs = [
        *make_text_rows(EDGE_CASE_TEXTS),
        (3, quoted),
        (None, quoted),
        (None, quoted),
        (None, null_id_text),
    ]
    flagged_df = flag_contamination(table_of(docs), table_of(benchmark, ITEMS_SCHEMA))
    expected_by_text = {quoted: (True, [0], [*range(1, 10), *range(11, 21)])}
    expected_by_text[null_id_text] = (True, [], list(range(20)))
    assert rows(flagged_df) == sort_rows(
        (*doc, *expected_by_text.get(doc[1], (False, [], []))) for doc in docs
    )


def test_empty_benchmark_flags_no_documents(table_of):
    flagged_df = flag_contamination(
        table_of(make_text_rows([generate_words(0, 30)])), table_of([], ITEMS_SCHEMA)
    )
    assert rows(flagged_df.select("contaminated")) == [(False,)]


def test_job_flags_only_sample_documents_quoting_benchmark_items(
    spark, sample_dir, sample
):
    def extract_ngrams(text: str) -> set:
        return set(brute_force.windows(brute_force.extract_terms(text), 13))

    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for (text,) in sample("benchmark", "text"))
    )
    docs = sorted(sample("documents", "doc_id", "text"))
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in docs
    ]
    flagged_df = jobs.find_contamination(spark, sample_dir)
    assert rows(flagged_df.select("doc_id", "contaminated")) == expected
