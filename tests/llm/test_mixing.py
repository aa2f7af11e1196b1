"""Test water-filling against a brute-force reference, and sampled sizes against their targets."""

from collections import defaultdict

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.mixing import plan_mix, explode_copies, assign_round_robin_weights
from tests.compare import sort_rows, rows
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS

DOCS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def _assert_plan_meets_targets(plan_df, weights: dict, budget_ratio: float = 1) -> None:
    by_source = defaultdict(list)
    for row in plan_df.collect():
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    targets = brute_force.allocate_by_water_filling(
        sizes, weights, budget_ratio * sum(sizes.values()), 3
    )
    for source, source_rows in by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [targets[source]] * len(source_rows)
        )
        deviation = abs(sum(row.taken for row in source_rows) - targets[source])
        assert deviation <= max(row.size for row in source_rows) / 2 + 1e-6
        copy_counts = {row.copies for row in source_rows}
        assert max(copy_counts) <= 3 and max(copy_counts) - min(copy_counts) <= 1


@pytest.fixture(scope="module")
def uneven(table_of):
    counts = {"huge": 3000, "small": 150, "tiny": 4, None: 400, "unweighted": 50}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = [(n, source, "w " * (n % 17)) for n, source in enumerate(sources)]
    return table_of([*docs, (-1, "wordless", None)], DOCS_SCHEMA)


@pytest.mark.parametrize("share", [0.25, 1, 10])
def test_redistributes_excess_until_all_sources_are_within_cap(
    table_of, uneven, as_if_large, share
):
    weights = {"huge": 1, "small": 1, "tiny": 20, None: 2, "wordless": 5}
    weights_df = table_of(
        [*weights.items(), ("absent", 9), ("unweighted", None)], WEIGHTS_SCHEMA
    )
    _assert_plan_meets_targets(plan_mix(uneven, weights_df, share), weights, share)


def test_sampling_depends_on_seed_not_partitioning(uneven):
    weights_df = assign_round_robin_weights(uneven, [1])
    plan_df = plan_mix(uneven, weights_df)
    assert rows(plan_mix(uneven.repartition(7), weights_df)) == rows(plan_df)
    assert rows(plan_mix(uneven, weights_df, seed=1)) != rows(plan_df)
    expected = [
        (row.doc_id, n + 1) for row in plan_df.collect() for n in range(row.copies)
    ]
    assert rows(explode_copies(plan_df).select("doc_id", "repetition")) == sorted(
        expected
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(table_of):
    sources = ["", "B", "a", "～", "🎸", None]
    docs_df = table_of(
        [(1, source, "w") for source in reversed(sources * 2)], DOCS_SCHEMA
    )
    assert rows(assign_round_robin_weights(docs_df, [5, 2, 1])) == list(
        zip(sources, [5, 2, 1] * 2)
    )


def test_preserves_edge_case_texts_duplicate_rows_and_null_ids(table_of):
    docs = [(n % 5 or None, "only", text) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2
    plan_df = plan_mix(
        table_of(docs, DOCS_SCHEMA),
        table_of([("only", 1), ("only", 2)], WEIGHTS_SCHEMA),
    )
    expected_sizes = [
        (doc_id, len(brute_force.words(text))) for doc_id, _, text in docs
    ]
    assert rows(plan_df.select("doc_id", "taken")) == sort_rows(expected_sizes)


def test_job_meets_targets_on_sample(spark, sample_dir, sample):
    sources = sorted({source for (source,) in sample("documents", "source")})
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    _assert_plan_meets_targets(jobs.mix_sources(spark, sample_dir), weights)
