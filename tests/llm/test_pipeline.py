"""Test that each corpus pipeline stage is applied and clean documents pass through unchanged."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyhouse.llm.tables import SCHEMAS
from tests.compare import rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_text_rows,
    generate_words,
)

CLEAN_DOCS = make_text_rows(
    generate_words(seed, 200, vocabulary=50) for seed in range(40)
)
BENCHMARK_ITEM_WORDS = generate_words(100, 30)
ORIGINAL_WORDS = generate_words(101, 150, vocabulary=50)

# Synthetic defects: low-quality text, a near-duplicate, one duplicated passage,
# only duplicated passages, and benchmark contamination.
FAULTY_TEXTS = {
    50: " ### ".join(generate_words(102, 200, vocabulary=50)),
    51: " ".join(replace_words(CLEAN_DOCS[0][1].split(), [99], "")),
    52: " ".join(ORIGINAL_WORDS + CLEAN_DOCS[1][1].split()[:60]),
    53: " ".join(CLEAN_DOCS[2][1].split()[:60] + CLEAN_DOCS[3][1].split()[:60]),
    54: " ".join(
        generate_words(103, 150, vocabulary=50)
        + replace_words(BENCHMARK_ITEM_WORDS, [5, 15, 25], "")
    ),
}


def _make_document_rows(text_rows) -> list[tuple]:
    return [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in text_rows]


@pytest.fixture(scope="module")
def corpus_dir(table_of, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": _make_document_rows(
            [*CLEAN_DOCS, *FAULTY_TEXTS.items(), (60, None), (61, "too short")]
        ),
        "labels": [(doc_id, 1, 0) for doc_id, _ in CLEAN_DOCS[:30]]
        + [(50, 0, 0), (51, None, None)],
        "benchmark": make_text_rows([BENCHMARK_ITEM_WORDS]),
    }
    for name, table_rows in tables.items():
        table_of(table_rows, SCHEMAS[name]).write.parquet(
            str(directory / f"{name}.parquet")
        )
    return str(directory)


def test_only_clean_text_reaches_mixing_stage(spark, corpus_dir):
    expected = _make_document_rows([*CLEAN_DOCS, (52, " ".join(ORIGINAL_WORDS))])
    assert rows(corpus_pipeline.run(spark, corpus_dir)) == [
        (*row, 1) for row in expected
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, table_of, corpus_dir, name, stage
):
    edge_case_rows = [
        *_make_document_rows(
            [*CLEAN_DOCS, CLEAN_DOCS[0], *make_text_rows(EDGE_CASE_TEXTS, start=60)]
        ),
        (None,) * 5,
    ]
    docs_df = table_of(
        [*edge_case_rows, (None, " ".join(ORIGINAL_WORDS), None, "web", None)],
        SCHEMAS["documents"],
    )
    extra_columns = ("kept", "n_removed", "contaminated", "copies", "size")
    docs_df = docs_df.withColumns(dict.fromkeys(extra_columns, lit("mine")))

    result_df = stage(spark, docs_df, corpus_dir)
    assert result_df.drop("repetition").dtypes == docs_df.dtypes
    result_rows = result_df.collect()
    assert {text for _, text in CLEAN_DOCS} <= {row.text for row in result_rows}
    assert {row[column] for row in result_rows for column in extra_columns} == {"mine"}
    assert stage(spark, docs_df.filter("doc_id < 0"), corpus_dir).collect() == []
