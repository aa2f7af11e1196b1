"""Test the deduplication jobs against reference SQL that compares all windows and all pairs."""

import pytest

from tallyhouse.llm import jobs, plain_sql
from tests.compare import assert_matches_sql
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_text_rows,
    generate_words,
)

REFERENCE_SQL_BY_JOB = {
    jobs.cut_repeated_passages: plain_sql.TEXTS_WITHOUT_REPEATED_PASSAGES,
    jobs.group_near_duplicates: plain_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.fixture(scope="module")
def odd_dir(table_of, tmp_path_factory) -> str:
    words = generate_words(0, 120)
    variants = [
        words,
        words[:49],
        words[7:57],
        replace_words(words, [60], 1),
        generate_words(1, 9) + words,
    ]
    docs = make_text_rows([*EDGE_CASE_TEXTS, *variants, *EDGE_CASE_TEXTS], start=-3)
    source_dir = tmp_path_factory.mktemp("odd")
    docs_df = table_of([*docs, *docs[12:14], (None, " ".join(words))])
    docs_df.write.parquet(str(source_dir / "documents.parquet"))
    return str(source_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    source_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, source_dir), source_dir, REFERENCE_SQL_BY_JOB[job])
