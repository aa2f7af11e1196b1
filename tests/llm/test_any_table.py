"""Test that every operator handles empty input and collisions with its internal column names."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tallyhouse import llm
from tallyhouse.llm.class_model import fit_class_model, score_texts
from tallyhouse.llm.decontamination import flag_contamination
from tallyhouse.llm.jobs import normalise_and_report_pages
from tallyhouse.llm.languages import fit_dictionaries, identify_languages
from tallyhouse.llm.licences import scan_licences
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.mixing import plan_mix, explode_copies, assign_round_robin_weights
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.quality import fit_log_ratios, assess_quality
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.warc import write_archives
from tallyhouse.sources.scratch import ScratchSpace
from tests.compare import rows
from tests.llm.made_up import make_text_rows, generate_words

SCHEMA = (
    "doc_id bigint, page_id bigint, item_id bigint, text string, html string, "
    "lang string, source string, url string"
)
OPERATORS = {
    "mixing": lambda df: explode_copies(
        plan_mix(df, assign_round_robin_weights(df, [2, 1]))
    ),
    "quality": lambda df: assess_quality(
        df, fit_log_ratios(df, df.filter("doc_id = 0"), buckets=64)
    ),
    "archives": lambda df: normalise_and_report_pages(
        write_archives(df, ScratchSpace(df.sparkSession).new_path("w"))
    ),
    "languages": lambda df: identify_languages(df, fit_dictionaries(df)),
    "scoring": lambda df: score_texts(df, fit_class_model(df, classes=3)).drop(
        "perplexity"
    ),
    "licences": scan_licences,
    "decontamination": lambda df: flag_contamination(df, df.filter("doc_id = 0")),
    "passages": remove_repeated_passages,
    "near duplicates": drop_near_duplicates,
    "main text": extract_main_text,
}
parametrize_operators = pytest.mark.parametrize(
    "operator", OPERATORS.values(), ids=OPERATORS
)


def _find_internal_column_names() -> set[str]:
    code = "".join(path.read_text() for path in Path(llm.__file__).parent.glob("*.py"))
    temp_cols = {f"_{stem}_0" for stem in re.findall(r'spare_name\(\w+, "(\w+)"', code)}
    return {
        *re.findall(r'"([a-z_]+)"', code),
        *temp_cols,
        "_salt",
        "_bucket",
        "_ways",
        "dotted.name",
    }


@parametrize_operators
def test_empty_input_returns_no_rows(table_of, operator):
    assert operator(table_of([], SCHEMA)).collect() == []


@parametrize_operators
def test_extra_columns_are_unchanged_and_do_not_affect_results(
    table_of, as_if_large, operator
):
    texts = make_text_rows(
        [
            generate_words(0, 80),
            generate_words(0, 79),
            generate_words(1, 30) + generate_words(0, 60),
            generate_words(2, 80),
        ]
    )
    records = [
        (n, n, n, text, f"<main>{text}", "ab"[n % 2], "st"[n % 2], "u")
        for n, text in texts
    ]
    base_df = table_of([*records, (None,) * 8], SCHEMA)
    extra_cols = sorted(_find_internal_column_names().difference(base_df.columns))
    wide_df = base_df.select(
        "*", *(lit("mine").alias(name.upper()) for name in extra_cols)
    )

    expected_df = operator(base_df)
    actual_df = operator(wide_df)
    assert rows(actual_df.select(*expected_df.columns)) == rows(expected_df)
    passthrough_df = actual_df.drop(*expected_df.columns)
    if "source" in expected_df.columns:
        assert len(passthrough_df.columns) == len(
            set(extra_cols).difference(expected_df.columns)
        )
    assert {value for row in passthrough_df.collect() for value in row} <= {"mine"}
