"""Test licence detection against Dice coefficients for every template. Notices are synthetic."""

import random
import re
import textwrap

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.licence_texts import TEMPLATES
from tallyhouse.llm.licences import scan_licences
from tests.compare import get_physical_plan, rows
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_text_rows,
    generate_words,
)

LICENCE_TEXTS = [(name, text) for name, texts in TEMPLATES.items() for text in texts]


def test_detects_every_template_in_embedded_line_wrapped_comment(table_of):
    filler = " ".join(generate_words(0, 300))
    comments = (
        textwrap.indent(textwrap.fill(text, 60), "# ") for _, text in LICENCE_TEXTS
    )
    docs = make_text_rows(f"{filler}\n\n{comment}\n\n{filler}" for comment in comments)
    result_df = scan_licences(table_of(docs)).select("doc_id", "licence", "dice")
    assert rows(result_df) == [
        (n, name, 1.0) for n, (name, _) in enumerate(LICENCE_TEXTS)
    ]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_size_pruning_has_no_false_negatives(table_of, min_dice):
    rng, texts = random.Random(0), []
    for n in range(400):
        terms = brute_force.extract_terms(rng.choice(LICENCE_TEXTS)[1])
        terms = replace_words(
            terms, (i for i in range(len(terms)) if rng.random() < 0.04), n
        )
        n_removed, n_added = (int(len(terms) * rng.uniform(0, 0.4)) for _ in range(2))
        texts.append(terms[n_removed:] + generate_words(n, n_added))
    expected = []
    for doc_id, text in make_text_rows(texts):
        dice, name = max(
            (brute_force.dice_coefficient(text, template), name)
            for name, template in LICENCE_TEXTS
        )
        expected.append(
            (doc_id, name, dice) if dice >= min_dice else (doc_id, None, None)
        )
    result_df = scan_licences(table_of(make_text_rows(texts)), min_dice=min_dice)
    assert rows(result_df.select("doc_id", "licence", "dice")) == expected


def test_detects_multiple_notices_in_lines_and_sentences(table_of):
    text = "A tool. RELEASED under the MIT licence! Enjoy.\nLicensed under CC BY-NC 4.0"
    result_df = scan_licences(table_of([(None, text)] * 2)).select(
        "licence", "licences"
    )
    assert rows(result_df) == [("MIT", ["CC-BY-NC-4.0", "MIT"])] * 2


def test_edge_case_texts_and_incidental_mentions_do_not_match(table_of):
    docs_df = table_of(
        make_text_rows(
            [*EDGE_CASE_TEXTS, "He studied at MIT and lost his license there."]
        )
    )
    for templates in (TEMPLATES, {}, {"blank": ["", "one"]}):
        result_df = scan_licences(docs_df, templates).select(
            "licence", "dice", "licences"
        )
        assert rows(result_df) == [(None, None, [])] * (len(EDGE_CASE_TEXTS) + 1)


def test_job_detects_sample_licences_without_python_udfs_or_shuffles(
    spark, sample_dir, sample
):
    licence_by_keyword = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    result_df = jobs.find_licences(spark, sample_dir)
    licences = dict(result_df.select("doc_id", "licences").collect())
    notices = {text for _, text in LICENCE_TEXTS}
    for doc_id, text in sample("documents", "doc_id", "text"):
        mentioned = sorted(
            name for keyword, name in licence_by_keyword.items() if keyword in text
        )
        if (
            notices.intersection(text.split("\n"))
            or "icense" not in text
            and not mentioned
        ):
            assert licences[doc_id] == mentioned
    assert any(licences.values())
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )


def test_detects_multi_paragraph_header_in_source_file(table_of):
    template = max(TEMPLATES["BSD-3-Clause"], key=len)
    lines = re.sub(r"\s(?=\d\. |THIS SOFTWARE IS)", "\n\n", template).split("\n")
    code = "\n".join(f"value{n} = compute(value{n - 1})" for n in range(400))
    headers = [
        "\n".join(f"{prefix} {line}" for line in lines)
        for prefix in ("#", "//", " *", "--")
    ]
    texts = [f"{header}\n{code}" for header in [*headers, headers[0] + "\n#" * 50_000]]
    result_df = scan_licences(table_of(list(enumerate(texts))))
    assert [row.licences for row in result_df.collect()] == [["BSD-3-Clause"]] * len(
        texts
    )


def test_detects_multi_paragraph_licences_in_long_text(table_of):
    def format_as_paragraphs(name: str) -> str:
        return "\n\n".join(textwrap.wrap(max(TEMPLATES[name], key=len), 200))

    filler = "\n\n".join(" ".join(generate_words(seed, 100)) for seed in range(20))
    expected = [
        ["BSD-2-Clause"],
        ["BSD-3-Clause"],
        ["MIT"],
        ["Apache-2.0", "BSD-3-Clause"],
    ]
    texts = (
        "\n\n".join([filler, *map(format_as_paragraphs, names), filler])
        for names in expected
    )
    result_df = scan_licences(table_of(make_text_rows(texts))).select(
        "doc_id", "licences"
    )
    assert rows(result_df) == list(enumerate(expected))


def test_detects_multi_sentence_licences_in_single_long_line(table_of):
    bsd2, bsd3, mit = (
        max(TEMPLATES[n], key=len) for n in ("BSD-2-Clause", "BSD-3-Clause", "MIT")
    )
    interrupted = bsd3.replace(
        "THIS SOFTWARE IS", "Turn to the next page. THIS SOFTWARE IS"
    )
    notices_per_doc = [
        [bsd3],
        [bsd2],
        [bsd2, bsd3],
        [bsd3, bsd3],
        [mit, bsd3],
        [interrupted],
    ]
    filler = " ".join(" ".join(generate_words(seed, 15)) + "." for seed in range(40))
    texts = (
        " ".join([filler, *notices, filler]).split() for notices in notices_per_doc
    )
    result_df = scan_licences(table_of(make_text_rows(texts))).select(
        "doc_id", "licences", "dice"
    )
    assert rows(result_df) == [
        (0, ["BSD-3-Clause"], 1.0),
        (1, ["BSD-2-Clause"], 1.0),
        (2, ["BSD-2-Clause", "BSD-3-Clause"], 1.0),
        (3, ["BSD-3-Clause"], 1.0),
        (4, ["BSD-3-Clause", "MIT"], 1.0),
        (5, ["BSD-3-Clause"], brute_force.dice_coefficient(interrupted, bsd3)),
    ]
