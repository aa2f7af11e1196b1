"""Test language identification on held-out documents and synthetic languages."""

import random

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.languages import fit_dictionaries, identify_languages
from tests.compare import rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_text_rows

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "north": ["kri", "sto", "vja", "mun"],
    "south": ["ελα", "πού", "σαν", "τος"],
}


def _generate_text(lang: str, length: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(length))


@pytest.fixture(scope="module")
def dictionaries(table_of):
    labelled_rows = [
        (lang, _generate_text(lang, 80, seed))
        for lang in SYLLABLES
        for seed in range(1, 60)
    ]
    invalid_rows = [(None, "unlabelled"), ("mute", None), ("digits", "123")]
    return fit_dictionaries(
        table_of(labelled_rows + invalid_rows, LABELLED_SCHEMA), dictionary_bytes=8000
    )


def test_dictionaries_are_bounded_samples_of_labelled_text(dictionaries):
    assert dictionaries.keys() == SYLLABLES.keys()
    assert all(4000 <= len(sample) <= 8001 for sample in dictionaries.values())


def test_duplicates_do_not_dominate_dictionary_sample(table_of):
    labelled_rows = [
        ("north", _generate_text("north", 20, seed))
        for seed in [0] * 5000 + list(range(100))
    ]
    (sample,) = fit_dictionaries(
        table_of(labelled_rows, LABELLED_SCHEMA), dictionary_bytes=4000
    ).values()
    assert len(sample) >= 2000


def test_rejects_too_many_languages(table_of):
    with pytest.raises(ValueError, match="more than 1"):
        fit_dictionaries(
            table_of([("a", "x"), ("b", "y")], LABELLED_SCHEMA), max_languages=1
        )


def test_prediction_uses_full_text(table_of, dictionaries):
    mixed_text = _generate_text("north", 1000) + " " + _generate_text("south", 20_000)
    docs_df = table_of(
        make_text_rows(
            [
                _generate_text("north", 10).upper(),
                _generate_text("south", 10),
                mixed_text,
            ]
        )
    )
    result_df = identify_languages(docs_df, dictionaries).select("doc_id", "language")
    assert rows(result_df) == [(0, "north"), (1, "south"), (2, "south")]


def test_tie_is_undetermined_with_first_language_as_closest(table_of, dictionaries):
    identical_dictionaries = dict.fromkeys("ba", dictionaries["north"])
    result_df = identify_languages(
        table_of([(None, _generate_text("north", 30))] * 2), identical_dictionaries
    )
    assert (
        rows(result_df.select("language", "closest", "margin"))
        == [("und", "a", 0.0)] * 2
    )


@pytest.mark.parametrize("known", [[], ["north"], ["north", "south"]])
def test_handles_edge_case_texts(table_of, dictionaries, known):
    result_df = identify_languages(
        table_of(make_text_rows(EDGE_CASE_TEXTS)),
        {lang: dictionaries[lang] for lang in known},
    )
    for row in result_df.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.closest in (known if has_letter and known else ["und"])
        assert 0 <= row.margin <= 1


def test_job_is_accurate_on_held_out_documents(spark, sample_dir, sample):
    labels = dict(sample("documents", "doc_id", "lang"))
    predictions = jobs.predict_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and sum(is_correct) >= 0.97 * len(is_correct) > 100
    )
