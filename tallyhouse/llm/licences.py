"""Licence detection using the Dice coefficient between the word bigrams of texts and templates.

Sets of ``a`` and ``b`` bigrams cannot score above ``2 * min(a, b) / (a + b)``. This upper bound is
used for pruning twice: a template is a candidate only if the whole document contains enough of its
bigrams, and is compared with a passage only if their sizes are close enough. The scan is a single
projection, with no shuffle and no Python on the executors.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_union,
    arrays_overlap,
    ceil,
    col,
    concat,
    exists,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tallyhouse.functions.columns import nested_literal, evaluate_once
from tallyhouse.llm.columns import (
    extract_matches,
    hash_pairs,
    hash_terms,
    text_or_empty,
    with_struct_fields,
)
from tallyhouse.llm.licence_texts import TEMPLATES

# Delimiters for splitting text into paragraphs (including within comments), lines and sentences.
PARAGRAPH_BREAK = r"\n[ \t\r]*\n"
SENTENCE_BREAK = r"\n|(?<=[.!?])\s"
PASSAGE_BREAKS = (PARAGRAPH_BREAK, r"\n[ \t\r#*/;-]*\n", r"\n", SENTENCE_BREAK)

# Consecutive comment lines. The possessive quantifier avoids a stack overflow on long blocks.
COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*[#*/;-].*\R?)++"

MATCHES_TYPE = "array<struct<dice: double, licence: string>>"
RUN_STATE_TYPE = (
    "struct<bigrams: array<bigint>, last_term: array<bigint>, stop: int, "
    "best: struct<match: struct<dice: double, licence: string>, start: int, stop: int>>"
)


def scan_licences(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Detect the licences whose wording appears in each ``text``.

    The whole text and each of its comments, paragraphs, lines and sentences is matched to the most
    similar template, if the score is at least ``min_dice``. So is each run of paragraphs that
    resemble one template, and the best run of sentences starting at each sentence.
    Case, punctuation, whitespace and the spelling of "licence" are ignored.
    Adds ``licence`` and ``dice`` for the best match (null if none; ties go to the name that sorts
    last) and the sorted ``licences`` of all matches, replacing existing columns with those names.

    Each row is scored independently on its full text, so duplicate rows get the same result and
    other columns may be null. Null, empty and one-word texts match nothing. Empty input returns no
    rows.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1.")
    prepared = _prepare_templates(docs.sparkSession, templates)
    template_array = nested_literal(
        prepared, "array<struct<licence: string, bigrams: array<bigint>>>"
    )
    vocabulary = sorted(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )

    def dice_score(overlap: Column, left_size: Column, right_size: Column) -> Column:
        return try_divide(2 * overlap, left_size + right_size)

    def find_candidates(doc_bigrams: Column) -> Column:
        def could_match(template: Column) -> Column:
            def meets_threshold(overlap: Column) -> Column:
                return (
                    dice_score(overlap, overlap, size(template["bigrams"])) >= min_dice
                )

            overlap = size(array_intersect(template["bigrams"], doc_bigrams))
            return meets_threshold(size(doc_bigrams)) & evaluate_once(
                overlap, meets_threshold
            )

        return F.filter(template_array, could_match)

    def find_best_match(bigrams: Column, candidates: Column) -> Column:
        def score_template(template: Column) -> Column:
            sizes = size(bigrams), size(template["bigrams"])
            score = dice_score(
                size(array_intersect(bigrams, template["bigrams"])), *sizes
            )
            match = struct(score.alias("dice"), template["licence"].alias("licence"))
            return when(dice_score(least(*sizes), *sizes) >= min_dice, match)

        return array_max(transform(candidates, score_template))

    def find_all_matches(candidates: Column) -> Column:
        def match_passage(passage: Column) -> Column:
            return evaluate_once(
                _distinct_bigrams(passage),
                lambda bigrams: find_best_match(bigrams, candidates),
            )

        segments = (split(text_or_empty(), pattern) for pattern in PASSAGE_BREAKS)
        comments = extract_matches(text_or_empty(), COMMENT_BLOCK_PATTERN)
        runs = _find_paragraph_runs(text_or_empty(), candidates)
        passages = array_distinct(
            concat(array(text_or_empty()), comments, runs, *segments)
        )
        matches = F.filter(
            transform(passages, match_passage), lambda match: match["dice"] >= min_dice
        )
        matches = concat(
            matches,
            _match_sentence_runs(
                text_or_empty(), candidates, find_best_match, min_dice
            ),
        )
        return when(size(candidates) > 0, matches).otherwise(array().cast(MATCHES_TYPE))

    def summarise_matches(matches: Column) -> Column:
        best = array_max(matches)
        names = sort_array(array_distinct(matches["licence"]))
        fields = {"licence": best["licence"], "dice": best["dice"], "licences": names}
        return struct(*(value.alias(name) for name, value in fields.items()))

    known_bigrams = F.filter(
        _bigram_sequence(text_or_empty()), lambda bigram: bigram.isin(vocabulary)
    )
    candidate_templates = evaluate_once(array_distinct(known_bigrams), find_candidates)
    return with_struct_fields(
        docs,
        evaluate_once(
            evaluate_once(candidate_templates, find_all_matches), summarise_matches
        ),
    )


def _find_paragraph_runs(text: Column, templates: Column) -> Column:
    """For each template, find runs of paragraphs that share at least half their bigrams with it."""
    separator = "\n\n"

    def attach_bigrams(paragraph: Column) -> Column:
        return struct(
            paragraph.alias("text"), _distinct_bigrams(paragraph).alias("bigrams")
        )

    def find_template_runs(paragraphs: Column, template: Column) -> Column:
        def text_or_separator(paragraph: Column) -> Column:
            bigrams = paragraph["bigrams"]
            is_similar = 2 * size(
                array_intersect(bigrams, template["bigrams"])
            ) >= size(bigrams)
            return when(is_similar, paragraph["text"]).otherwise(separator)

        return split(
            array_join(transform(paragraphs, text_or_separator), " "), separator
        )

    def find_all_runs(paragraphs: Column) -> Column:
        return flatten(
            transform(
                templates, lambda template: find_template_runs(paragraphs, template)
            )
        )

    return evaluate_once(
        transform(split(text, PARAGRAPH_BREAK), attach_bigrams), find_all_runs
    )


def _match_sentence_runs(
    text: Column,
    templates: Column,
    find_best_match: Callable[[Column, Column], Column],
    min_dice: float,
) -> Column:
    """Return the matches for the best run of consecutive sentences starting at each sentence.

    A run is extended until its bigram or sentence count exceeds the maximum number of bigrams in a
    match. A run that lies mostly inside a higher-scoring run is discarded as a spurious match.
    """
    max_template_size = array_max(
        transform(templates["bigrams"], lambda bigrams: size(bigrams))
    )
    max_bigrams = ceil(max_template_size * (2 - min_dice) / min_dice)

    def find_best_run(sentences: Column, start: Column) -> Column:
        def extend_run(state: Column, terms: Column) -> Column:
            def update_state(bigrams: Column) -> Column:
                match = find_best_match(bigrams, templates)
                stop = state["stop"] + 1
                current_run = struct(
                    match.alias("match"), start.alias("start"), stop.alias("stop")
                )
                fields = (
                    bigrams,
                    F.slice(terms, -1, 1),
                    stop,
                    greatest(state["best"], current_run),
                )
                return struct(*fields).cast(RUN_STATE_TYPE)

            merged_bigrams = array_union(
                state["bigrams"], hash_pairs(concat(state["last_term"], terms))
            )
            return when(size(state["bigrams"]) > max_bigrams, state).otherwise(
                evaluate_once(merged_bigrams, update_state)
            )

        initial_state = struct(array(), array(), start, lit(None)).cast(RUN_STATE_TYPE)
        lookahead = F.slice(
            sentences, start + 1, least(max_bigrams + 1, size(sentences)).cast("int")
        )
        leading_bigrams = hash_pairs(flatten(F.slice(sentences, start + 1, 2)))
        can_start_run = arrays_overlap(leading_bigrams, flatten(templates["bigrams"]))
        return when(
            can_start_run, aggregate(lookahead, initial_state, extend_run)["best"]
        )

    def find_matching_runs(sentences: Column) -> Column:
        runs = transform(sentences, lambda _, start: find_best_run(sentences, start))
        return F.filter(runs, lambda run: run["match"]["dice"] >= min_dice)

    def suppress_overlaps(runs: Column) -> Column:
        def suppresses(other: Column, run: Column) -> Column:
            overlap = least(run["stop"], other["stop"]) - greatest(
                run["start"], other["start"]
            )
            is_better = other["match"]["dice"] > run["match"]["dice"]
            return is_better & (2 * overlap >= run["stop"] - run["start"])

        def should_keep(run: Column) -> Column:
            is_multi_sentence = run["stop"] - run["start"] > 1
            return is_multi_sentence & ~exists(
                runs, lambda other: suppresses(other, run)
            )

        return F.filter(runs, should_keep)["match"]

    sentences = transform(split(text, SENTENCE_BREAK), _hash_normalised_terms)
    return evaluate_once(
        evaluate_once(
            F.filter(sentences, lambda terms: size(terms) > 0), find_matching_runs
        ),
        suppress_overlaps,
    )


def _hash_normalised_terms(text: Column) -> Column:
    return hash_terms(regexp_replace(text, "(?i)licenc", "licens"))


def _bigram_sequence(text: Column) -> Column:
    return hash_pairs(_hash_normalised_terms(text))


def _distinct_bigrams(text: Column) -> Column:
    return array_distinct(_bigram_sequence(text))


def _prepare_templates(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> list[dict]:
    """Compute each template's bigrams with the same expression that is used for documents."""
    records = [
        {"licence": name, "text": text}
        for name in templates
        for text in templates[name]
    ]
    exploded = inline(
        nested_literal(records, "array<struct<licence: string, text: string>>")
    )
    templates_df = spark.range(1, numPartitions=1).select(exploded)
    rows = templates_df.select(
        "licence", _distinct_bigrams(col("text")).alias("bigrams")
    ).collect()
    return [row.asDict() for row in rows]
