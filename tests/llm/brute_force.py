"""Brute-force reference implementations of the text operators."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

from tests.brute_force import components


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def ascii_lowercase_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def windows(items: list, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def quality_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams := windows(tokens, 8))
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def without_repeats(docs: list[tuple], width: int) -> list[list[str]]:
    """Return each document's words, removing n-grams that occur in a document with a lower ID."""
    min_doc_ids = {}
    for doc_id, text in docs:
        for ngram in windows(words(text), width) if doc_id is not None else []:
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    deduplicated = []
    for doc_id, text in docs:
        ngrams = windows(words(text), width) if doc_id is not None else []
        starts = (i for i, ngram in enumerate(ngrams) if min_doc_ids[ngram] < doc_id)
        duplicate_positions = {start + n for start in starts for n in range(width)}
        deduplicated.append(
            [word for i, word in enumerate(words(text)) if i not in duplicate_positions]
        )
    return deduplicated


def near_duplicate_groups(
    docs: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for doc_id, text in docs:
        tokens = ascii_lowercase_words(text)
        shingle_sets.append(
            (
                doc_id,
                (
                    set(map(hash, windows(tokens, min(width, len(tokens)))))
                    if tokens
                    else set()
                ),
            )
        )

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        min_size, max_size = sorted(map(len, (left, right)))
        if not min_size or 100 * min_size < threshold_pct * max_size:
            return False
        return 100 * (overlap := len(left & right)) >= threshold_pct * (
            min_size + max_size - overlap
        )

    valid_docs = [row for row in shingle_sets if row[0] is not None]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(valid_docs, 2)
        if meets_jaccard_threshold(left, right)
    ]
    roots = {node: min_node for node, min_node, _ in components(edges)}
    return [
        (n, len(shingles), roots.get(n, n), roots.get(n, n) == n)
        for n, shingles in shingle_sets
    ]


def unigram_scores(train_texts: list, texts: list) -> list[tuple]:
    """Return each text's token count, known token count and add-one smoothed log10 probability."""

    def tokenize(text: str | None) -> list:
        return [*ascii_lowercase_words(text), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 1) / total) for token in tokens),
        )
        for tokens in map(tokenize, texts)
    ]


def allocate_by_water_filling(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, cap sources at ``max_epochs`` and redistribute the excess."""
    targets = {source: 0 for source in sizes if not weights.get(source)}
    while unallocated := [source for source in sizes if source not in targets]:
        level = Fraction(budget - sum(targets.values())) / sum(
            weights[s] for s in unallocated
        )
        capped = {
            s: cap
            for s in unallocated
            if level * weights[s] > (cap := max_epochs * sizes[s])
        }
        targets |= capped or {source: level * weights[source] for source in unallocated}
    return {source: float(target) for source, target in targets.items()}


def overlaps(
    text: str | None, item: str | None, window: int = 16, min_matches: int = 13
) -> bool:
    """Return whether any alignment diagonal has ``min_matches`` matching terms in one window."""
    doc_terms = extract_terms(text)
    item_terms = extract_terms(item)
    min_matches = min(min_matches, math.ceil(len(item_terms) * min_matches / window))
    diagonals = {}
    for doc_pos, term in enumerate(doc_terms if len(item_terms) > 1 else []):
        for item_pos in (
            n for n, item_term in enumerate(item_terms) if item_term == term
        ):
            diagonals.setdefault(doc_pos - item_pos, []).append(item_pos)
    return any(
        hits[-1] - hits[0] < window
        for d in diagonals.values()
        for hits in windows(d, min_matches)
    )


def dice_coefficient(left: str, right: str) -> float:
    a, b = (set(windows(extract_terms(text), 2)) for text in (left, right))
    return 2 * len(a & b) / (len(a) + len(b))
