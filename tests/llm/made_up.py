"""Synthetic test texts. None of the prose, junk text or benchmark items is real data."""

import random

# Common operator edge cases: null or blank text, unusual whitespace, ties and very long input.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "no break here\x1cor\x85here",
    "nul\x00 nul nul\x00\x00",
    "Éclair éclair 🎸 漢字 İstanbul",
    "12345 ### $$$",
    "same line\nsame line\n \n \nsame line\r\n",
    "w" * 300_000,
    "again " * 20_000,
]


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate a reproducible random word sequence that varies by seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def replace_words(words: list[str], positions, tag: object) -> list[str]:
    """Return ``words`` with those at ``positions`` replaced by placeholders unique to ``tag``."""
    positions = set(positions)
    return [f"x{tag}y{i}" if i in positions else word for i, word in enumerate(words)]


def make_text_rows(texts, start: int = 0) -> list[tuple]:
    """Build ``(id, text)`` rows from strings or lists of words."""
    joined_texts = (
        " ".join(text) if isinstance(text, list) else text for text in texts
    )
    return list(enumerate(joined_texts, start))
