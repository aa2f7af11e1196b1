"""Main text extraction from web pages by two-pass block classification (Pomikálek, 2011).

The first pass classifies each block by its length, link density and stop word density. The second
resolves uncertain blocks using the labels of their nearest confidently classified neighbours.
Pages are independent, so the job is a single map without a shuffle.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.html_blocks import (
    Block,
    Container,
    extract_blocks,
    iter_self_and_ancestors,
)

GOOD = "good"
NEAR_GOOD = "near good"
DOUBTFUL = "doubtful"
BAD = "bad"

# On a page without a title, an element with this share of the text is treated as the article.
DOMINANT_SHARE = 0.8

# The most common function words of English, French, German and Spanish, in that order.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he in is it its not of on or she that the
    their they this to was we were which will with you
    au avec ce dans de des du elle en est et il la le les ne nous par pas pour que qui sur un une
    als auch auf das dem den der die ein eine er für im ist mit nicht sich sie und von wir zu
    al como con del el es las lo los más no para pero por se su una y""".split()
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass: lengths in characters, and densities from 0 to 1.

    For pages in other languages, pass their ``stop_words``.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.15
    max_link_density: float = 0.3
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add or replace a ``text`` column with the :func:`main_text` of each full ``html`` value.

    Null or empty HTML and pages without content produce an empty string. Rows are processed
    independently, so duplicate rows get the same result and other columns may be null. Empty input
    returns no rows.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py() or "", rules) for html in html_batch], pa.string()
        )

    return pages.withColumn("text", extract("html"))


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Join a page's content blocks in order, with entities decoded and whitespace collapsed.

    Elements marked up as menus, adverts, forms, comments or similar are always excluded. If the
    page has an explicit article or main element, only blocks inside it are kept. A generic
    container that appears to hold the article is only a hint: blocks outside it also go through
    both passes. In either case, the article's boundaries act as good neighbours for its blocks.
    """
    blocks = extract_blocks(html)
    article = _find_article_container(blocks)
    article_span = slice(article.start, article.stop) if article else slice(0)
    article_labels = _label_blocks(blocks[article_span], rules, in_article=True)
    article_mask = _build_content_mask(
        blocks[article_span], article_labels, rules, in_article=True
    )
    semantic_container = next(
        (node for node in iter_self_and_ancestors(article) if node.kind != "box"), None
    )
    if article and article is semantic_container:
        return _join_content_blocks(blocks[article_span], article_mask)

    labels = _label_blocks(blocks, rules, in_article=False)
    labels[article_span] = [GOOD if keep else BAD for keep in article_mask]
    for i in _find_peripheral_blocks(blocks, article):
        labels[i] = BAD if labels[i] == BAD or blocks[i].setting.heading else DOUBTFUL
    content_mask = _build_content_mask(blocks, labels, rules, in_article=False)
    content_mask[article_span] = article_mask
    scope = (
        slice(semantic_container.start, semantic_container.stop)
        if semantic_container
        else slice(None)
    )
    return _join_content_blocks(blocks[scope], content_mask[scope])


def _join_content_blocks(blocks: Sequence[Block], content_mask: Sequence[bool]) -> str:
    return " ".join(block.text for block, keep in zip(blocks, content_mask) if keep)


def _find_peripheral_blocks(
    blocks: Sequence[Block], article: Container | None
) -> list[int]:
    """Return indices of blocks outside a titled article that are kept only between content blocks.

    These precede the article or belong to a separate list of single-block containers, such as
    teasers.
    """
    article_blocks = blocks[article.start : article.stop] if article else []
    if not any(block.setting.heading == "h1" for block in article_blocks):
        return []
    ancestors = {None, *iter_self_and_ancestors(article)}
    indices_by_parent = defaultdict(list)
    for i in range(article.start + len(article_blocks), len(blocks)):
        container = blocks[i].setting.container
        if (
            container
            and container.outer not in ancestors
            and (container.start, container.stop) == (i, i + 1)
        ):
            indices_by_parent[container.outer].append(i)
    teasers = (
        i for indices in indices_by_parent.values() if len(indices) > 1 for i in indices
    )
    return [*range(article.start), *teasers]


def _label_blocks(
    blocks: Sequence[Block], rules: BlockRules, in_article: bool
) -> list[str]:
    labels = [_get_initial_label(block, rules, in_article) for block in blocks]
    if GOOD not in labels:
        labels = [GOOD if label == NEAR_GOOD else label for label in labels]
    return labels


def _build_content_mask(
    blocks: Sequence[Block], labels: Sequence[str], rules: BlockRules, in_article: bool
) -> list[bool]:
    content_mask = _resolve_labels_by_context(labels, in_article)
    # Keep an uncertain heading if content follows closely. ``gap`` is the distance in characters.
    gap = math.inf
    for i in reversed(range(len(blocks) - 1)):
        gap = 0 if content_mask[i + 1] else gap + len(blocks[i + 1].text)
        if blocks[i].setting.heading and labels[i] not in (GOOD, BAD):
            content_mask[i] = gap < rules.long_length
    return content_mask


def _find_article_container(blocks: Sequence[Block]) -> Container | None:
    """Return the element that contains the article, if it can be inferred from the markup.

    Prefers an article element enclosing the title or the container with the most non-link text.
    Falls back to their lowest common ancestor or a main element, and then to that container itself
    if it holds nearly all the text.
    """
    non_link_chars: Counter[Container | None] = Counter()
    for block in blocks:
        non_link_chars[block.setting.container] += len(block.text) - block.link_chars
    largest = max(non_link_chars, key=non_link_chars.get, default=None)
    title = next(
        (block.setting for block in blocks if block.setting.heading == "h1"), None
    )
    title_ancestors = dict.fromkeys(iter_self_and_ancestors(title and title.container))
    text_ancestors = list(iter_self_and_ancestors(largest))

    explicit = (
        node for node in (*title_ancestors, *text_ancestors) if node.kind == "article"
    )
    inferred = (
        node
        for node in text_ancestors
        if node in title_ancestors or node.kind == "main"
    )
    is_dominant = (
        not title and non_link_chars[largest] >= DOMINANT_SHARE * non_link_chars.total()
    )
    return next(explicit, None) or next(inferred, largest if is_dominant else None)


def _get_initial_label(block: Block, rules: BlockRules, in_article: bool) -> str:
    length = len(block.text)
    max_link_density = (
        rules.max_article_link_density if in_article else rules.max_link_density
    )
    if block.link_chars > max_link_density * length or (
        "©" in block.text and not in_article
    ):
        return BAD
    if length < rules.short_length:
        return DOUBTFUL
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and length >= rules.long_length:
        return GOOD
    if stop_density >= rules.low_stop_density:
        return NEAR_GOOD
    # Tables, lists and code have no stop words, but are still content when inside an article.
    return DOUBTFUL if in_article else BAD


def _find_preceding_labels(
    labels: Iterable[str], target_labels: set[str], boundary_label: str
) -> list[str]:
    """For each block, return the nearest preceding label that is in ``target_labels``."""
    nearest = [boundary_label]
    for label in labels:
        nearest.append(label if label in target_labels else nearest[-1])
    return nearest[:-1]


def _resolve_labels_by_context(labels: Sequence[str], in_article: bool) -> list[bool]:
    """Return a content mask, resolving uncertain blocks from their neighbours' labels."""
    boundary_label = GOOD if in_article else BAD

    def find_neighbours(*target_labels: str) -> Iterable[tuple[str, str]]:
        following = _find_preceding_labels(
            reversed(labels), set(target_labels), boundary_label
        )[::-1]
        return zip(
            _find_preceding_labels(labels, set(target_labels), boundary_label),
            following,
        )

    def is_content(
        label: str, confident_neighbours: tuple[str, str], neighbours: tuple[str, str]
    ) -> bool:
        if label in (GOOD, BAD):
            return label == GOOD
        return GOOD in confident_neighbours and (
            label == NEAR_GOOD or in_article or BAD not in neighbours
        )

    return list(
        map(
            is_content,
            labels,
            find_neighbours(GOOD, BAD),
            find_neighbours(GOOD, NEAR_GOOD, BAD),
        )
    )
