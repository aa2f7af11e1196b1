"""Split an HTML page into text blocks annotated with their markup context."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element names and ARIA roles, grouped by their function in a page.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Keywords in class and id attributes that indicate boilerplate around an article.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar signup social sponsor sponsored subscribe
    widget""".split()
)
# Names with these prefixes, such as "has-sidebar", are modifiers and do not indicate boilerplate.
QUALIFIERS = frozenset("category has no tag with without".split())

# Minimum number of characters for text to count as an article.
ARTICLE_CHARS = 200

NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, repr=False)
class Container:
    """An element that groups the blocks from ``start`` to ``stop``: an article, main or box."""

    kind: str
    outer: Container | None
    start: int
    stop: int | None = None


def iter_self_and_ancestors(container: Container | None) -> Iterator[Container]:
    """Yield a container and its ancestors, innermost first."""
    while container:
        yield container
        container = container.outer


class TextContext(NamedTuple):
    """Properties that text inherits from enclosing elements. ``furniture`` marks boilerplate."""

    unseen: bool = False
    furniture: bool = False
    link: bool = False
    heading: str | None = None
    container: Container | None = None


class Block(NamedTuple):
    """The text between two block tags. ``link_chars`` counts the characters inside links."""

    text: str
    link_chars: int
    setting: TextContext


class _BoilerplateCandidate(NamedTuple):
    """An open element that may be boilerplate, with the character and title counts before it."""

    position: tuple[int, int]
    depth: int
    chars: int
    titles: int


def extract_blocks(html: str) -> list[Block]:
    """Return the visible, non-boilerplate blocks in document order. Tolerates malformed HTML.

    Boilerplate is detected by tag, role, class or id. However, a form or an element with a name
    like "sidebar-left" may wrap the whole page. It is treated as a wrapper if it contains an ``h1``
    and at least ``ARTICLE_CHARS`` characters, and the page has neither outside its boilerplate.
    """
    parser = _BlockParser(html)
    if not parser.frames or any(
        block.setting.heading == "h1" for block in parser.blocks
    ):
        return parser.blocks
    non_link_chars = sum(len(block.text) - block.link_chars for block in parser.blocks)
    return (
        parser.blocks
        if non_link_chars >= ARTICLE_CHARS
        else _BlockParser(html, parser.frames).blocks
    )


def _has_boilerplate_name(attributes: dict[str, str]) -> bool:
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = [part.lower() for part in NAME_PART_PATTERN.findall(name)]
        if (
            parts
            and parts[0] not in QUALIFIERS
            and not BOILERPLATE_NAMES.isdisjoint(parts)
        ):
            return True
    return False


def _container_kind(tag: str, attributes: dict[str, str]) -> str | None:
    semantic_kinds = (
        kind for kind in ("article", "main") if kind in (tag, attributes.get("role"))
    )
    return next(semantic_kinds, "box" if tag in ("div", "td") else None)


class _BlockParser(HTMLParser):
    """Parse a page into ``blocks`` and record the positions of possible wrappers in ``frames``.

    Elements at ``wrapper_positions`` are not treated as boilerplate candidates.
    """

    def __init__(self, html: str, wrapper_positions: Collection[tuple[int, int]] = ()):
        super().__init__()
        self.blocks: list[Block] = []
        self.frames: set[tuple[int, int]] = set()
        self._opened = wrapper_positions
        self._open = [("", TextContext())]
        self._depths: Counter[str] = Counter()
        self._pieces: list[tuple[str, TextContext]] = []
        self._suspects: list[_BoilerplateCandidate] = []
        self._chars = self._titles = 0
        # Browsers treat marked sections as comments; the standard parser rejects most of them.
        self.feed(html.replace("<![", "<!"))
        self.close()
        self.end_block()
        self._end_suspects(depth=0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        current_tag = self._open[-1][0]
        ends_paragraph = current_tag == "p" and tag in BLOCK_TAGS
        if ends_paragraph or (tag == current_tag and tag in IMPLICITLY_CLOSED_TAGS):
            self.handle_endtag(current_tag)
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            attributes = {name: value or "" for name, value in attrs}
            self._open.append((tag, self._setting_inside(tag, attributes)))
            self._depths[tag] += 1
            self._titles += tag == "h1"

    def _setting_inside(self, tag: str, attributes: dict[str, str]) -> TextContext:
        parent = self._open[-1][1]
        kind = _container_kind(tag, attributes)
        is_hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            and not (tag == "header" and self._depths["article"])
        ) or attributes.get("role") in BOILERPLATE_ROLES
        is_candidate = tag == "form" or (
            tag not in ("html", "body") and _has_boilerplate_name(attributes)
        )
        if is_candidate and self.getpos() not in self._opened:
            candidate = _BoilerplateCandidate(
                self.getpos(), len(self._open), self._chars, self._titles
            )
            self._suspects.append(candidate)
            is_boilerplate = True
        return TextContext(
            parent.unseen or tag in INVISIBLE_TAGS or bool(is_hidden),
            (parent.furniture or is_boilerplate) and kind != "main",
            parent.link or (tag == "a" and "href" in attributes),
            tag if tag in HEADINGS else parent.heading,
            (
                Container(kind, parent.container, len(self.blocks))
                if kind
                else parent.container
            ),
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._depths[tag] and closed_tag != tag:
            closed_tag, context = self._open.pop()
            self._depths[closed_tag] -= 1
            if context.container is not self._open[-1][1].container:
                context.container.stop = len(self.blocks)
        self._end_suspects(len(self._open))

    def _end_suspects(self, depth: int) -> None:
        while self._suspects and self._suspects[-1].depth >= depth:
            candidate = self._suspects.pop()
            if (
                self._titles > candidate.titles
                and self._chars - candidate.chars >= ARTICLE_CHARS
            ):
                self.frames.add(candidate.position)

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if not (context.unseen or context.link):
            self._chars += len(data.strip())
        if not (context.unseen or context.furniture):
            self._pieces.append((data, context))

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (
            text := " ".join("".join(data for data, _ in fragments).split())
        ):
            link_chars = sum(
                len(" ".join(data.split()))
                for data, context in fragments
                if context.link
            )
            first_context = next(context for data, context in fragments if data.strip())
            self.blocks.append(Block(text, link_chars, first_context))
