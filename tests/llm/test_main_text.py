"""Tests for main-text extraction on synthetic pages and the sample dataset."""

import html
import re

import pytest

from tallyhouse.llm.__main__ import main
from tallyhouse.llm.main_text import extract_main_text, main_text
from tests.compare import rows

LONG_TEXT = " ".join(
    ["The river rose in the night and the town had to wait for the morning."] * 4
)
MEDIUM_TEXT = (
    "It was not the first time that the bridge had to be closed to all of the traffic."
)
KEYWORDS = " ".join(["cheap flights hotels rentals"] * 5)
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>News of the day</a></ul>"


def _make_html_paragraphs(*texts: str) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    ("page", "kept"),
    [
        (
            _make_html_paragraphs(LONG_TEXT, "Yes.", LONG_TEXT),
            [LONG_TEXT, "Yes.", LONG_TEXT],
        ),
        (
            LINKS + _make_html_paragraphs("Log in", LONG_TEXT, "Top") + LINKS,
            [LONG_TEXT],
        ),
        (
            _make_html_paragraphs(LONG_TEXT, "Then:", MEDIUM_TEXT) + LINKS,
            [LONG_TEXT, "Then:", MEDIUM_TEXT],
        ),
        (
            _make_html_paragraphs(LONG_TEXT)
            + LINKS
            + _make_html_paragraphs(MEDIUM_TEXT)
            + LINKS,
            [LONG_TEXT],
        ),
        (_make_html_paragraphs(LONG_TEXT, KEYWORDS, f"© {LONG_TEXT}"), [LONG_TEXT]),
        (
            f"{LINKS}<h1>Flood</h1>{_make_html_paragraphs(LONG_TEXT)}<h2>More</h2>{LINKS}",
            ["Flood", LONG_TEXT],
        ),
        (
            f"<p><a href=/x>{LONG_TEXT}</a></p><p>{LONG_TEXT} <a href=/y>Map</a></p>",
            [LONG_TEXT, "Map"],
        ),
        (LINKS + _make_html_paragraphs(MEDIUM_TEXT) + LINKS, [MEDIUM_TEXT]),
        (LINKS + _make_html_paragraphs("Nothing here"), []),
    ],
)
def test_classifies_blocks_by_content_then_by_context(page, kept):
    assert main_text(page) == " ".join(kept)


def test_article_keeps_short_blocks_and_tables_and_drops_boilerplate():
    page = f"""<title>{LONG_TEXT}</title><body class="has-sidebar"><header>{LONG_TEXT}</header>
        <div id="cookieBanner">{LONG_TEXT}</div><p>{LONG_TEXT}</p>
        <article class="tag-social"><header><h1>Flood</h1></header><p>Short.
        <div class="ad">{LONG_TEXT}</div><table><tr><td>{KEYWORDS}<td>7</table>
        <script>var end = "</article>";</script><style>p {{}}</style><!-- note -->
        <p hidden>{LONG_TEXT}</p><form>{LONG_TEXT}</form><aside>{LONG_TEXT}</aside><p>End.</p>
        <h2>Read on</h2>{LINKS}<section id="comments"><article>{LONG_TEXT}</article></section>
        </article><footer>{LONG_TEXT}</footer>"""
    assert main_text(page) == f"Flood Short. {KEYWORDS} 7 End."


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{story}</div><div><div><p>{other}</div><div><p>{other}</div></div>",
        "<table><tr><td>{other}<td>{story}</table>",
        "<main><article>{story}</article><div>{other}{other}{other}</div></main>",
        "<article>{other}</article><article>{story}</article>",
        "<div class='sidebar-left'><div>{other}</div><div>{story}</div></div>",
    ],
)
def test_finds_article_without_class_or_id_hints(layout):
    article_html = (
        f"<h1>Flood</h1>{_make_html_paragraphs('First.', LONG_TEXT, KEYWORDS, 'Last.')}"
    )
    page = layout.format(story=article_html, other=LONG_TEXT.upper())
    assert main_text(page) == f"Flood First. {LONG_TEXT} {KEYWORDS} Last."


@pytest.mark.parametrize(
    ("layout", "kept"),
    [
        (
            "<div>{title}{most}</div><div class=ad>{rest}</div><div>{rest}</div>",
            "Flood {0} {1}",
        ),
        (
            "<div><div>{title}{most}</div></div><div><div>{rest}</div></div>",
            "Flood {0} {1}",
        ),
        (
            "<main><div>{title}{most}</div>{rest}</main><div>{rest}</div>",
            "Flood {0} {1}",
        ),
        ("<div>{rest}</div><div>{most}</div><div>{rest}</div>", "{1} {0} {1}"),
    ],
)
@pytest.mark.parametrize(
    "rest", [LONG_TEXT.upper(), MEDIUM_TEXT], ids=["good", "near good"]
)
def test_extracts_full_article_split_across_generic_containers(layout, kept, rest):
    body_text = " ".join([LONG_TEXT] * 10)
    article_html = layout.format(
        title="<h1>Flood</h1>",
        most=_make_html_paragraphs(body_text),
        rest=_make_html_paragraphs(rest),
    )
    assert main_text(
        f"{LINKS}{article_html}<div>{KEYWORDS}</div>{LINKS}"
    ) == kept.format(body_text, rest)


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(
            f"<nav>{LINKS}</nav><div class=notice>{LONG_TEXT}</div><article> </article>"
        )
        == ""
    )


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        (
            "<p> a&amp;b\n&lt;i&gt;&#233;&#x1F3B8; &amp;lt; &nope;</p>",
            "a&b <i>é🎸 &lt; &nope;",
        ),
        (
            "<p>un<b>bro</b>ken<br>line<p><b>open<br><p>next</i></div>",
            "unbroken line open next",
        ),
        ("<p title='a > b'>1 < 2</p><![if old]><![junk]>", "1 < 2"),
        ("<div>" * 50_000 + "deep", "deep"),
        ("<p>w</p>" * 50_000, " ".join(["w"] * 50_000)),
    ],
    ids=["references", "unclosed", "odd markup", "deep", "long"],
)
def test_parses_markup_like_a_browser(inside, text):
    assert main_text(f"<main>{inside}") == text


def test_handles_edge_case_and_duplicate_rows(table_of):
    pages = [(1, None), (2, ""), (None, "<"), *[(3, "<article>a</article>")] * 2]
    extracted_df = extract_main_text(table_of(pages, "page_id bigint, html string"))
    assert rows(extracted_df.drop("html")) == [
        (1, ""),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, ""),
    ]


def test_job_extracts_only_article_text_from_sample(spark, sample_dir, sample, target):
    expected = []
    for page_id, url, page_html in sorted(sample("pages", "page_id", "url", "html")):
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page_id, url, text, len(text)))
    main(["extract_pages", "--sources", sample_dir, "--output", target])
    assert rows(spark.read.parquet(target)) == expected
