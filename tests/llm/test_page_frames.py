"""Tests for pages whose wrapper elements look like boilerplate. All page text is synthetic."""

import pytest

from tallyhouse.llm.main_text import main_text

ARTICLE_TEXT = " ".join(
    ["The harbour was quiet and the boats lay at rest in the morning."] * 5
)
COMMENT_TEXT = " ".join(
    ["I was there with the family and it is not as you have put it."] * 5
)
ARTICLE_HTML = f"<h1>Title</h1><p>{ARTICLE_TEXT}</p>"


@pytest.mark.parametrize(
    "html",
    [
        f'<form id="page"><div>{ARTICLE_HTML}</div></form>',
        f'<div class="sidebar-left">{ARTICLE_HTML}<div class="comments"><p>{COMMENT_TEXT}</p></div></div>',
        f'<a href="#top">Skip to content</a><div class="sidebar-left">{ARTICLE_HTML}</div>',
        f'<form><div class="menu-open">{ARTICLE_HTML}<p class="advert">{COMMENT_TEXT}',
        f'<div class="masthead"><h1>Site</h1></div><div class="sidebar-left">{ARTICLE_HTML}</div>',
        f'<div>{ARTICLE_HTML}</div><div class="comments"><h1>Replies</h1><p>{COMMENT_TEXT * 9}</p></div>',
    ],
    ids=["form", "comments", "skip link", "unclosed", "site title", "titled comments"],
)
def test_only_article_wrapper_is_exempt_from_boilerplate_removal(html):
    assert main_text(html) == f"Title {ARTICLE_TEXT}"


@pytest.mark.parametrize(
    "html",
    [
        "<form><h1>Sign in</h1><p>Name</p></form>",
        f'<div class="masthead"><h1>Site</h1></div><div class="cookie"><p>{COMMENT_TEXT}</p></div>',
        f"<aside><h1>Elsewhere</h1><p>{COMMENT_TEXT}</p></aside>",
    ],
    ids=["form", "notice", "aside"],
)
def test_title_alone_does_not_classify_boilerplate_as_article(html):
    assert main_text(html) == ""
