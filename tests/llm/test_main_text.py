"""Tests for main text extraction from synthetic HTML pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rideshed.llm.html_blocks import extract_text_blocks
from rideshed.llm.main_text import BlockRules, select_content_blocks, extract_main_text
from tests.llm.corpora import documents
from tests.support.compare import collect_rows

ARTICLE_TEXT = (
    "The ferry left the quay at dawn, and it was not seen by the keeper of the light until noon. "
    * 3
).strip()
KEYWORDS = "ferries tickets timetables harbours islands " * 6
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>All of the news</a></ul>"
BOILERPLATE_HTML = f"""
    <header><h1>Site</h1></header><nav>{ARTICLE_TEXT}</nav><aside><p>{ARTICLE_TEXT}</aside><div class="cookie-notice">{ARTICLE_TEXT}</div>
    <div id=comments><article><p>{ARTICLE_TEXT}</p></article></div><form><p>{ARTICLE_TEXT}<input name=q></form><p hidden>{ARTICLE_TEXT}</p>
    <div class='top ad'>{ARTICLE_TEXT}</div><script>let p = "</p>{ARTICLE_TEXT}"</script><style>p {{}}</style><!-- <p>{ARTICLE_TEXT} -->
    <footer>{ARTICLE_TEXT}</footer>"""


def main_text(html: str) -> str:
    return " ".join(
        block.text
        for block in select_content_blocks(extract_text_blocks(html), BlockRules())
    )


@pytest.mark.parametrize("container", ["article", "main", "div"])
def test_removes_boilerplate_with_or_without_semantic_container(container):
    page = f"<title>Site</title>{BOILERPLATE_HTML}<{container}><h1>Late</h1><p>{ARTICLE_TEXT}<p>The end.</{container}>{BOILERPLATE_HTML}"
    assert main_text(page) == f"Late {ARTICLE_TEXT} The end."


def test_short_blocks_inherit_classification_from_adjacent_blocks():
    header = f"{LINKS}<div>Sign in</div>{LINKS}<div>{KEYWORDS}</div>"
    article = f"<div><h2>Late</h2><p>{ARTICLE_TEXT}</p><blockquote><p>Ahoy!</p></blockquote><p>{ARTICLE_TEXT}</p><h3>More</h3></div>"
    assert (
        main_text(f"{header}{article}{LINKS}<div>© Example</div>")
        == f"Late {ARTICLE_TEXT} Ahoy! {ARTICLE_TEXT}"
    )


def test_removes_only_ads_and_link_lists_from_article():
    page = f"<p>{ARTICLE_TEXT}<article><p>{KEYWORDS}<div class=advert>Buy</div><p>Hi{LINKS}<p>{ARTICLE_TEXT}<p>1 2 3</article>"
    assert main_text(page) == f"{KEYWORDS}Hi {ARTICLE_TEXT} 1 2 3"


@pytest.mark.parametrize(
    "container", ["article", "article class='post comments-open'", "div"]
)
def test_keeps_article_inside_wrappers_with_boilerplate_class_names(container):
    article = f"<{container}><h1>Late</h1><p>{ARTICLE_TEXT}<div class=share>Tell a friend</div></{container.split()[0]}>"
    page = f"<div class=menu-closed><div class='layout sidebar-left'>{BOILERPLATE_HTML}{article}{BOILERPLATE_HTML}</div></div>"
    assert main_text(page) == f"Late {ARTICLE_TEXT}"


def test_masthead_and_long_comments_are_not_treated_as_wrappers():
    boilerplate = f"<div class=masthead><h1>Site</h1><p>All the news</div><div id=comments><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div>"
    assert main_text(boilerplate) == ""
    assert (
        main_text(
            f"<article>Brief</article><div id=comments><article><h1>Me</h1>{ARTICLE_TEXT}</article></div>"
        )
        == "Brief"
    )


@pytest.mark.parametrize(
    "opening",
    [
        "<div class=commentList>",
        "<div ID=SideBar>",
        "<div><h3>3 Comments</h3>",
        "<div><h2>Leave a reply</h2>",
    ],
)
def test_removes_reader_comments_inside_article(opening):
    page = f"<article class=hasSidebar><p>{ARTICLE_TEXT}{opening}<div><p>First! {ARTICLE_TEXT}</div></div><p>The end.</article>"
    assert main_text(page) == f"{ARTICLE_TEXT} The end."


def test_keeps_article_section_with_comments_heading():
    assert (
        main_text(
            f"<article><p>{ARTICLE_TEXT}<h2>Comments</h2><p>{ARTICLE_TEXT}</article>"
        )
        == f"{ARTICLE_TEXT} Comments {ARTICLE_TEXT}"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<P>a&amp;b &lt;p&gt; &#233;&#x20AC; <B>bo</B>ld<br>next\n\t line",
            "a&b <p> é€ bold next line",
        ),
        ('<p title="a > b">1 < 2 &nosuch; 3', "1 < 2 &nosuch; 3"),
        ("<body class=has-sidebar><form><main><p>Wrapped</main></form>", "Wrapped"),
        (
            "<article><header><h1><a href=/>Title</a></h1></header><p>Body</article>",
            "Title Body",
        ),
        (
            "<p>Icon <svg/> and <svg><text>no</text></svg> text</i></table>",
            "Icon and text",
        ),
        ("<p>Cut<script>off <p>here", "Cut"),
        (f"<p>&#{'9' * 5000};<![odd]>", "�"),
        ("no markup", "no markup"),
        (LINKS, ""),
    ],
    ids=range(9),
)
def test_handles_markup_edge_cases(html, text):
    assert main_text(html) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'& !-",
                "<p>",
                "</p>",
                "<a href>",
                "<nav>",
                "<article>",
                "<script",
                "word",
            ]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    long_page = "<div><b>" * 3000 + f"<p>{ARTICLE_TEXT}" * 3000
    rows = [
        (None, None, "old"),
        (1, "", "old"),
        (2, "<p>é😀", "old"),
        (2, "<p>é😀", "old"),
        (3, long_page, "old"),
    ]
    pages = documents(spark, rows, "page_id long, html string, text string")
    expected_texts = ["", "", "é😀", "é😀", " ".join([ARTICLE_TEXT] * 3000)]
    assert collect_rows(extract_main_text(pages).select("text", "n_chars")) == [
        (text, len(text)) for text in expected_texts
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()
