"""Tests for main-text extraction on the sample data and on synthetic pages with other layouts."""

import re
import time
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_by_id, prose, load_sample_texts
from tillwater.llm.extraction import extract_main_text
from tillwater.llm.queries import page_texts

FIRST, SECOND, OTHER = (
    " ".join(prose(seed, words).split()) for seed, words in enumerate([120, 30, 70])
)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title\n{FIRST}\nShort.\n{SECOND}\nEnd."
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(5))
    + "</ul>"
)
NOTICE = OTHER[:120]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f"<aside>{OTHER}</aside></main><form><p>{OTHER}</p></form><footer>{OTHER}</footer>",
    "named boxes": f'<div id="cookieBar">{OTHER}</div><div class="post">{BODY}</div>'
    f'<div class="user-comments"><p>{OTHER}</p><p>{OTHER}</p><p>{OTHER}</p></div>',
    "nameless boxes": f"<div>{MENU}</div><div>{NOTICE}</div><div>{BODY}</div><div>{NOTICE}</div>",
    "nameless paragraphs": f"<div><p>{NOTICE}</p></div><div>{BODY}</div><div><p>{NOTICE}</p></div>",
    "nameless comments": f"<div>{BODY}</div><div>{f'<div><p>{OTHER}</p></div>' * 3}</div>",
    "no boxes": f"Welcome{MENU}{BODY}{MENU}Copyright",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{NOTICE}</table>",
    "headline apart": f"<div><h1>Title</h1></div><div>{BODY.removeprefix('<h1>Title</h1>')}</div>",
    "boxes as paragraphs": f"<div>{BODY.replace('p>', 'div>')}</div>",
    "advert inside": "<div>"
    + BODY.replace("<p>End", f'<div class="ad-slot">{OTHER}</div><p>End')
    + "</div>",
    "links inside": "<div>"
    + BODY.replace(f"<p>{SECOND}", f"{MENU}<p>{SECOND}")
    + "</div>",
    "text around the box": f"<div><p>{NOTICE}</p><div>{BODY}</div><p>Copyright</p></div>",
    "all in a form": f'<form><div class="page sidebar-left">{BODY}<div class="sidebar">{NOTICE}</div></div></form>',
    "comments as articles": f"<article>{BODY}<section><article>{OTHER}</article></section></article>",
    "teaser as article": f"<div>{BODY}</div><div><article>{NOTICE}</article></div>",
    "own header": "<article><header>"
    + BODY.replace("</h1>", "</h1>By a writer</header>")
    + f"{MENU}</article>",
    "hidden parts": f'<div>{BODY}<p hidden>{OTHER}</p><p style="DISPLAY: none">{OTHER}</p><!-- <p>{OTHER} --></div>',
    "code": f'<title>{OTHER}</title><div><script>if (a<b) w("</div><p>{OTHER}")</SCRIPT >{BODY}<style>p>b{{}}</style>',
    "unclosed": "<DIV title='a>b'>" + BODY.replace("</p>", "").replace("<p>", "<P><b>"),
    "indented": "<div>\n  "
    + BODY.replace("><", ">\n\n\n\n\n\t<").replace(", ", ",\n   ")
    + "\n</div>",
}


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    rows_by_id = collect_by_id(page_texts(spark, sample_dir), "page_id")
    for page_id, html in load_sample_texts(
        sample_dir, "pages", "page_id", "html"
    ).items():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        expected = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        assert (rows_by_id[page_id].text, rows_by_id[page_id].n_chars) == (
            expected,
            len(expected),
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE
    )


@pytest.mark.parametrize("short_part", ["opening", "closing"])
@pytest.mark.parametrize(
    "layout",
    [
        "<main><section>{}</section><section>{}</section></main>",
        '<div role="main"><div class="one">{}</div><div class="two">{}</div></div>',
        "<section>{}</section><section>{}</section>",
        "<section><div>{}</div></section><section><section>{}</section></section>",
    ],
)
def test_keeps_article_sections_of_unequal_length(layout, short_part):
    step = -1 if short_part == "opening" else 1
    sections = [BODY, f"<h2>More</h2><p>{SECOND}</p>"][::step]
    texts = [ARTICLE, f"More\n{SECOND}"][::step]
    html = f'<div><p>{NOTICE}</p></div>{layout.format(*sections)}<section class="other"><p>{NOTICE}</p></section>'
    assert extract_main_text(html) == "\n".join(texts)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        (f"<nav>{OTHER}</nav>{MENU}", ""),
        ("plain 1 < 2", "plain 1 < 2"),
        (
            "<p> caf&eacute;&nbsp;&#x1F600; &lt;b&gt; &amp;amp; </p>",
            "café 😀 <b> &amp;",
        ),
        (
            '<p>un<i>broken</i> <a href="/">link</a>, text<br>next</p>',
            "unbroken link, text\nnext",
        ),
        (f"<p>&#{'9' * 5000};</p><p>cut <a href='", "�\ncut"),
    ],
    ids=["empty", "no article", "no markup", "references", "inline", "broken"],
)
def test_extracts_text_from_small_pages(html, text):
    assert extract_main_text(html) == text


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<b>", "</p>", "<a b='", "<!--", "<", f"<p>{NOTICE}", "<script>"],
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    extract_main_text(piece * 50_000)
    assert time.process_time() - start_time < 10


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *re.findall("<[^>]*>|[^<]{1,9}", "".join(LAYOUTS.values())),
                "<",
                "&#",
                "='",
            ]
        )
    )
)
def test_malformed_html_yields_nonempty_trimmed_lines(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_main_text("".join(fragments)).splitlines()
    )
