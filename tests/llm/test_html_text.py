"""Tests for HTML main text extraction. All pages, including their ads and comments, are synthetic."""

import re
import time
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    generate_text,
    sample,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillflow.llm.html_text import extract_main_text, main_text
from tillflow.llm.queries import page_texts

ARTICLE = [
    "A title",
    generate_text(80, 1),
    "Short.",
    "Also.",
    "Brief.",
    generate_text(60, 2),
    "The end.",
]
TITLE = f"<h1>{ARTICLE[0]}</h1>"
FIRST, REST = (
    "".join(f"<p>{text}</p>\n" for text in part) for part in (ARTICLE[1:6], ARTICLE[6:])
)
MENU = "<ul>" + "<li><a href='/x'>Section name</a>" * 8 + "</ul>"
OTHER = generate_text(30, "other")
LONG_OTHER = generate_text(300, "other")
HTML_FRAGMENTS = [
    template.format(tag)
    for tag in "div p a td li article nav svg br h1 form".split()
    for template in ("<{}>", "</{}>", "<{}/>", "<{} class=ad>", " text ", "<")
]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header>{TITLE}</header>
        {FIRST}<aside>{OTHER}</aside><div><div><div>{REST}</div></div></div><footer>Tags</footer></article>
        <section id=comments><article><p>{LONG_OTHER}</article></section></main><footer>{OTHER}</footer>""",
    "named": f"""<body class="sidebar"><div class="cookieNotice">{OTHER}</div><div class="has-sidebar">
        <div class="post">{TITLE}{FIRST}<div class="ad-slot">{OTHER}</div>{REST}</div>
        <div id="sidebar">{LONG_OTHER}</div><div class="comment">{LONG_OTHER}</div></div>""",
    "unnamed": f"""<div><div>{MENU}</div><div>{OTHER}</div></div><div><div>{TITLE}{FIRST}{REST}</div>
        <div><h3>More</h3><p>{OTHER}</p>{MENU}</div></div><div>{f"<div><p>{OTHER}</p></div>" * 9}</div>""",
    "flat": f"<div>{MENU}</div><div>{OTHER}</div><div>{TITLE}{FIRST}{REST}</div><div>{OTHER}</div>",
    "table": f"<table><tr><td>{MENU}<td>{TITLE}{'<br><br>'.join(ARTICLE[1:])}<td>{OTHER}</table>",
    "form": f"<form>{TITLE}<div>{FIRST}<input><button>Send</button>{REST}</div></form><form>{OTHER}</form>",
    "divisions": f"<div>{MENU}</div><div>{TITLE}<div>{'</div><div>'.join(ARTICLE[1:])}</div></div>",
    "interrupted": f"<div>{OTHER}</div><div class=text>{TITLE}{FIRST}{MENU}{REST}</div>",
    "sections": f"""<main><div><div class="entry-header">{TITLE}</div><section>{FIRST}</section>
        <section>{REST}</section></div><div><p>{OTHER}</div></main>""",
    "misnamed": f"<article class='tag-social'>{TITLE}{FIRST}{REST}</article>",
    "teasers": f"<article><p>{OTHER}</article><div>{TITLE}{FIRST}{REST}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == ARTICLE


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a &amp;lt; b&#233;&#x1F600;&nbsp;\n\t c </p><p> </p>", "a &lt; bé😀 c"),
        (
            "<p>un<b>bro</b>ken <a href='a>b'>link</a>, 1 < 2<br>next",
            "unbroken link, 1 < 2\nnext",
        ),
        (
            "<script>x = '<p>no</p>'</script><STYLE>p {}</STYLE><!-- <p>no</p> -->yes",
            "yes",
        ),
        (
            "<p>yes<span hidden>no</span><svg><path/><text>no</text></svg></p></div></p><!-- no",
            "yes",
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        ("<div><a name=top><p>an anchor is no link</div>", "an anchor is no link"),
        ("<article></article><footer>no</footer><div class=ad>no</div>", ""),
        (
            "<article><p>one</p><ul><li>two<li>three</ul><pre> 4\n 5</pre>",
            "one\ntwo\nthree\n4 5",
        ),
    ],
    ids=lambda value: value[:20],
)
def test_strips_markup_decodes_entities_and_normalizes_whitespace(html, text):
    assert main_text(html) == text


def test_keeps_second_text_segment_only_above_surge_threshold():
    page = f"<div><div><p>{generate_text(60, 1)}</div></div>{MENU}<div><p>{generate_text(50, 2)}</div>"
    assert (
        main_text(page, surge=240) == f"{generate_text(60, 1)}\n{generate_text(50, 2)}"
    )
    assert main_text(page, surge=1000) == generate_text(60, 1)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<b>", "</p>", "<a b='", '<a b="', "<!--", "<", "<script", "&", "<p>x"],
)
def test_parses_long_malformed_pages_in_linear_time(unit):
    start_time = time.process_time()
    main_text(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_extracts_exact_article_from_every_sample_page(spark, sample_dir):
    rows_by_id = collect_by_id(page_texts(spark, sample_dir), "page_id")
    for page_id, html in sample(sample_dir, "pages", "page_id", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        expected = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        assert (rows_by_id[page_id]["text"], rows_by_id[page_id]["n_chars"]) == (
            expected,
            len(expected),
        )


def test_handles_edge_case_rows(pages):
    long_html = "<p>word</p>" * 50_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "bare"),
        (3, "u", "bare"),
        (None, "u", long_html),
    ]
    result_df = extract_main_text(with_conflicting_columns(pages(rows)))
    assert [row.text for row in result_df.collect()] == [
        "",
        "",
        "bare",
        "bare",
        "\n".join(["word"] * 50_000),
    ]
    assert_conflicting_columns_preserved(result_df)
    assert collect_sorted_rows(extract_main_text(pages([]))) == []
