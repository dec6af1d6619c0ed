"""Tests for main-text extraction from HTML. All pages defined here are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import html_density
from halfstar.llm.html_density import in_dense_cluster, gaussian_smooth
from halfstar.llm.html_text import extract_main_text, main_text
from halfstar.llm.queries import page_texts
from halfstar.llm.tables import read_text_table
from tests.llm.texts import make_prose
from tests.support import assert_rows, get_executed_plan, make_df

TITLE = "A made-up headline"
PARAGRAPHS = [" ".join(make_prose(n, seed=n).split()) for n in (70, 2, 45, 90, 1)]
ARTICLE = "\n".join([TITLE, *PARAGRAPHS])
HEADLINE = f"<h1>{TITLE}</h1>"
BODY = "".join(f"<p>{paragraph}</p>\n" for paragraph in PARAGRAPHS)
LEAD, REST = BODY.split("\n", 1)
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{i}">Topic {i}</a>' for i in range(8)) + "</ul>"
)
BLURB = make_prose(30, seed=7)
COMMENTS = "".join(
    f'<div class="c9"><b>reader {i}</b> <i>today</i><p>{make_prose(40, i)}</p></div>'
    for i in range(12)
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>
        <header>{HEADLINE}<p>By somebody</p></header>{BODY}<aside>{BLURB}</aside>
        <footer>{BLURB}</footer></article><section id="comments">{COMMENTS}</section></main>
        <form><p>{BLURB}<input><button>Send</button></form>""",
    "named": f"""<body class="has-sidebar"><div id="cookieNotice"><p>{BLURB}</div>
        <div class="post tag-cookies">{HEADLINE}<div class="ad-slot">{BLURB}</div>{BODY}
        <div class="comment-list">{COMMENTS}</div></div><div class="sidebar">{BLURB}</div>""",
    "unnamed": f"""<div class="a1"><p>{BLURB}</p></div><div class="b2">{LINKS}</div>
        <div class="c3">{HEADLINE}{BODY}{LINKS}</div><div class="d4">{COMMENTS}</div>
        <div class="e5"><p>{BLURB}</p></div>""",
    "bare": f"<div>{LINKS}</div><div>{HEADLINE}{BODY}</div><div><p>{BLURB}</p></div>",
    "flat": f"<div>{LINKS}</div>{HEADLINE}{BODY}<div>{BLURB}</div>",
    "table": f"""<table><tr><td>{LINKS}<td>{HEADLINE}{"<br><br>".join(PARAGRAPHS)}
        <td><b>Extra</b><br>{BLURB}<tr><td colspan=3>&copy; nobody</table>""",
    "headline apart": f'<div>{HEADLINE}<div class="t">{BODY}</div></div><div>{LINKS}{BLURB}</div>',
    "one element per paragraph": f"<div>{LINKS}</div><div>{HEADLINE}"
    + "".join(
        f'<div class="part"><p>{paragraph}</p></div>' for paragraph in PARAGRAPHS
    ),
    "wrapped": f'<form><div class="page sidebar-left"><nav>{LINKS}</nav>{HEADLINE}{BODY}</form>',
    "wrapped without h1": f'<div id="sidebarLayout"><nav>{LINKS}</nav><h2>{TITLE}</h2><div>{BODY}',
    "site name as h1": f"<div><h1>Site</h1><p>{BLURB * 2}</div><div>{HEADLINE}{BODY}</div>",
    "cut by an advert": f'<div class="a">{HEADLINE}{LEAD}</div><div id="ad">{BLURB}</div>'
    f'<div class="a">{REST}</div><div class="z"><p>{BLURB}',
    "unlike parts": f'<div>{HEADLINE}<div class="a">{LEAD}</div><div class="b">{REST}</div></div>',
    "own header": f'<div><div class="entry-header">{HEADLINE}</div><div class="text">{BODY}',
    "answers within": f"<article>{HEADLINE}{BODY}<h2>Answers</h2><article><p>{BLURB}</article>",
    "wrapped twice per paragraph": f'<div class="a">{HEADLINE}'
    + "".join(
        f'<div class="row"><div class="col"><p>{text}</div></div>'
        for text in PARAGRAPHS
    )
    + f'</div><div class="row"><div class="col"><p>{BLURB}',
    "wrapped beside a motto": '<div><p>Our motto</div><div class="content-sidebar-wrap">'
    f'<div class="a"><h2>{TITLE}</h2>{BODY}</div><div class="sidebar">{LINKS}',
    "state in a class": f'<article class="comments-open">{HEADLINE}{BODY}</article>'
    f'<div id="comments">{COMMENTS}',
    "unnamed comments within": f"<article>{HEADLINE}{BODY}<section><h3>Voices</h3>{COMMENTS}",
    "unnamed comments beside": f'<div class="a">{HEADLINE}<div class="b">{BODY}</div>{COMMENTS}',
    "comments as a list": f"<div>{HEADLINE}{BODY}<ol>"
    + f'<li><a href="/">Kim</a><p>{BLURB}' * 3,
    "comments under a heading": f"<article>{HEADLINE}{BODY}<h3>2 Comments</h3><p>{BLURB}<p>Same",
    "labelled": f'<article>{HEADLINE}<p class="byline">By somebody</p>{LEAD}'
    f'<div aria-label="Advertisement"><p>{BLURB}</div>{REST}<div itemprop="comment"><p>{BLURB}',
    "custom elements": f"<site-header>{BLURB}</site-header>{HEADLINE}{BODY}<site-footer><p>{BLURB}",
    "small print": f"<center>{LINKS}</center>{HEADLINE}{BODY}<hr><small>{BLURB}",
    "headline over columns": f'<div>{HEADLINE}<div class="l">{BODY}</div>'
    f'<div class="r"><h3>About</h3><p>{BLURB}</p>{LINKS}',
    "site name over a menu": f'<div><h1>Site</h1>{LINKS}<div class="n"><p>{BLURB}</div>'
    f'<div class="l"><h2>{TITLE}</h2>{BODY}</div><div class="f"><p>{BLURB}',
    "bare with a lesser title": f"<div><p>{BLURB}</div><div>{LINKS}</div>"
    f"<div><h2>{TITLE}</h2>{BODY}</div><div><p>{BLURB}",
    "one frame for all": f"<div><p>{'<a href=/>Topic</a> | ' * 7}</p>{HEADLINE}{BODY}<div>{BLURB}",
    "fields without a form": f"<article>{HEADLINE}{LEAD}<p><label>Mail <input></label></p>"
    f'<label for="town">Town</label><br><select id="town"></select>{REST}</article>',
    "boxes to tick in a form": f"<article>{HEADLINE}{LEAD}<form><label><input type=checkbox>I agree"
    f"</label></form>{REST}</article>",
    "anchored furniture": f'<article>{HEADLINE}{LEAD}<div id="post-share"><h3>Tell</h3>{BLURB}'
    f'</div><div id="spring-banner" class="promo"><h3>Sale</h3>{BLURB}</div>{REST}</article>',
    "named cells of a layout": f'<table><tr><td>{HEADLINE}{BODY}<td class="ad">{BLURB * 9}</table>',
    "hidden": f"""<script>let end = "</p>{BLURB}"</script><style>p {{}}</style><!-- {BLURB} -->
        <article>{HEADLINE}<p hidden>{BLURB}<p style="display: none">{BLURB}{BODY}</article>""",
}
EXTRA_TEXT = " ".join(make_prose(35, seed=8).split())
# Valid article content whose class, ID or structure resembles boilerplate.
INNER_PARTS = {
    "section named like a side": f'<section id="side-effects"><h2>Risks</h2><p>{EXTRA_TEXT}</section>',
    "section named like links": f'<section id="related-work"><h2>Before</h2><p>{EXTRA_TEXT}</section>',
    "section named like comments": '<section id="discussion"><h2>Meaning</h2><p>None.</section>',
    "section about cookies": f'<section id="cookies"><h2>Cookies</h2><p>{EXTRA_TEXT}</section>',
    "header row": '<table><tr class="header"><th>Year<th>Sum<tr><td>1999<td>12</table>',
    "questions": "".join(
        f"<div><b>Question {i}?</b><p>{EXTRA_TEXT}</p></div>" for i in range(3)
    ),
    "steps": "<ol>"
    + "".join(f'<li><a href="/">Tool {i}</a><p>{EXTRA_TEXT}' for i in "123")
    + "</ol>",
    "heading like that of comments": f"<h2>Responses</h2><p>{EXTRA_TEXT}</p>",
    "linked heading": f'<h2><a href="/more">Elsewhere</a></h2><p>{EXTRA_TEXT}</p>',
    "linked paragraph": '<p><a href="/report">The whole report</a></p>',
    "linked cell": '<table><tr><td><a href="/a">Apples</a><td>3</table>',
    "linked item": '<ul><li>2 <a href="/onion">large brown onions</a><li>salt</ul>',
    "paragraph in a box": f'<div class="note">{EXTRA_TEXT}</div>',
    "table in a box": f"<div><table>{'<tr><td>1<td>two' * 30}</table></div>",
    "source of a quote": f"<blockquote><p>{EXTRA_TEXT}</p><footer>A wise person</footer></blockquote>",
    "lines of code": '<pre><div class="comment"># a remark</div><div>x = 1</div></pre>',
    "row of totals": '<table><tr><td>Apples<td>3<tfoot class="footer"><tr><td>Total<td>3</table>',
    "header of a section": f"<section><header><h2>Part</h2><p>in brief</header><p>{EXTRA_TEXT}</section>",
    "header of a card": f'<div><div class="card-header">Facts</div><div>{EXTRA_TEXT}</div></div>',
    "list to tick": "<ul><li><label><input type=checkbox>2 onions</label>"
    '<li><input type="checkbox" id="salt"><label for="salt">salt</label></ul>',
    "label of a value": "<p><label>Serves:</label> four</p>",
    "topic named like buttons": f'<section id="market-share"><h2>Sellers</h2><p>{EXTRA_TEXT}</section>',
    "topic named like a notice": f'<div id="informed-consent"><h2>Ethics</h2><p>{EXTRA_TEXT}</div>',
    "column named like comments": '<table><tr><td>Pears<td class="comment">ripe'
    '<tr><td>Plums<td class="share">3%</table>',
    "log of versions": "".join(
        f"<div><p>Version {i} 2020-01-02<p>{EXTRA_TEXT}</div>" for i in "123"
    ),
    "log of updates": "".join(
        f"<div><p>Updated May {i}, 2020<p>{EXTRA_TEXT}</div>" for i in "123"
    ),
    "page builder": f'<div class="my-widget"><div class="widget-container"><p>{EXTRA_TEXT}</div></div>',
}
RESULT_ROWS = "".join(f"<p>Team {i} won {i % 7}</p>" for i in range(200))
SMALL_PRINT = "".join(f"<p>Shop {i}</p>" for i in range(6))
VERSES = f"<p>{EXTRA_TEXT[:40]}</p>" * 7
SHORT_AND_LONG = "".join(f"<p>Step {i}</p><p>{EXTRA_TEXT}</p>" for i in range(4))
# (page, article) pairs with no classes, IDs or semantic tags, so text density is the only signal.
CLUSTERING_CASES = {
    "more text in a list of results": (
        f"<div>{RESULT_ROWS}</div>{LINKS}<div>{BODY}</div>",
        BODY,
    ),
    "flat between small print": (
        f"{SMALL_PRINT}{LINKS}{BODY}{LINKS}{SMALL_PRINT}",
        BODY,
    ),
    "sparse box in the frame": (f"<div>{BODY}<div>{SMALL_PRINT}</div></div>", BODY),
    "cells": (
        f"<table><tr><td>{RESULT_ROWS}{LINKS}<td>{BODY}<td>{LINKS}{RESULT_ROWS}</table>",
        BODY,
    ),
}
SMOOTHING_CASES = {
    "flat and ending in verses": (f"{LINKS}{BODY}{VERSES}{LINKS}", BODY + VERSES),
    "one long notice among links": (
        f"<div>{LINKS}<p>{make_prose(80, 9)}</p>{LINKS}</div><div>{SHORT_AND_LONG}</div>",
        SHORT_AND_LONG,
    ),
    "flat with a far footer": (f"{LINKS}{BODY}{LINKS}<p>{BLURB}</p>{LINKS}", BODY),
}
FRAGMENTS = (
    "<p> </p> <div> </div> <article> <h1> <li> <ul> <td> <tr> <table> </table> <br> <b> </a> <nav> "
    "<main> <form> <section> <script> <!-- --> <![x <? &#x110000; &amp < > word <html> </html>"
).split() + [
    '<a href="">',
    "several plain words ",
    "<h2>",
    "<h3>Comments</h3>",
    '<div class="ad">',
]


def extract_all_blocks(markup):
    parts = re.split("<[^>]*>", re.sub(r"</?(a|b|label)\b[^>]*>", "", markup))
    return "\n".join(
        filter(None, (" ".join(html.unescape(part).split()) for part in parts))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize("part", INNER_PARTS)
@pytest.mark.parametrize("frame_tag", ["article", "div"])
@pytest.mark.parametrize("order", ["{part}{0}{1}", "{0}{part}{1}", "{1}{0}{part}"])
def test_keeps_article_content_resembling_boilerplate(part, frame_tag, order):
    inner = HEADLINE + order.format(LEAD, REST, part=INNER_PARTS[part])
    page = f"<div>{LINKS}</div><{frame_tag}>{inner}</{frame_tag}><div><p>{BLURB}</div>"
    assert main_text(page) == extract_all_blocks(inner)


@pytest.mark.parametrize("opening", ["Version 2 2020-01-02", "Kim says:"])
@pytest.mark.parametrize("frame_tag", ["article", "div"])
def test_keeps_comment_like_blocks_followed_by_article_text(opening, frame_tag):
    inner = (
        HEADLINE + LEAD + f"<div><p>{opening}</p><p>{EXTRA_TEXT}</p></div>" * 3 + REST
    )
    page = f"<div>{LINKS}</div><{frame_tag}>{inner}<section>{COMMENTS}</section></{frame_tag}>"
    assert main_text(page) == extract_all_blocks(inner)


@pytest.mark.parametrize(
    "inner", [f"{LEAD}<div>{REST}</div>", f"<div><p>{EXTRA_TEXT}</p>" * 50]
)
def test_keeps_leading_paragraphs_when_headline_is_missing(inner):
    assert main_text(
        f"<p>{BLURB}</p><div>{LINKS}</div><div>{inner}"
    ) == extract_all_blocks(inner)


def test_extracts_article_from_widget_containers():
    widgets = (
        f'<div class="elementor-widget-container"><p>{text}</div>'
        for text in PARAGRAPHS
    )
    assert (
        main_text(f"<article>{HEADLINE}{''.join(widgets)}</article><p>{BLURB}")
        == ARTICLE
    )


def test_removes_footer_from_page_without_classes_or_headline():
    assert main_text(
        f"<div>{LINKS}</div><div>{BODY}</div><div><p>{BLURB}"
    ) == extract_all_blocks(BODY)


@pytest.mark.parametrize("name", CLUSTERING_CASES)
def test_clustering_finds_article_without_semantic_markup(name, monkeypatch):
    page, article = CLUSTERING_CASES[name]
    assert main_text(page) == extract_all_blocks(article)
    monkeypatch.setattr(
        html_density, "in_dense_cluster", lambda points: points[:, 0] >= 0
    )
    assert main_text(page) != extract_all_blocks(article)


@pytest.mark.parametrize("name", SMOOTHING_CASES)
def test_smoothing_finds_article_without_semantic_markup(name):
    page, article = SMOOTHING_CASES[name]
    assert main_text(page) == extract_all_blocks(article)
    assert main_text(page, smoothing=0) != extract_all_blocks(article)


def test_boilerplate_only_page_yields_empty_text():
    assert (
        main_text(f'<nav>{LINKS}</nav><div class="notice">{BODY}</div><footer>{BLURB}')
        == ""
    )
    assert main_text(f"<header>{HEADLINE}<nav>{LINKS}</nav>{BLURB}</header>") == ""


def test_keeps_lists_tables_and_blockquotes():
    inner = "<h2>Part</h2><ul><li>a<li>b</ul><table><tr><td>1<td>2</table>"
    page = f"<div>{LINKS}</div><div>{HEADLINE}{BODY}{inner}<blockquote><p>c</blockquote></div>"
    assert main_text(page) == f"{ARTICLE}\nPart\na\nb\n1\n2\nc"


def test_prefers_short_article_over_long_unlabelled_comments():
    page = (
        f'<div class="a">{HEADLINE}<p>Just this.</div><div class="b">{COMMENTS}</div>'
    )
    assert main_text(page) == f"{TITLE}\nJust this."


def test_keeps_self_linking_headings_in_nested_sections():
    sections = (
        f'<section><h2><a href="#s">Part</a></h2><div><p>{text}' for text in PARAGRAPHS
    )
    page = f"<div>{LINKS}</div><main>{HEADLINE}{'</section>'.join(sections)}</main>"
    assert main_text(page) == "\nPart\n".join([TITLE, *PARAGRAPHS])


def test_removes_inline_ads_but_keeps_code_comments():
    page = '<p>Plain <span class="ad">Buy now</span> text<pre>x = 1 <i class="comment"># one</i>'
    assert main_text(page) == "Plain text\nx = 1 # one"


def test_inline_markup_spacing_and_character_references():
    page = "<p>  un<b>bro</b>ken\n\t&lt;p&gt; &amp;amp; caf&eacute;&nbsp;"
    page += '<a href="/">&#x263A;</a> </p>'
    assert main_text(page) == "unbroken <p> &amp; café ☺"


def test_smoothing_preserves_sum_and_clustering_separates_dense_from_sparse():
    assert gaussian_smooth(np.eye(9)[4], 1.0).sum() == pytest.approx(1)
    points = np.array(
        [[0.01, 0], [0.04, 0.1], [0.2, 0.9], [0.75, 0.3], [0.8, 0.5], [0.9, 0]]
    )
    assert in_dense_cluster(points).tolist() == [False] * 2 + [True] * 4


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_keeps_all_text_in_long_deeply_nested_pages():
    assert main_text("<div>" * 5_000 + "<p>a b" * 20_000) == "\n".join(["a b"] * 20_000)
    items = "<li><ul>" + "<b>" * 20_000 + "<li>a b</li>" * 20_000
    assert main_text(items) == "\n".join(["a b"] * 20_000)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, "old"),
        ("", None),
        (LINKS, "old"),
        ("plain", "old"),
        ("plain", "old"),
    ]
    pages = make_df(spark, rows, "html string, TEXT string")
    expected = [(page, "plain" if page == "plain" else "") for page, _ in rows]
    assert_rows(extract_main_text(pages), expected)
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_articles_from_supplied_pages_without_shuffle(spark, data_dir):
    def build_expected_row(page):
        text = extract_all_blocks(
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        return page.page_id, page.url, text, len(text)

    result = page_texts(spark, data_dir)
    assert_rows(
        result,
        map(build_expected_row, read_text_table(spark, data_dir, "pages").collect()),
    )
    assert "Exchange" not in get_executed_plan(result)
