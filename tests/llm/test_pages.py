"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import math
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm import queries
from closebook.llm.pages.dom import PARAGRAPHS, parse
from closebook.llm.pages.extraction import (
    Page,
    composite_density,
    extract_main_text,
    main_text,
)
from tests.llm.samples import sorted_rows, table

FIRST_PARAGRAPH = (
    "The harbour was quiet that morning, and the boats lay still under a low grey sky. "
    * 3
    + "Nobody spoke."
)
SECOND_PARAGRAPH = (
    "By noon the wind had turned, and the first of the crews went down to see to their nets. "
    * 2
    + "It rained."
)
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"A quiet day\n{FIRST_PARAGRAPH}\nShort.\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENT_HTML = (
    "<p>" + "What a long comment this reader has written here. " * 30 + "</p>"
)
COOKIE_NOTICE = "We use cookies to improve your visit and to measure our audience. By staying on this site you agree to that."
ADDRESS = (
    "Harbour Press Ltd, 12 Quay Street, Porthaven. Registered company number 1234567."
)

MARKUP_FRAGMENTS = "<p> </p> <div> </div> <li> <nav> <article> <a href=x> <![ <!-- <svg> < &# ; x".split()
COLUMNS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "html": pa.string(),
    "text": pa.string(),
}

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article><header><h1>A quiet day</h1></header>"
    f"<div>{BODY_HTML}</div><footer>Filed here</footer></article><aside>{COMMENT_HTML}</aside></main><footer>Legal</footer>",
    "named": f'<div id="header">Site</div><div class="cookieNotice">{COMMENT_HTML}</div><div class="with-sidebar"><div>'
    f'<h1>A quiet day</h1><div>{BODY_HTML}</div></div><div class="sidebar">{COMMENT_HTML}</div></div>'
    f'<div id="comments">{COMMENT_HTML}',
    "unnamed": f"<div>{NAV_LINKS_HTML}</div><div><h2>A quiet day</h2>{BODY_HTML}</div><div>{NAV_LINKS_HTML}</div><div>All rights kept</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td><h1>A quiet day</h1>{BODY_HTML}<tr><td>{NAV_LINKS_HTML}<td>Imprint</table>",
    "form around all": f"<form><div>{NAV_LINKS_HTML}</div><div><h1>A quiet day</h1>{BODY_HTML}</div></form><form>Sign up</form>",
    "interrupted": f"<div>{NAV_LINKS_HTML}</div><div><div><h1>A quiet day</h1><p>{FIRST_PARAGRAPH}</p></div><div>{NAV_LINKS_HTML}</div>"
    f"<div><p>Short.<p>{SECOND_PARAGRAPH}</div></div>",
    "cluttered inside": f'<article><h1>A quiet day</h1><p>{FIRST_PARAGRAPH}<span class="ad">Buy</span></p>{NAV_LINKS_HTML}<p hidden>No</p>'
    f'<script>let a = "</p>"</script><form><p>Mail us</p></form><p>Short.</p><p>{SECOND_PARAGRAPH}</p>'
    f'<section class="comments"><article>{COMMENT_HTML}</article></section></article>',
    "teasers": f'<div class="post has-comments"><h2>A quiet day</h2>{BODY_HTML}</div>'
    f"<div><article><p>More from the coast</p></article>{NAV_LINKS_HTML}</div>",
    "story in a widget": f'{NAV_LINKS_HTML}<div class="widget Blog"><h3>A quiet day</h3>{BODY_HTML}</div><p>Since 1999</p>',
    "widget under its heading": f'<h3>A quiet day</h3><div class="widget Blog">{BODY_HTML}</div>',
    "page builder": f'<nav>{NAV_LINKS_HTML}</nav><h1>A quiet day</h1><div class="builder-widget-container">{BODY_HTML}</div>',
    "widget per paragraph": '<div><div class="widget"><h1>A quiet day</h1></div>'
    + "".join(
        f'<div class="text-editor-widget"><p>{line}</p></div>'
        for line in (FIRST_PARAGRAPH, f"Short.<br>{SECOND_PARAGRAPH}")
    ),
    "topic as a class": f'<main><h1>A quiet day</h1><article class="post social-science">{BODY_HTML}</article></main>',
    "topic as an id": f'<article><h1>A quiet day</h1><section id="social-history">{BODY_HTML}</section></article>',
    "lesser chapter": f'<article><h2 id="comments">A quiet day</h2><p>{FIRST_PARAGRAPH}</p><section id="related-work">'
    f'<h2 id="related-work">Short.</h2><p>{SECOND_PARAGRAPH}</p></section></article>',
    "unclosed button": f"<div><button>Menu</div><article><h1>A quiet day</h1><button>Share{BODY_HTML}</article>",
    "unmarked notice and footer": f"<div>{COOKIE_NOTICE}</div><div>{NAV_LINKS_HTML}</div><div><h1>A quiet day</h1>{BODY_HTML}</div>"
    f"<div><p>{ADDRESS}</p></div>",
    "unmarked in a wrapper": f"<div><div>{NAV_LINKS_HTML}</div><article><h1>A quiet day</h1>{BODY_HTML}</article><p>{ADDRESS}</p>"
    f"<div>{COOKIE_NOTICE}</div></div>",
    "line breaks": f"<div>{NAV_LINKS_HTML}</div><div><b>A quiet day</b><br>{FIRST_PARAGRAPH}<br><br>Short.<br/>{SECOND_PARAGRAPH}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        main_text(
            f"<html><head><title>Site</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("tag", ["main", "div"])
def test_prefers_main_content_over_teaser_with_heading(tag):
    teaser = "<article><h1>Next story</h1><p>One line.</p></article>"
    assert (
        main_text(f"<{tag}><h1>A quiet day</h1>{BODY_HTML}</{tag}>{teaser}")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_boilerplate_around_short_article(tag):
    page = f"<div><p>{COOKIE_NOTICE} {ADDRESS}</div>{NAV_LINKS_HTML}<{tag}><h1>A quiet day</h1><p>{FIRST_PARAGRAPH}</{tag}><div>{ADDRESS}</div>"
    assert main_text(page) == f"A quiet day\n{FIRST_PARAGRAPH}"


@pytest.mark.parametrize("wrapper", ["<div>{}</div>", "{}"])
def test_preserves_intro_and_conclusion_of_long_article(wrapper):
    intro = wrapper.format(f"<h1>A quiet day</h1><p>{FIRST_PARAGRAPH}")
    conclusion = wrapper.format(f"<p>{FIRST_PARAGRAPH}")
    lines = main_text(
        f"<nav>{NAV_LINKS_HTML}</nav>{intro}<div>{BODY_HTML * 9}</div>{conclusion}"
    ).split("\n")
    assert lines == [
        "A quiet day",
        FIRST_PARAGRAPH,
        *[FIRST_PARAGRAPH, "Short.", SECOND_PARAGRAPH] * 9,
        FIRST_PARAGRAPH,
    ]


def test_preserves_paragraphs_outside_block_with_heading():
    assert (
        main_text(
            f"<p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}<div><h2>A quiet day</h2>{BODY_HTML}</div>"
        )
        == f"{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}\n{ARTICLE_TEXT}"
    )


def test_preserves_all_sibling_articles():
    articles_html = "".join(
        f"<article><h2>{hour}</h2><div>{BODY_HTML}</div></article>" for hour in range(3)
    )
    expected = "\n".join(
        f"{hour}\n{FIRST_PARAGRAPH}\nShort.\n{SECOND_PARAGRAPH}" for hour in range(3)
    )
    assert (
        main_text(f"<nav>{NAV_LINKS_HTML}</nav><main>{articles_html}</main>")
        == expected
    )


@pytest.mark.parametrize("wrapper", ["<main>{}</main>", "{}"])
@pytest.mark.parametrize("paragraphs", [20, 200])
def test_preserves_sections_of_very_different_lengths(wrapper, paragraphs):
    sections = [
        [f"To begin. {FIRST_PARAGRAPH}"],
        [FIRST_PARAGRAPH] * paragraphs,
        [f"To end. {FIRST_PARAGRAPH}"],
    ]
    markup = "".join(
        "<section>" + "".join(f"<p>{line}</p>" for line in lines) + "</section>"
        for lines in sections
    )
    expected = [line for lines in sections for line in lines]
    assert (
        main_text(f"<nav>{NAV_LINKS_HTML}</nav>{wrapper.format(markup)}").split("\n")
        == expected
    )


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        (
            '<p>Ask for <span id="informed-consent">informed consent</span> first.',
            ["Ask for informed consent first."],
        ),
        (
            '<table><tr><td><a href="/">Oslo</a><td><a href="/">Norway</a><td>7</table>',
            ["Oslo", "Norway", "7"],
        ),
        (
            '<div>See <a href="/">the full report of the board</a>.</div>',
            ["See the full report of the board."],
        ),
    ],
)
def test_element_ids_and_links_do_not_mark_content_as_boilerplate(markup, lines):
    assert main_text(
        f"{NAV_LINKS_HTML}<article><h1>A quiet day</h1>{BODY_HTML}{markup}</article>"
    ) == "\n".join([ARTICLE_TEXT, *lines])


def test_best_subtree_and_threshold_match_brute_force():
    rng = random.Random(0)

    def generate_html(depth):
        if not depth or rng.random() < 0.3:
            return rng.choice(
                ["<p>{}</p>", "{}", '<a href="/">{}</a>', "<b>{}</b>"]
            ).format("w " * rng.randrange(40))
        tag = rng.choice(["div", "div", "section", "nav"])
        class_name = rng.choice(["", "", "", "widget", "social-life"])
        return f'<{tag} class="{class_name}">{"".join(generate_html(depth - 1) for _ in range(rng.randrange(5)))}</{tag}>'

    def get_path_to_root(node):
        return [node, *get_path_to_root(node.parent)] if node else []

    def compute_weighted_density_sum(node, body):
        if node.is_furniture or node.tag in PARAGRAPHS:
            return 0
        density_sum = sum(
            child.weight * composite_density(child, body) for child in node.children
        )
        return density_sum * math.prod(
            ancestor.weight for ancestor in get_path_to_root(node)
        )

    for _ in range(300):
        page = Page(parse(generate_html(4) + generate_html(4)))
        best_node = max(
            page.nodes, key=lambda node: compute_weighted_density_sum(node, page.body)
        )
        assert page.best is best_node
        assert page.threshold == min(
            composite_density(node, page.body) for node in get_path_to_root(best_node)
        )


def test_normalizes_html_entities_inline_markup_and_whitespace():
    page = '<p> Fish &amp;\n chips&#33; un<b>break</b>able <a href="/">a link</a> &lt;b&gt; <!-- no --></p><p> </p>'
    assert main_text(page) == "Fish & chips! unbreakable a link <b>"


def test_composite_density_matches_published_formula():
    body, block, *_ = parse(
        f'<div><p>{"t" * 90}<a href="/">{"l" * 10}</a></p></div><p>{"o" * 100}</p>'
    )
    base = math.log(100 / 90 * 10 + 10 / 200 * 100 + math.e)
    assert composite_density(block, body) == pytest.approx(
        100 / 2 * math.log(100 / 10 * 2 / 1, base)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    text = main_text(" ".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_articles_from_sample_pages(spark, sample):
    def extract_expected_text(page):
        blocks = re.split(
            r"</?(?:h1|p|br)>",
            re.search(r"(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = queries.read(spark, sample, "pages").collect()
    expected = [
        (page.page_id, page.url, text := extract_expected_text(page.html), len(text))
        for page in pages
    ]
    assert sorted_rows(queries.main_texts(spark, sample)) == sorted_rows(expected)


def test_edge_case_rows_and_empty_table(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        ("no markup 🙂", "no markup 🙂"),
        ("<div><article>" * 10_000 + "deep", "deep"),
        ("<p>many</p>" * 20_000, "\n".join(["many"] * 20_000)),
        (f"&#{'9' * 5000};", "�"),
    ] * 2
    pages_df = table(spark, [(None, None, page, "x") for page, _ in cases], **COLUMNS)
    assert sorted_rows(extract_main_text(pages_df)) == sorted_rows(
        (None, None, text, len(text)) for _, text in cases
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0
