"""Tests for article extraction from semantic HTML, plain div layouts and malformed markup."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflife.llm import queries
from shelflife.llm.html_tree import parse_page
from shelflife.llm.main_text import ScoredTree, extract_article, extract_main_text
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import frame, read_stored_rows

# The article text and page layouts are synthetic test data.
FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower fields, the road and the mill were wet."
SECOND_PARAGRAPH = "Engineers, who had warned of this for years, opened the sluices shortly before noon."
COOKIE_NOTICE = "We use cookies, pixels and similar things, so please accept them all."
LINKS = (
    "<ul>"
    + '<li><a href="/more">Another story, and more, that you may like</a>' * 9
    + "</ul>"
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"

LAYOUTS = {
    "marked up": f"""<header><h1>Site</h1>{COOKIE_NOTICE}</header><nav>{LINKS}</nav><main><article>
        <header><h1>Flood</h1><p>By a reporter</p></header>{BODY}<footer>{COOKIE_NOTICE}</footer>
        </article><p>{COOKIE_NOTICE}</p></main><aside><p>{COOKIE_NOTICE}</p></aside><footer>{COOKIE_NOTICE}</footer>""",
    "named divisions": f"""<div class="cookieNotice">{COOKIE_NOTICE}</div><div class="page has-sidebar">
        <div id="story"><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><div class="ad-slot">{COOKIE_NOTICE}</div>
        <p>{SECOND_PARAGRAPH}<span class="share">Share</span></p></div><div id="sidebar">{BODY}</div></div>""",
    "nameless divisions": f"""<div>{LINKS}</div><div><h1>Flood</h1>{BODY}<div>{LINKS}</div></div>
        <div>{COOKIE_NOTICE}</div>""",
    "long comments": f"""<article><h1>Flood</h1>{BODY}<section id="comments">
        {f"<article><p>{COOKIE_NOTICE * 5}</p></article>" * 20}</section></article>""",
    "nameless comments": f"""<div class="x1"><h1>Flood</h1>{BODY}</div><div class="x2">
        {f'<div><a href="/reader">A reader</a><p>{COOKIE_NOTICE}</p></div>' * 9}</div>""",
    "captioned comments": f"""<div class="x1"><h1>Flood</h1>{BODY}<div>Advertisement</div></div>
        <div class="x2"><h3>9 Comments</h3>{f"<p>{COOKIE_NOTICE}</p>" * 9}</div>""",
    "lead apart": f"""<div id="content"><h1>Flood</h1><div class="lead">{FIRST_PARAGRAPH}</div>
        <div class="text"><p>{SECOND_PARAGRAPH}</p></div></div><div class="x2">{BODY}</div>""",
    "named wrapper": f"""<div id="main"><div class="x1"><h2>Flood</h2>{BODY}</div>
        <div class="x2"><p>About us</p><p>Since 1990</p></div></div>""",
    "divisions as paragraphs": f"""<DIV title="a > b"><DIV>Flood</DIV><DIV>{FIRST_PARAGRAPH}</DIV>
        <DIV>{SECOND_PARAGRAPH}</DIV></DIV><DIV>{COOKIE_NOTICE}</DIV>""",
    "split in two": f"""<div><h1>Flood</h1><div class="text"><p>{FIRST_PARAGRAPH}</p></div>
        <div class="advert">{COOKIE_NOTICE}</div><div class="text"><p>{SECOND_PARAGRAPH}</p></div></div>""",
    "page in a form": f"""<form><div><h1>Flood</h1>{BODY}</div></form>
        <form><p>{COOKIE_NOTICE}</p><select><option>One</select><button>Send</button></form>""",
    "table layout": f"<table><tr><td>{LINKS}<td><h1>Flood</h1>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}</table>",
    "never closed": f"""<title>Site</title><script>var end = "</p></article>";</script><article>
        <h1>Flood<p><b>{FIRST_PARAGRAPH}<br><p hidden>{COOKIE_NOTICE}</p><![if old]><p>{SECOND_PARAGRAPH}<!-- {COOKIE_NOTICE} <p""",
    "comment mark in a script": f'<script>var s="<!--";</script><div><h1>Flood</h1>{BODY}</div>',
    "comment mark in an attribute": f'<div><h1>Flood</h1><img alt="<!-- x">{BODY}</div>',
    "wrapper named like a header": f"""<div class="page sticky-header"><main><article>
        <h1>Flood</h1>{BODY}</article></main></div>""",
    "wrapper named like a sidebar": f"""<div><h1><a href="/">Site</a></h1></div>
        <div class="content-sidebar-wrap"><div><h2>Flood</h2>{BODY}</div>
        <div class="sidebar">{BODY * 5}</div></div>""",
    "second headline in a form": f"<form><nav>{LINKS}</nav><div><h2>Flood</h2>{BODY}</div></form>",
    "open for comments": f'<article class="post comments-open"><h2>Flood</h2>{BODY}</article>',
    "posted in a widget": f"""<div class="widget"><div class="post"><h3>Flood</h3>{BODY}</div>
        </div><div>{COOKIE_NOTICE}</div>""",
    "wrapper named only like furniture": f"""<div class="sidebar-wrapper"><div><h2>Flood</h2>
        {BODY}</div></div>""",
    "header of the main element": f"<main><header><h1>Flood</h1></header>{BODY}</main>",
    "caption before the headline": f"<article><p>Advertisement</p><h1>Flood</h1>{BODY}</article>",
    "footer that names itself": f"""<div><h2>Flood</h2>{BODY}</div>
        <div id="footer"><h1>Footer</h1>{f"<p>{COOKIE_NOTICE}</p>" * 9}</div>""",
    "box around a form": f"""<article><h1>Flood</h1>{BODY}<div class="newsletter-offer">
        <h3>Join us</h3><p>{COOKIE_NOTICE}</p><form><input></form></div></article>""",
    "menu never closed": f"<nav>{LINKS}<div><h1>Flood</h1>{BODY}</div>",
}
WRAPPER_TAGS = [
    *(
        "div",
        "form",
        "main",
        "section",
        'div id="page"',
        'div class="page sticky-header"',
    ),
    *(
        'div class="content-sidebar-wrap"',
        'div class="nav-open"',
        'div class="sidebar-right"',
    ),
    *(
        'div class="layout fixed-footer"',
        'div class="ad-free"',
        'x-shell class="menu-closed"',
    ),
]
CONTENT_TAGS = [
    "div",
    "article",
    'div class="story"',
    'article class="post comments-open"',
]
BOILERPLATE_TAGS = [
    *(
        "footer",
        "aside",
        'div class="cookie-notice"',
        'section id="comments"',
        'div role="dialog"',
    ),
    *(
        'div class="ad-slot"',
        'div class="related-posts"',
        'div class="sidebar clearfix"',
    ),
    *(
        'div class="site-footer"',
        'div class="post-comments"',
        'div class="eu-cookie-banner"',
    ),
]


def wrap_in_tag(tag, content):
    return f"<{tag}>{content}</{tag.split()[0]}>"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_article(LAYOUTS[layout])
        == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@st.composite
def furniture(draw):
    heading = draw(st.sampled_from(["", "<h1>From us</h1>", "<h3>From us</h3>"]))
    content = draw(
        st.sampled_from(
            [
                COOKIE_NOTICE,
                LINKS,
                f"<p>{COOKIE_NOTICE}</p>",
                f"<p>{COOKIE_NOTICE}</p>" * 40,
            ]
        )
    )
    return draw(
        st.sampled_from(
            ["", *(wrap_in_tag(tag, heading + content) for tag in BOILERPLATE_TAGS)]
        )
    )


@settings(max_examples=500, deadline=None)
@given(st.data(), st.sampled_from(["h1", "h2"]), st.integers(1, 5))
def test_extracts_article_from_random_layouts_with_boilerplate(
    data, heading_tag, num_paragraphs
):
    def add_boilerplate(content):
        return data.draw(furniture()) + content + data.draw(furniture())

    paragraphs = ([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 3)[:num_paragraphs]
    article_html = wrap_in_tag(heading_tag, "Flood") + "".join(
        wrap_in_tag("p", text) for text in paragraphs
    )
    page = wrap_in_tag(
        data.draw(st.sampled_from(CONTENT_TAGS)), article_html + data.draw(furniture())
    )
    for wrapper in data.draw(st.lists(st.sampled_from(WRAPPER_TAGS), max_size=3)):
        page = wrap_in_tag(wrapper, add_boilerplate(page))
    assert extract_article(add_boilerplate(page)).split("\n") == ["Flood", *paragraphs]


@pytest.mark.parametrize("holder", CONTENT_TAGS)
@pytest.mark.parametrize(
    ("section", "heading"),
    [
        ('section id="related-work"', "Related work"),
        ('section id="social-impact"', "What it meant"),
        ('div class="cookie-recipe"', "Baking"),
        ('section id="baking-cookies"', "Baking cookies"),
        ("section", "Responses"),
        ("div", '<span id="Social_effects">Social effects</span>'),
    ],
)
def test_keeps_content_section_with_boilerplate_like_name(holder, section, heading):
    section_html = wrap_in_tag(section, f"<h2>{heading}</h2><p>{SECOND_PARAGRAPH}</p>")
    related_links = wrap_in_tag('div class="related-reading"', f"<h2>More</h2>{LINKS}")
    text = extract_article(
        wrap_in_tag(
            holder,
            f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{section_html}{related_links}",
        )
    )
    assert text.split("\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        re.sub("<.*?>", "", heading),
        SECOND_PARAGRAPH,
    ]


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_article("".join(wrap_in_tag(tag, BODY) for tag in BOILERPLATE_TAGS[:8]))
        == ""
    )


@pytest.mark.parametrize("tag", BOILERPLATE_TAGS[:8])
def test_removes_boilerplate_containing_the_only_h1(tag):
    page = wrap_in_tag(
        "article", BODY + wrap_in_tag(tag, f"<h1>From us</h1><p>{COOKIE_NOTICE}</p>")
    )
    assert extract_article(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_score_ties_are_broken_by_document_order():
    first, second = (f'<div class="story {n}"><h1>{n}</h1>{BODY}</div>' for n in "ab")
    assert [extract_article(page)[0] for page in (first + second, second + first)] == [
        "a",
        "b",
    ]


PARAGRAPHS = st.lists(
    st.tuples(st.text("x,", min_size=1, max_size=60), st.booleans()), min_size=2
)
TREES = st.recursive(
    st.tuples(PARAGRAPHS, st.just([])),
    lambda subtrees: st.tuples(PARAGRAPHS, st.lists(subtrees)),
)


@settings(deadline=None)
@given(TREES)
def test_scores_match_recursive_reference_scorer(tree):
    expected = []

    def render(paragraphs, children):
        """Record a div's expected score; return its HTML and descendant paragraphs with depths."""
        markup = [
            wrap_in_tag("p", wrap_in_tag("a href=x", t) if is_link else t)
            for t, is_link in paragraphs
        ]
        descendants = [(text, is_link, 0) for text, is_link in paragraphs]
        for child in children:
            child_markup, child_descendants = render(*child)
            markup.append(child_markup)
            descendants += [
                (text, is_link, depth + 1) for text, is_link, depth in child_descendants
            ]
        content_score = sum(
            ((len(text) >= 25) + text.count(",") + len(text) / 100)
            / (1, 2, 6, 9)[depth]
            for text, _, depth in descendants
            if depth < 4
        )
        non_link_chars = sum(
            len(text) for text, is_link, _ in descendants if not is_link
        )
        expected.append(
            content_score
            * non_link_chars
            / sum(len(text) for text, _, _ in descendants)
        )
        return wrap_in_tag("div", "".join(markup)), descendants

    scores = ScoredTree(*parse_page(render(*tree)[0], bool)).scores()
    assert sorted(scores.values()) == pytest.approx(sorted(expected))


def test_preserves_document_order_across_block_types():
    page = f"""<div><h2> A&nbsp;&amp;\n B&#33; </h2><p>{FIRST_PARAGRAPH}</p>
        <ul><li>un<i>broken</i><li>x<br>y</ul>
        <blockquote>No.</blockquote>loose &lt;b&gt;<p><a href="/source">The source</a></p></div>"""
    expected = [
        "A & B!",
        FIRST_PARAGRAPH,
        "unbroken",
        "x y",
        "No.",
        "loose <b>",
        "The source",
    ]
    assert extract_article(page).split("\n") == expected


def test_keeps_sibling_with_enough_prose():
    page = f'<div id="a">{BODY * 3}</div><div id="b">{BODY}</div><div id="c"><p>Legal<p>Map</div>'
    assert extract_article(page).split("\n") == [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 4


def test_keeps_all_article_sections():
    page = f"""<main><h1>Flood</h1><section><h2>First</h2>{BODY * 9}</section>
        <section><h2>Last</h2><p>Dry again.</p></section></main>"""
    expected = [
        "Flood",
        "First",
        *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 9,
        "Last",
        "Dry again.",
    ]
    assert extract_article(page).split("\n") == expected


@given(
    st.lists(
        st.sampled_from('< > </ <! <![ <!-- --> <? &# & ; = " p a li div h1 x'.split())
    )
)
def test_handles_malformed_markup(fragments):
    text = extract_article("".join(fragments))
    assert text == text.strip()


def test_handles_edge_case_pages(spark):
    deep_page = "<div>" * 50_000 + BODY
    long_page = "<article>" + "<p><b>word" * 50_000
    pages = [
        None,
        "",
        f"<nav>{LINKS}</nav>{LINKS}",
        "bare text",
        "bare text",
        deep_page,
        long_page,
    ]
    pages_df = frame(spark, "pages", [(n, None, page) for n, page in enumerate(pages)])
    expected = [
        "",
        "",
        "",
        "bare text",
        "bare text",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
        "\n".join(["word"] * 50_000),
    ]
    assert collect_sorted_rows(
        pages_df.select("page_id", extract_main_text("html"))
    ) == list(enumerate(expected))


def test_sample_corpus_matches_article_element_text(spark, sample_export):
    def reference_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return text, len(text)

    pages = read_stored_rows(sample_export, "pages", "page_id", "url", "html")
    expected = sort_rows(
        (page_id, url, *reference_article(page)) for page_id, url, page in pages
    )
    assert collect_sorted_rows(queries.page_texts(spark, sample_export)) == expected
