"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundtime.llm import jobs
from groundtime.llm.html_text import (
    BAD,
    GOOD,
    NEARLY_GOOD,
    SHORT,
    STOP_WORDS,
    Block,
    BlockRules,
    classify_block,
    extract_main_text,
    extract_page_text,
)
from groundtime.session import create_small_dataframe
from tests.helpers import assert_rows
from tests.llm.texts import generate_prose, words

FIRST = generate_prose(30, 1)
SECOND = generate_prose(30, 2)
MEDIUM = generate_prose(16, 3)
KEYWORDS = " ".join(words(40, 4))


@pytest.mark.parametrize(
    ("text", "link_density", "label"),
    [
        (FIRST, 0, GOOD),
        (FIRST, 0.3, BAD),
        (MEDIUM, 0, NEARLY_GOOD),
        (KEYWORDS, 0, BAD),
        ("Of the day", 0, SHORT),
    ],
    ids=["prose", "links", "medium", "no stop words", "short"],
)
def test_first_pass_classifies_by_link_density_length_and_stop_words(
    text, link_density, label
):
    assert classify_block(Block(text, link_density), BlockRules()) == label


def test_short_blocks_are_classified_by_neighbours_without_semantic_markup():
    blocks = [
        '<a href="/">Home</a> | <a href="/n">News</a>',
        "Good morning",
        "<h1>Title</h1>",
        FIRST,
        "Between.",
        SECOND,
    ]
    blocks += [MEDIUM, "Print this", KEYWORDS, MEDIUM, "© 2021"]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert extract_page_text(page).split("\n\n") == [
        "Title",
        FIRST,
        "Between.",
        SECOND,
        MEDIUM,
    ]


def reference_classify_blocks(blocks):
    def classify_first_pass(text, is_link):
        stop_words = [
            word for word in text.lower().replace(".", "").split() if word in STOP_WORDS
        ]
        density = len(stop_words) / len(text.split())
        if is_link or len(text) < 70:
            return BAD if is_link else SHORT
        return (
            GOOD
            if density >= 0.2 and len(text) >= 140
            else NEARLY_GOOD if density >= 0.15 else BAD
        )

    labels = [BAD, *(classify_first_pass(*block) for block in blocks), BAD]
    for i, (text, _) in enumerate(blocks, start=1):
        nearest_labels = [
            next(label for label in side if label in (GOOD, BAD))
            for side in (labels[i::-1], labels[i:])
        ]
        if nearest_labels.count(GOOD) >= (1 if labels[i] == NEARLY_GOOD else 2):
            yield text


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([FIRST, MEDIUM, KEYWORDS, "Read on"]),
            st.sampled_from([0, 0, 0, 1]),
        )
    )
)
def test_plain_paragraphs_match_two_pass_reference(blocks):
    page = "".join(
        f'<p><a href="/">{text}</a>' if is_link else f"<p>{text}"
        for text, is_link in blocks
    )
    assert extract_page_text(page) == "\n\n".join(reference_classify_blocks(blocks))


@pytest.mark.parametrize(
    "switched_off",
    [
        {"max_link_density": 1},
        {"short_length": 0, "long_length": 0},
        {"low_stop_density": 0, "high_stop_density": 0},
    ],
    ids=["links", "length", "stop words"],
)
def test_disabling_any_rule_changes_output(switched_off):
    page = f'<p><a href="/">{SECOND}</a><p>{FIRST}<p>{KEYWORDS}<p>Back to the top'
    assert (
        extract_page_text(page)
        == FIRST
        != extract_page_text(page, BlockRules(**switched_off))
    )


def test_keeps_content_whose_attributes_or_links_resemble_boilerplate():
    page = f"""<main><header><h1><a href="/">Title</a></h1></header><p>{FIRST}
        <section id="related-work"><h2 id="search">Search</h2><p>{SECOND}<p>{KEYWORDS}</section>
        <pre><code>x <span class="comment"># one</span></code></pre><p>y <span class="hljs-comment"># two</span>
        <p>See <a href="/">the whole report of the working group</a>.<p>{MEDIUM}
        <div class="related-reading"><a href="/">Another story.</a></div><div class="related-posts">{FIRST}</div>"""
    expected = ["Title", FIRST, "Search", SECOND, KEYWORDS, "x # one", "y # two"]
    assert extract_page_text(page).split("\n\n") == [
        *expected,
        "See the whole report of the working group.",
        MEDIUM,
    ]
    wrapped_page = f'<div class="content-sidebar-wrap"><article><h2>Title</h2><p>{FIRST}</article><aside>{MEDIUM}</aside>'
    assert extract_page_text(wrapped_page).split("\n\n") == ["Title", FIRST]


@pytest.mark.parametrize(
    "sentence",
    [
        "Самолёт стоит у трапа уже сорок минут. ",
        "飛行機は駐機場に止まっています。",
        "Samolot stoi przy bramce już godzinę. ",
    ],
)
def test_keeps_prose_in_languages_without_stop_word_list(sentence):
    paragraph = (sentence * 5).strip()
    word_list = re.sub("[.。]", " |", sentence * 5)
    page = f"<p>{word_list}<p>{paragraph}<p>Short<p>{paragraph}"
    assert extract_page_text(page).split("\n\n") == [paragraph, "Short", paragraph]


def test_removes_boilerplate_inside_and_outside_article():
    page = f"""<title>Site</title><style>p {{}}</style><body class="with-sidebar"><header>{FIRST}</header>
        <div class="cookieNotice">{FIRST}</div><article class="post tag-ads"><header><h1>Title</h1></header>
        <p>{FIRST}<script>let p = "</p>";</script><div class="ad">{SECOND}</div>Short.<p hidden>{SECOND}
        <form><label>{SECOND}</label></form><p>{KEYWORDS} <span class="share">Share</span>
        <section id="comments"><article><p>{SECOND}</article></section></article>
        <div>{SECOND}</div><aside>{SECOND}</aside><footer>{SECOND}</footer>"""
    assert extract_page_text(page).split("\n\n") == ["Title", FIRST, "Short.", KEYWORDS]


@pytest.mark.parametrize("tag", ["div", "td", "article"])
def test_selects_titled_section_over_unlabelled_notices_and_comments(tag):
    sections = [
        f"<p>{SECOND}</p>",
        f"<h1>Title</h1><p>{FIRST}<p>{KEYWORDS}<p>{MEDIUM}<p>The end.",
        f"<p>Kim</p><p>{SECOND}</p>",
    ]
    page = "".join(f"<{tag}>{section}</{tag}>" for section in sections)
    assert extract_page_text(page).split("\n\n") == [
        "Title",
        FIRST,
        KEYWORDS,
        MEDIUM,
        "The end.",
    ]


@pytest.mark.parametrize(
    "frame",
    ["form", 'div class="layout-sidebar-left"', 'article class="post comments-open"'],
)
def test_keeps_article_inside_wrapper_that_resembles_boilerplate(frame):
    inner_html = f'<nav>{MEDIUM}</nav><h1>Title</h1><p>{FIRST}<p>{SECOND}<div class="comments">{MEDIUM}</div>'
    assert extract_page_text(f"<{frame}>{inner_html}").split("\n\n") == [
        "Title",
        FIRST,
        SECOND,
    ]
    assert extract_page_text(f"<main>Brief.</main><{frame}>{inner_html}") == "Brief."
    assert (
        extract_page_text(f"<{frame}><p>{FIRST}")
        == extract_page_text(f"<aside>{inner_html}")
        == ""
    )


def test_handles_entities_whitespace_line_breaks_and_unclosed_tags():
    page = "<main><p> a&amp;b &lt;i&gt;\n\t&#233;&nbsp;&#x1F600; un<b>broken<br>line<br> <br>next"
    page += "<ul><li>one<li>two<!-- x -->"
    assert extract_page_text(page) == "a&b <i> é 😀 unbroken line\n\nnext\n\none\n\ntwo"


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&;#![]-\"'= \0",
                "p",
                "a href",
                "article",
                "br",
                "script",
                "x",
                "9" * 5000,
            ]
        )
    )
)
def test_handles_malformed_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text("<main>" + "".join(fragments)).split("\n\n")
    )


def test_decodes_numeric_character_references_of_any_length():
    assert extract_page_text(f"<main>&#{'0' * 5000}65; &#{'9' * 5000};") == "A �"


def test_handles_edge_case_rows(spark):
    long_page = "<div>" * 20_000 + f"<p>{FIRST}</p>" * 5000
    rows = [
        (1, None, "old"),
        (None, "", None),
        (2, long_page, "old"),
        *[(3, f"<p>{FIRST}", "old")] * 2,
    ]
    pages = create_small_dataframe(
        spark, rows, "page_id long, html string, text string"
    )
    expected = [
        (1, ""),
        (None, ""),
        (2, "\n\n".join([FIRST] * 5000)),
        (3, FIRST),
        (3, FIRST),
    ]
    assert_rows(extract_main_text(pages).drop("html"), expected)
    assert extract_main_text(pages.limit(0)).count() == 0
    assert_rows(
        extract_main_text(spark.sql("SELECT '<main>a' || string(x'ff') AS html")).drop(
            "html"
        ),
        [("a�",)],
    )


def test_job_extracts_article_from_each_page(spark, small_tables):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = pq.read_table(f"{small_tables}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    assert_rows(jobs.page_main_text(spark, small_tables), expected)
