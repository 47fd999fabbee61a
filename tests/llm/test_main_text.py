"""Tests for main text extraction. All pages, names and comments are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm import queries
from ledgerloom.llm.html_tokens import WORD_KINDS, ParsedPage
from ledgerloom.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    fit_weights,
    label_by_markup,
)
from tests.llm.corpus import generate_text, values, with_conflicting_columns

TITLE = "A short title"
PARAGRAPHS = [
    generate_text(n, num_words) for n, num_words in enumerate((40, 3, 70, 25, 2))
]
ARTICLE_TEXT = "\n\n".join([TITLE, *PARAGRAPHS])
MENU_HTML = "<ul>" + "<li><a href='/x'>Some section</a>" * 6 + "</ul>"
NOISE = generate_text("noise", 30)
COMMENT = generate_text("comment", 45)
ADVERT_HTML = f"<div class='ad-slot'><div><a href=/buy><img src=x>Buy</a><p>{NOISE}</p></div></div>"


def build_body_html(embedded_html: str = "", markup: str = "<p>{}</p>") -> str:
    blocks = [markup.format(paragraph) + "\n" for paragraph in PARAGRAPHS]
    return "".join([*blocks[:-1], embedded_html, blocks[-1]])


LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1>{NOISE}</header><nav>{MENU_HTML}</nav><main><article><header><h1>{TITLE}</h1></header>"
        f"{build_body_html(ADVERT_HTML)}<footer>{NOISE}</footer></article><section id=comments>"
        f"{f'<article><p>{COMMENT * 9}</p></article>' * 3}</section></main><aside><p>{NOISE}</aside>"
    ),
    "classes": (
        f"<div class=cookieNotice><p>{NOISE}</p></div><div id=menu>{MENU_HTML}</div><div class='page has-sidebar'>"
        f"<div class=post><h1>{TITLE}</h1>{build_body_html(ADVERT_HTML)}<form><label>{NOISE}</label><input></form></div>"
        f"<div class=comment-list><p>{COMMENT * 9}</p></div></div><div class=site-footer>{NOISE}</div>"
    ),
    "unmarked": (
        f"<div>{MENU_HTML}</div><div><div><h1>{TITLE}</h1>{build_body_html()}</div>"
        f"<div>{f'<div><div><a href=/u>reader</a></div><p>{COMMENT}</p></div>' * 5}</div></div><div>{NOISE}</div>"
    ),
    **{
        markup: f"<div>{MENU_HTML}</div><div><h1>{TITLE}</h1>{build_body_html(markup=markup)}</div><div>{NOISE}</div>"
        for markup in ("<div>{}</div>", "<div><div><p>{}</div></div>", "{}<br><br>")
    },
    "table": f"<table><tr><td>{MENU_HTML}<td><h1>{TITLE}</h1>{build_body_html()}<td>{MENU_HTML}<tr><td>All rights kept</table>",
    "wrapped in a form": f"<form><nav>{MENU_HTML}</nav><div class=sidebar-layout><h1>{TITLE}</h1>{build_body_html()}</div></form>",
    "teasers": f"<div><h1>{TITLE}</h1>{build_body_html()}</div><div>{'<article><a href=/n>Next</a> up soon</article>' * 4}</div>",
}


def create_pages_df(spark, pages):
    return spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")


def extract_texts(spark, weights, *pages):
    return values(
        extract_main_text(
            with_conflicting_columns(create_pages_df(spark, pages)), weights
        ),
        "text",
        "page_id",
    )


@pytest.fixture(scope="module", params=["learned", "prior"])
def weights(request, spark, small_dir):
    training_df = (
        queries.read_corpus_table(spark, small_dir, "pages")
        if request.param == "learned"
        else create_pages_df(spark, [])
    )
    return fit_weights(label_by_markup(training_df))


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:stop])
        for start in range(len(scores) + 1)
        for stop in range(start, len(scores) + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([0, 2, -9, 2]) == slice(1, 2)


@given(
    st.lists(
        st.sampled_from(
            "< > </ / <p <div <b <li <td <a <br <svg <!-- --> <![ & # x = ' p div b".split()
        )
    )
)
def test_parses_malformed_markup(fragments):
    assert all(token.zone for token in ParsedPage("".join(fragments)).tokens())


def test_weights_are_positive_for_words_and_negative_for_tags(weights):
    assert all(
        weight > 0 if kind in WORD_KINDS else weight < 0
        for (_, kind), weight in weights.items()
    )


def test_generalizes_to_unseen_layouts(spark, weights):
    assert dict(
        zip(LAYOUTS, extract_texts(spark, weights, *LAYOUTS.values()))
    ) == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_decodes_entities_normalizes_whitespace_and_skips_hidden_content(
    spark, weights
):
    page = (
        "<title>no</title><article><p><a href=x>Fish</a> &amp;&nbsp;\n ch<b>ip</b>s &#x263A;<br>to go &lt;p&gt;"
        "<script>var p='</p><p>no';</script><!-- no --><style>p{}</style> now<span hidden>no</span>"
        "<noscript><div>no</div></noscript><ul><li>first thing<li><code><i class=comment>second</i> thing</ul>"
        "one more<br> <br>and last</article>"
    )
    expected = "Fish & chips ☺ to go <p> now\n\nfirst thing\n\nsecond thing\n\none more\n\nand last"
    assert extract_texts(spark, weights, page) == [expected]


def test_handles_edge_case_pages(spark, weights):
    long_page = "<article>" + "<p><b>many words here" * 30_000
    pages = [
        None,
        "",
        "<p> </p>",
        f"<nav>{MENU_HTML}</nav>",
        "bare",
        "bare",
        "<div>" * 20_000 + "deep",
        long_page,
    ]
    long_text = "\n\n".join(["many words here"] * 30_000)
    assert extract_texts(spark, weights, *pages) == [
        "",
        "",
        "",
        "",
        "bare",
        "bare",
        "deep",
        long_text,
    ]
    assert extract_texts(spark, weights) == []


def test_training_labels_determine_extracted_text(spark):
    page = f"<div><p>{NOISE}</p><ul><li>first small tag</li><li>second small tag</li></ul></div>"
    labels = [NOISE, f"{NOISE}\n\nfirst small tag\n\nsecond small tag"]
    for label in labels:
        labelled_df = spark.createDataFrame(
            [(page, label)] * 30 + [(None, None)], "html string, text string"
        )
        assert extract_texts(spark, fit_weights(labelled_df), page) == [label]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    results_by_id = {
        row.page_id: row for row in queries.page_texts(spark, sample_dir).collect()
    }
    for page in queries.read_corpus_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        expected = "\n\n".join(filter(None, blocks))
        assert (
            results_by_id[page.page_id].text,
            results_by_id[page.page_id].n_chars,
        ) == (expected, len(expected))
