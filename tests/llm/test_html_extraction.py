"""Tests for main text extraction on synthetic HTML pages with known content."""

import time
from html import escape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from solemart.llm.html_extraction import (
    ContentModel,
    find_max_subarray,
    fit_content_model,
    label_by_markup,
)
from solemart.llm.html_tokens import LINK_WORDS, WORDS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    documents,
)

UNTRAINED_MODEL = ContentModel({})


def make_page(generator, content_tag):
    """Return (HTML, main text) for a page with content in ``content_tag`` and unmarked boilerplate."""
    sizes = generator.random.choices(range(25, 80), k=4)
    blocks = [generator.text(6), *(f"{generator.text(size)} <&>" for size in sizes)]
    links = "".join(
        f'<td><a href="/{word}">{word}</a></td>' for word in generator.words(8)
    )
    boilerplate = f"<div><table><tr>{links}</tr></table></div><div><div>{generator.text(4)}</div></div>"
    body = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{escape(block)}</p>\n" for block in blocks[1:]
    )
    head = "<head><title>Site</title><script>if (a < b) show('</p>')</script></head>"
    html = f"<html>{head}<body>{boilerplate}<{content_tag}>{body}</{content_tag}>{boilerplate}</body></html>"
    return html, " ".join(blocks)


def pages(spark, htmls, ids=None):
    return documents(spark, ["clash"] * len(htmls), ids, html=htmls)


@given(st.lists(st.integers(-5, 5)))
def test_max_subarray_matches_brute_force(scores):
    subarrays = (
        scores[start:end] for end in range(len(scores) + 1) for start in range(end + 1)
    )
    assert sum(scores[find_max_subarray(scores)]) == max(map(sum, subarrays))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<article><h1>A</h1><p>b<i>c</i>\n  d<br>e<p>f &amp;amp; &#233;",
            "A bc d e f &amp; é",
        ),
        (
            "<article>a<!-- <p>no --> b<style>p {}</style> <a title='>'>c</a> 1 < 2",
            "a b c 1 < 2",
        ),
        (
            "<div class=ad>Buy this thing now</div><article>Hi</article><footer>Ours</footer>",
            "Hi",
        ),
        (
            "<article><p>a</p><aside>no</aside><div class='adSlot'>no</div><p>b</p></article>",
            "a b",
        ),
        (
            "<article>a<section id=comments><article>no no no</article></section></article>",
            "a",
        ),
        (
            "<article><header><h1>a</h1></header>b<form>no<button>no</button></form>",
            "a b",
        ),
        (
            "<header>no</header><nav><ul><li>no<li>no<article>left open</article>",
            "left open",
        ),
        (
            "<body class=sidebar><div class=has-comments><p>a b c</p><p hidden>no</p></div>",
            "a b c",
        ),
        ("<main><p>a</p><p>b</p></main><p>outside the main text</p>", "a b"),
        ("<nav>no</nav><article></article><footer>no</footer><script>never closed", ""),
        ("<ARTICLE>tie</ARTICLE><div></div><ARTICLE>second</ARTICLE>", "tie"),
        (
            "<div class=layout-with-sidebar><p>a b c</p><div class=sidebar>no</div></div>",
            "a b c",
        ),
        (
            "<div class='page sidebar-left'><article><h1>a</h1><p>b</article><p>no no no",
            "a b",
        ),
        (
            "<article class=comments-open><h1>a</h1>b<div id=comments><article>no no no",
            "a b",
        ),
        ("<p>a b c</p><aside><article><h1>no no no no</h1></article></aside>", "a b c"),
        (
            "<div class=related><article><h1>no no no</h1></article></div><article>a",
            "a",
        ),
        ("no markup at all", "no markup at all"),
    ],
)
def test_main_text(html, text):
    assert UNTRAINED_MODEL.main_text(html) == text


@pytest.mark.parametrize(
    "unit", ["<a ", '<a b="', "<div>", "</p>", "<!--", "<b>x", "<", "&#"]
)
def test_malformed_markup_takes_linear_time(unit):
    start_time = time.process_time()
    UNTRAINED_MODEL.main_text(unit * 40_000)
    assert time.process_time() - start_time < 5


def test_many_articles_in_boilerplate_take_linear_time():
    start_time = time.process_time()
    assert UNTRAINED_MODEL.main_text("<div id=comments>" + "<article>no" * 40_000) == ""
    assert time.process_time() - start_time < 5


def test_model_trained_on_semantic_markup_generalizes_to_unmarked_pages(spark):
    generator = TextGenerator(22)
    marked_pages = [make_page(generator, "article") for _ in range(60)]
    unmarked_pages = [make_page(generator, "div") for _ in range(30)]
    htmls, texts = zip(*marked_pages, *unmarked_pages, strict=True)
    model = fit_content_model(label_by_markup(pages(spark, [*htmls, *EDGE_CASE_TEXTS])))
    assert all(
        (kind in (WORDS, LINK_WORDS)) == (w > 0)
        for (_, kind), w in model.weights.items()
    )
    assert model.weights["unmarked", "td"] < -3 < -0.1 < model.weights["unmarked", "p"]
    assert (
        tuple(
            row["text"]
            for row in collect_sorted_by_id(model.extract(pages(spark, htmls)))
        )
        == texts
    )


def test_handles_null_empty_long_and_duplicate_pages(spark):
    long_text = TextGenerator(23).text(50_000)
    htmls = [None, "", f"<p>{long_text}", "a", "a"]
    extracted_df = UNTRAINED_MODEL.extract(
        pages(spark, htmls, ids=[1, 2, 3, None, None])
    )
    assert [row["text"] for row in collect_sorted_by_id(extracted_df)] == [
        "",
        "",
        long_text,
        "a",
        "a",
    ]
