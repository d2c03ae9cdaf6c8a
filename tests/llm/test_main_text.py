"""Tests for main-text extraction on held-out pages. All pages are synthetic."""

import re
from collections import Counter
from html import unescape

import pyarrow.parquet as pq
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tests.support.tables import make_df
from viewmart.llm import main_text
from viewmart.llm.main_text import built_in_page_model, extract_main_text
from viewmart.llm.page_blocks import extract_leaf_blocks
from viewmart.llm.page_examples import generate_labelled_pages
from viewmart.sources.datasets import table_path

FIRST_PARAGRAPH = "The harbour froze over in the night, and by morning people were walking out to the boats."
SECOND_PARAGRAPH = "Nobody in the town could remember it happening before, not even the oldest of the pilots."
READER_COMMENT = "I was there that week and I can tell you that it was a good deal colder than this says."
ARTICLE_HTML = (
    f"<h1>Ice</h1><p>{FIRST_PARAGRAPH}</p><p>It held.</p><p>{SECOND_PARAGRAPH}</p>"
)
MENU_HTML = '<a href="/">Home</a> <a href="/a">News</a> <a href="/b">Weather</a>'
LAYOUTS = [
    f"<header><h1>The Daily</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article><p>{READER_COMMENT}</p></article></section></main>"
    f"<aside><p>{READER_COMMENT}</p></aside><footer>Printed here</footer>",
    f'<body class="has-sidebar"><div class="cookieBar"><p>{READER_COMMENT}</p></div>'
    f'<div class="entry-content">{ARTICLE_HTML}<div class="ad-slot">{READER_COMMENT}</div></div>'
    f"<form><p>Get our letter each week.</p><input></form>",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>2 comments</h3><div><p>{READER_COMMENT}</p></div></div>"
    "<div>&copy; The Daily</div>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; The Daily</table>",
    f'<div class="sidebar-left"><nav>{MENU_HTML}</nav><div class="ad-free comments-open">{ARTICLE_HTML}</div>'
    f'<div class="sidebar"><p>{READER_COMMENT}</p></div></div>',
    f"<article>{ARTICLE_HTML}</article><section>"
    + f'<article><h3><a href="/b">Thaw</a></h3><p>{READER_COMMENT}</p></article>' * 2,
    f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    ARTICLE_HTML,
]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a<b>b</b>c<br>d\n e<p>f", ["abc d e", "f"]),
        (
            "<P title='x>y'>1 < 2 &amp;amp; &#x41;&eacute;&nbsp;z</P>",
            ["1 < 2 &amp; Aé z"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</script>a<!-- <p>b --><style>p{}</STYLE>c",
            ["ac"],
        ),
        (
            "<ul><li>a<li>b</ul></div></span>c<div hidden>d</div><button>e</button>",
            ["a", "b", "c"],
        ),
        ("<p>a</p><!-- cut off <p>b", ["a"]),
        ('<p>a<a href="cut off', ["a"]),
        ("&#" + "9" * 5_000 + "; &#0000000065;", ["� A"]),
    ],
)
def test_extracts_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


@pytest.mark.parametrize("html", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_hand_written_layouts(html):
    assert built_in_page_model().main_texts([html]) == [
        f"Ice {FIRST_PARAGRAPH} It held. {SECOND_PARAGRAPH}"
    ]


def test_held_out_word_precision_and_recall():
    htmls, expected_blocks = zip(*generate_labelled_pages(300, seed=11))
    true_positives = num_predicted = num_expected = 0
    for text, blocks in zip(built_in_page_model().main_texts(htmls), expected_blocks):
        predicted = Counter(text.split())
        expected = Counter(" ".join(blocks).split())
        true_positives += (predicted & expected).total()
        num_predicted = num_predicted + predicted.total()
        num_expected = num_expected + expected.total()
    assert (
        true_positives > 0.97 * num_predicted and true_positives > 0.97 * num_expected
    )


def test_extracts_article_from_sample_pages(spark, corpus_dir):
    expected = []
    for page in pq.read_table(table_path(corpus_dir, "pages")).to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(main_text.page_main_text(spark, corpus_dir), expected)


def test_handles_edge_case_pages(spark):
    nested_html = "<article>" + "<div>" * 20_000 + f"<p>{FIRST_PARAGRAPH}" * 5_000
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav>", ""),
        (nested_html, " ".join([FIRST_PARAGRAPH] * 5_000)),
    ] * 2
    pages_df = with_conflicting_columns(
        make_df(spark, "html string, text string", [(html, "old") for html, _ in cases])
    )
    assert_rows_equal(extract_main_text(pages_df).select("html", "text"), cases)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_trains_on_custom_main_text_labels(spark):
    rows = [
        (f"<p>Story {n}.</p><footer>Note {n}</footer>", [f"Note {n}"])
        for n in range(30)
    ]
    training_df = spark.createDataFrame(
        [*rows, (None, []), ("", None)], "html string, main_blocks array<string>"
    )
    model = main_text.train_page_model(training_df, max_pages=20)
    assert model.main_texts(["<p>New story.</p><footer>New note</footer>"]) == [
        "New note"
    ]
