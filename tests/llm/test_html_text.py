"""Main text of pages: accuracy on unseen layouts and exact block texts."""

from __future__ import annotations

import time

import pytest

from wirelake.llm.html_blocks import blocks
from wirelake.llm.html_text import extract_text, train
from wirelake.llm.page_layouts import labelled_pages


@pytest.fixture(scope="module")
def model():
    return train(labelled_pages(300))


def test_accuracy_on_held_out_pages(model):
    right = wrong = missed = 0
    for html, labels in labelled_pages(200, seed=77):
        for found, label in zip(model.label(blocks(html)), labels):
            right += found and label
            wrong += found and not label
            missed += label and not found
    assert right / (right + wrong) > 0.98
    assert right / (right + missed) > 0.98


PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{margin:0}</style>
<script>var t="</p>";</script></head><body><nav><ul><li><a href="/">Home</a><li><a href="/x">More &gt;</a></ul></nav>
<div class="ad">Buy now.</div><!-- <p>hidden</p> --><article><h1>A  title &amp; more</h1><p><b>First&nbsp;line
of <a href="/y">text</a>.<br><p>caf&#233; 1 < 2</p><div class="ad">Buy more.</div><p>&lt;b&gt; Last one.</article>
<section class="comments"><p>I like it.</p></section><footer>&copy; example</footer>"""


def test_whole_page(spark, model):
    rows = [(1, PAGE, "x", 1), (2, None, "x", 1), (3, "", None, 1), (4, "<article>" + "<p>Long part.</p>" * 20000, "x", 1), (4, "<<a", "x", 1)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, row int")
    found = extract_text(pages, model)
    assert sorted(found.columns) == ["html", "page_id", "row", "text"]
    texts = {r.page_id: r.text for r in found.where("html is null or html != '<<a'").collect()}
    assert texts[1] == "A title & more\nFirst line of text.\ncafé 1 < 2\n<b> Last one."
    assert texts[2] == texts[3] == ""
    assert texts[4] == "\n".join(["Long part."] * 20000)


@pytest.mark.parametrize("element", ["<svg-icon name='x'></svg-icon>", "<button-group>", "<object-view/>", "<svg/>", '<svg class="i" />', "<svg>drawn</svg>", "<SVG\n>drawn</SVG>"])
def test_text_after_elements_without_text(element):
    assert [b.text for b in blocks(f"<p>Before.</p>{element}<p>After.</p><p>Last.</p>")] == ["Before.", "After.", "Last."]


@pytest.mark.parametrize("page,texts", [
    ("<p title=it's>First.</p><p>Don't stop.</p><p>Last.</p>", ["First.", "Don't stop.", "Last."]),
    ("<img alt=\"5\" tall\"><p>Only this.", ["Only this."]),
    ("<p title = 'a > b' x=\"c>d\">Only this.</p>", ["Only this."]),
    ("<p>1 <2 and 3 <3", ["1 <2 and 3 <3"]),
    ("<p>Text.</p><a href='cut", ["Text."]),
])
def test_quotes_and_broken_tags(page, texts):
    assert [b.text for b in blocks(page)] == texts


@pytest.mark.parametrize("piece", ["<a", "<a ", "<a =", "<!", "<svg ", "<style ", "</", "<a b='", "<script></script", "<", "<p>"])
def test_a_megabyte_of_broken_markup_is_quick(piece):
    start = time.process_time()
    blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 5


def test_custom_elements_are_not_links():
    assert [(b.text, b.linked) for b in blocks("<a-card>Text.</a-card><p>More.</p>")] == [("Text.", 0), ("More.", 0)]


def test_no_rows(spark, model):
    assert extract_text(spark.createDataFrame([], "html string, x int"), model).count() == 0
