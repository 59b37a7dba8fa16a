"""Which attributes hide an element."""

from __future__ import annotations

import time

import pytest

from clusterflow.llm.html_text import page_texts, visible_text


@pytest.mark.parametrize(
    "attributes",
    ['title="A hidden gem"', 'class="nav hidden md:block"', 'style="overflow: hidden !important"', "data-hidden=1", 'title="style=display:none"', 'style="display:none;display:block"'],
)
def test_shown(attributes):
    assert visible_text(f"<p {attributes}>text</p>") == "text"


@pytest.mark.parametrize(
    "attributes", ["hidden", 'class=a HIDDEN=""', "hidden/", "style=display:none", "style='color: red; Display : none !important'", 'style="visibility:hidden"', 'id="a"hidden']
)
def test_hidden(attributes):
    assert visible_text(f"<p {attributes}>text</p>") == ""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<head><title>t</title><p>Hello", "Hello"),
        ("<html><head><meta charset=utf-8><link rel=a href=b>Hello", "Hello"),
        ("<head><title>t</title>\n<body>Hello</body>", "Hello"),
        ("a<!-->b<!--->c<!-- d -->e", "abce"),
        ("<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>", "b"),
        ("<dialog>a</dialog><dialog open>b</dialog>", "b"),
        ("<details>a<summary>b</summary><p>c</p></details>d", "b\nd"),
        ("<details open><summary>b</summary>c</details>", "b\nc"),
        ("<table><tr><td colspan=2>a<td>b<tr><td>c<td>d<td>e</table>", "a     b\nc  d  e"),
        ('<p>a <b class="x>b</b> c <i title="y">d</i>', "a b c d"),
    ],
)
def test_page(page, text):
    assert visible_text(page) == text


@pytest.mark.parametrize("part", ["<div>", "<p>a", "<li>", "<a ", '<a "', "<b>", "</b>", "<!", "<td>", "<span><p>"])
def test_time_grows_with_the_length_of_a_page(part):
    start = time.process_time()
    visible_text("x" + part * 100_000)
    assert time.process_time() - start < 5


def test_pages_of_an_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string, text string")
    assert page_texts(pages).columns == ["page_id", "url", "text"]
    assert page_texts(pages).isEmpty()
