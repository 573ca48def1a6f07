"""Main text of pages in layouts that the model was not trained on. All pages are made up for these tests."""

import itertools
import math
import time

import pytest
from pyspark.sql import functions as F

from taxroll.llm.labelled_pages import labelled_pages
from taxroll.llm.main_text import Page, PageModel, main_text


def said(n, word="word"):
    return " ".join(f"{word}{i}" for i in range(n)) + "."


@pytest.fixture(scope="module")
def model():
    return PageModel.fit(labelled_pages())


@pytest.mark.parametrize("before,after", [
    ("<body>", "</body>"), ("<body><div>", "</div></body>"), ("", ""), ("<table><tr><td>", "</td></tr></table>"),
    ("<body><nav><a href=x>Menu</a></nav><div><div>", "</div></div><footer>Imprint</footer></body>"),
    ("<body><div><a href=x>One</a> <a href=y>Two</a></div><article>", "</article><div class=comments><p>I agree.</p></div></body>"),
])
@pytest.mark.parametrize("length", [10, 25, 26, 200])
def test_articles_in_any_wrapping_stay_whole(model, before, after, length):
    page = f"{before}<h1>Head line</h1><p>{said(length)}</p><p>{said(4)}</p>{after}"
    assert model.extract(page) == f"Head line\n\n{said(length)}\n\n{said(4)}"


def test_links_of_an_article_stay(model):
    page = f"<article><h1>Head</h1><p>{said(12)}</p><ul><li><a href=a>one</a><li><a href=b>two</a></ul><p>{said(90)}</p></article>"
    assert model.extract(page) == f"Head\n\n{said(12)}\n\none\n\ntwo\n\n{said(90)}"
    assert model.extract(said(25)) == said(25)


def test_blocks_of_other_pages_are_told_apart(model):
    right = total = 0
    for nodes in map(Page.read, labelled_pages(100, seed=99)):
        for node, odds in zip(nodes, model.marginals(nodes), strict=True):
            if node.text:
                right, total = right + ((odds > 0) == node.label), total + 1
    assert total > 1000 and right / total > 0.93


def test_marginals_are_those_of_all_labellings(model):
    """Sum over every way to label the nodes of a small page."""
    nodes = Page.read(f"<div><h3>Head</h3><p>{said(3)}</p><p>{said(30)}</p></div><ul><li><a href=x>x</a></ul>")
    sums = [[0.0, 0.0] for _ in nodes]
    for labels in itertools.product((0, 1), repeat=len(nodes)):
        weight = 1.0
        for node, label in list(zip(nodes, labels, strict=True))[1:]:
            parent = labels[node.parent]
            weight *= model.child[node.kind][parent][label] * math.exp(parent * node.weight * model.says[node.kind])
        for i, label in enumerate(labels):
            sums[i][label] += weight
    assert len(nodes) == 11
    assert model.marginals(nodes) == pytest.approx([math.log(true / false) for false, true in sums])


def test_deeply_nested_lists_take_linear_time(model):
    start = time.monotonic()
    for tags in ("<ul>", "<ul><li>", "<p><div>"):
        model.extract(tags * 15_000 + "end")
    assert time.monotonic() - start < 15


def test_no_pages_and_no_text(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p></p>")], "page_id int, html string")
    assert {r[0] for r in pages.select(main_text(F.col("html"))).collect()} == {""}
    assert pages.limit(0).select(main_text(F.col("html"))).count() == 0
