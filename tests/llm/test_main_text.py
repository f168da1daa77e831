"""Main text on held-out generated pages and on stored pages, whose article element is known."""

from __future__ import annotations

import html
import re

import pytest

from candlelab.llm.main_text import extract_main_text, run_main_text, train_main_text
from candlelab.llm.page_trees import PageTree
from candlelab.llm.sample_pages import MARK, PageMaker


@pytest.fixture(scope="module")
def model():
    return train_main_text()


def test_held_out_pages(model):
    maker, right, found, wanted = PageMaker(99), 0, 0, 0
    for _ in range(300):
        page = maker.page()
        truth = {n.text[1:] for n in PageTree(page).nodes if n.text.startswith(MARK)}
        got = set(model.extract(page.replace(MARK, "")).split("\n")) - {""}
        right, found, wanted = right + len(truth & got), found + len(got), wanted + len(truth)
    assert right / found > 0.92 and right / wanted > 0.95, (right / found, right / wanted)


def test_stored_pages(spark, data_dir):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_dir}/pages.parquet").collect()}
    rows = run_main_text(spark, data_dir).collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    wrong = []
    for r in rows:
        article = re.search(r"<article>(.*?)</article>", pages[r.page_id] or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", " " if "<br" in b else "", b)).split()) for b in blocks]
        if r.text != "\n".join(filter(None, blocks)):
            wrong.append(r.page_id)
        assert r.n_chars == len(r.text)
    assert len(wrong) <= 0.01 * len(rows), wrong[:5]


def test_unclosed_hidden_elements_end():
    pages = {
        "<html><head><title>t</title><body><p>a</p></body></html>": ["a"],
        "<head><title>t</title><meta charset=x><p>a</p>": ["a"],
        "<head><noscript><p>x</p></noscript><link href=x>a": ["a"],
        "<head><noscript><link href=x><body><p>a</p>": ["a"],
        "<div><button>x</div><p>a</p>": ["a"],
        "<div><select><option>x</div><p>a</p>": ["a"],
        "<a><svg><path></a>a": ["a"],
        "<svg><g><path><p>a</p>": ["a"],
        "<div><button><div>x</div>x</button>a</div>": ["a"],
        "<svg><foreignObject><div>x</div></foreignObject></svg>a": ["a"],
        "<button>x<button>x</button>a": ["a"],
    }
    for page, texts in pages.items():
        assert [n.text for n in PageTree(page).nodes if n.text] == texts, page


def test_odd_pages(spark, model):
    pages = [None, "", "plain", "<", "<p>a<p>b", "<script>x</script>", "</div></p>", "<div>" * 3000 + "x", "<article><p>A&amp;B \n c&#233; <b>d</b>e, and so it went on for a while.</p><p>Next came the second part, as usual.</p></article>"]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string").selectExpr("*", "'u' url", "1 text")
    got = {r.page_id: r.text for r in extract_main_text(table, model).collect()}
    assert got[0] == got[1] == got[5] == got[6] == "" and got[8] == "A&B cé de, and so it went on for a while.\nNext came the second part, as usual."
