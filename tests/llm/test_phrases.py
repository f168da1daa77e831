"""Benchmark phrases against a brute-force search."""

from __future__ import annotations

import hashlib
import re

from candlelab.llm.phrases import match_benchmark, run_benchmark_matches
from tests.llm.conftest import documents

UPPER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def brute_force(docs, items, length=10):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - length + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + length]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (owners := windows.get(tuple(w[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= owners
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def test_all_documents_match_brute_force(spark, data_dir):
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet").select(f"{k}_id", "text").collect() for t, k in (("documents", "doc"), ("benchmark", "item")))
    expected = brute_force(docs, items)
    rows = run_benchmark_matches(spark, data_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(expected)
    for r in rows:
        n_words, n_hit, found = expected[r.doc_id]
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n_words, n_hit, len(found), digest, n_hit > 0)


def test_odd_rows(spark):
    phrase = "a b a b a b a b a b a b"
    docs = ["x " + phrase + " y", None, "", "!!!", "Short one", "one short", "Ä short one ä", "short short one one", "w0 short,ONE"]
    items = [(1, phrase), (1, phrase), (2, None), (3, "short ONE"), (4, "x"), (5, "absent")]
    table = spark.createDataFrame(items, "item_id int, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in match_benchmark(documents(spark, *docs), table).collect()}
    assert got == brute_force(enumerate(docs), items)
    assert match_benchmark(documents(spark, "x").limit(0), table).collect() == []
    assert [r.n_hit for r in match_benchmark(documents(spark, "x"), table.limit(0)).collect()] == [0]


def test_near_phrases(spark):
    table = spark.createDataFrame([(7, "red green blue cyan")], "item_id int, text string")
    docs = documents(spark, "red green blue cyan", "red green pale blue cyan", "red one two green blue cyan")
    rows = {r.doc_id: (r["items"], r.near_items) for r in match_benchmark(docs, table, length=4, slack=1).collect()}
    assert rows == {0: (["7"], ["7"]), 1: ([], ["7"]), 2: ([], [])}
