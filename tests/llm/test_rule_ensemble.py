"""Rule ensembles on held-out documents, and their expressions against plain Python."""

from __future__ import annotations

import math
import os
import zlib

import pytest

from candlelab.llm.rule_ensemble import STATISTICS, fit_rules, learn_quality, run_quality_scores, score_quality, text_statistics
from tests.llm.conftest import documents


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")]


@pytest.fixture(scope="module")
def ensemble(tables):
    return learn_quality(*tables)


def test_held_out_documents(tables, ensemble):
    docs, labels = tables
    rows = score_quality(docs, ensemble).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert len(bad) > 100
    ranked = sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad)
    assert ranked > 0.98
    assert sum(g >= 0.3 for g in good) > 0.99 * len(good) and sum(b < 0.3 for b in bad) > 0.95 * len(bad)


def test_scores_follow_from_the_rules(spark, ensemble):
    assert 3 <= len(ensemble.rules) <= 100 and all(1 <= len(r.bounds) <= 3 for r in ensemble.rules)
    texts = [None, "", " \n ", "One two. " * 80, "SHOUT!! " * 90, "a### b&&& c***", "é🙂", "x" * 50_000]
    rows = score_quality(documents(spark, *texts), ensemble).collect()
    assert len(rows) == len(texts)
    for r in rows:
        odds = ensemble.intercept + sum(rule.weight for rule in ensemble.rules if all((r[n] > b) == above for n, above, b in rule.bounds))
        assert r.score == pytest.approx(1 / (1 + math.exp(-odds))) and r.predicted == (r.score >= 0.3)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
    assert all(r[s] == 0 for r in rows if r.doc_id < 3 for s in STATISTICS)


def test_small_tables(spark, data_dir, tables, ensemble):
    rows = run_quality_scores(spark, data_dir).collect()
    assert len(rows) == spark.read.parquet(f"{data_dir}/documents.parquet").count() and all(0 <= r.score <= 1 for r in rows)
    docs, labels = tables
    assert {r.score for r in score_quality(documents(spark, "x", None), learn_quality(docs, labels.limit(0))).collect()} == {0.5}
    measured = score_quality(documents(spark, "a", "b"), ensemble)
    assert fit_rules(measured.selectExpr("1 AS label", *STATISTICS)).intercept > 0
    assert score_quality(docs.limit(0), ensemble).collect() == []


def test_characters_are_counted_on_a_short_rest_of_the_text(spark):
    # Made-up texts with every counted character next to ones that patterns treat in a special way.
    texts = [None, "", "plain words", "A-Z [x] ^y\\z a&&b", "É Ω 🙂 ١ 7!", "#*$%&|<>{}[]\\^~=_@+/.,;:!?\n\tQ9", "Twice!", "Twice!"]
    docs = documents(spark, *texts)
    rows = docs.select("text", *text_statistics("text"))
    assert "translate(coalesce(" not in rows._jdf.queryExecution().optimizedPlan().toString()
    kinds = {"capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "symbols": "#*$%&|<>{}[]\\^~=_@+/", "stops": ".,;:", "shouts": "!?"}
    found = rows.collect()
    assert len(found) == len(texts)
    for r in found:
        text = r.text or ""
        for name, characters in kinds.items():
            assert r[name] == pytest.approx(sum(c in characters for c in text) / max(len(text), 1))
