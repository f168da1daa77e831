"""Quality counts against a plain reading of their definitions, and verdicts on labelled documents."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from candlelab.llm.encoding import tokenizer_file
from candlelab.llm.quality import judge_quality, run_quality_rules
from tests.llm.conftest import documents


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_of_all_documents(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    rows = run_quality_rules(spark, data_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        counts = plain_counts(texts[r.doc_id])
        assert tuple(r)[1:6] == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r.base_failed and r.kept)


def test_good_documents_are_kept(spark, data_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_dir}/labels.parquet").collect()}
    judged = [(labels[r.doc_id], r.kept) for r in run_quality_rules(spark, data_dir).collect() if r.doc_id in labels and not r.base_failed]
    good = [kept for quality, kept in judged if quality == 1]
    assert sum(good) >= 0.98 * len(good)


@pytest.mark.skipif(not os.path.isdir(f"{os.environ.get('TEST_DATA_DIR')}/sf0.1"), reason="needs enough labelled junk in every language")
def test_junk_is_rejected_in_every_language(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = {}
    for r in run_quality_rules(spark, folder).where("not base_failed").collect():
        if r.doc_id in labels:
            kept.setdefault((r.language, labels[r.doc_id]), []).append(r.kept)
    assert {language for language, _ in kept} == {"en", "de", "es", "fr"}
    for (language, quality), some in kept.items():
        share = sum(some) / len(some)
        assert share >= 0.98 if quality else share <= 0.5, (language, quality, share)


def test_odd_texts(spark):
    texts = [None, "", " \n\x0b", "a b c a b c\na b c a b c\n\n", "é🙂 " * 60, "\x1c a\x85b", "word " * 20_000]
    rows = {r.doc_id: tuple(r)[1:6] for r in judge_quality(documents(spark, *texts), tokenizer_file("piece_bpe_32k.model")).collect()}
    assert rows == {i: plain_counts(t) for i, t in enumerate(texts)}
    assert judge_quality(documents(spark, "x").limit(0), tokenizer_file("piece_bpe_32k.model")).collect() == []
