"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from candlelab.llm import near_duplicates as module
from candlelab.llm.near_duplicates import near_duplicates, run_near_duplicates
from tests.llm.conftest import documents

UPPER = {i: i + 32 for i in range(65, 91)}


def all_pairs(texts, width, percent):
    sets, where, root = {}, defaultdict(list), {i: i for i in texts}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(texts):
        shared = Counter(j for s in sets[i] for j in where[s])
        for j, n in shared.items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for s in sets[i]:
            where[s].append(i)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in texts}


def test_all_documents(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in run_near_duplicates(spark, data_dir).collect()}
    assert got == all_pairs(texts, 3, 85)


@pytest.mark.parametrize("block", [400, 5])
def test_families_and_odd_texts(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_TEXTS", block)
    monkeypatch.setattr(module, "BLOCK_SIGNATURES", block)
    rng = random.Random(3)
    base = [str(rng.randrange(500)) for _ in range(120)]
    texts = [None, "", " \n", "one", "One", "one two", "x" * 50_000]
    for _ in range(60):  # copies with up to six changed or missing words, so that some are linked only through others
        copy = list(base)
        for _ in range(rng.randrange(7)):
            copy[rng.randrange(len(copy))] = rng.choice(["new", "", str(rng.randrange(500))])
        texts.append(" ".join(copy))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(spark, *texts), 3, 85).collect()}
    assert got == all_pairs(dict(enumerate(texts)), 3, 85)
    assert near_duplicates(documents(spark, "x").limit(0)).collect() == []


def test_chance_collisions_of_many_documents(spark):
    """Unrelated documents that share most coordinates with some other one, as in a corpus of many millions."""
    rng, per_document = np.random.default_rng(7), {}
    collisions = module.least_collisions(80)
    for n in (1000, 4000):
        values = rng.integers(0, n // 2, (n, module.COORDINATES)) + (np.arange(module.COORDINATES) << 32)
        rows = [(i, 300, v.tolist(), (v % 65521).astype(np.uint16).tobytes()) for i, v in enumerate(values)]
        rows += [(n + i, 300, *rows[i][2:]) for i in range(5)]  # five true copies
        classes = spark.createDataFrame(rows, "doc_id long, n_shingles long, signature array<bigint>, brief binary")
        lists = module.merged_postings(module.shared_prefixes(classes, collisions))
        per_document[n] = lists.selectExpr("sum(texts - 1) / 2").first()[0] / n
        families = module.find_families(classes, 80, collisions).collect()
        assert sorted((r.node, r.component) for r in families) == sorted((k, i) for i in range(5) for k in (i, n + i))
    assert per_document[4000] < 1.2 * per_document[1000]
