"""Effects of filter orders against applying the filters one after another."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from candlelab.llm.filter_audit import COUNTS, audit_filters, run_filter_audit


def plain_failures(rows):
    """For each ``doc_id, text, source`` row, the filters that it fails."""
    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append({
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < doc_id,
        })
    return out


def plain_audit(rows, labels):
    fails, out, removals = plain_failures(rows), {}, defaultdict(int)
    for part in {source or "" for *_, source in rows}:
        own = [(doc_id, f) for (doc_id, _, source), f in zip(rows, fails) if (source or "") == part]
        for order in map("".join, permutations("ABCDE")):
            alive = {i for i, _ in enumerate(own)}
            for step, name in enumerate(order, 1):
                failing = {i for i, (_, f) in enumerate(own) if f[name]}
                gone = failing & alive
                marks = [labels.get(own[i][0], (None, None)) for i in gone]
                unique = sum(sum(own[i][1].values()) == 1 for i in failing)
                lost = sum(m[0] == 1 for m in marks), sum(m[1] == 1 for m in marks)
                out[part, order, step] = (len(alive - gone), len(gone), len(failing - alive), unique, *lost)
                removals[part, name] += len(gone)
                alive -= gone
    return {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def as_dict(rows):
    found = {(r.part, r.filter_order, r.step): (*[r[c] for c in COUNTS], r.shapley) for r in rows}
    assert len(found) == len(rows)
    return found


def test_all_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet").collect() for t in ("documents", "labels"))
    expected = plain_audit([(r.doc_id, r.text, r.source) for r in docs], {r.doc_id: (r.quality, r.toxic) for r in labels})
    assert as_dict(run_filter_audit(spark, data_dir).collect()) == expected


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(200))
    texts = [None, "", long, long, long, long + " $", "A B C", "x " * 300, long.upper()]
    rows = [(i, t, None if i == 3 else f"s{i % 2}", "clash") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, source string, part string"
    labels = spark.createDataFrame([(4, 1, None), (4, 0, 1), (None, 1, 1), (5, 1, 0)], "doc_id long, quality int, toxic int")
    got = as_dict(audit_filters(spark.createDataFrame(rows, schema), labels).collect())
    assert got == plain_audit([r[:3] for r in rows], {4: (1, 1), 5: (1, 0)})
    # One row of a repeated document is the original, the other a copy.
    twice = audit_filters(spark.createDataFrame([(2, long, "s", ""), (2, long, "s", ""), (None, long, "s", "")], schema), labels)
    assert as_dict(twice.collect())["s", "EABCD", 1][:2] == (1, 2)
    assert audit_filters(spark.createDataFrame([], schema), labels).collect() == []
