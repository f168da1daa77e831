"""Secret spans against a plain scan in Python. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import time

from candlelab.llm.secrets import find_secrets, run_secret_spans
from tests.llm.conftest import documents

PATTERNS = {
    "assign": (re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}


def plain_scan(text):
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text or "") if len(m.group(group)) >= least]
    return [f"{k}:{a}:{b}" for a, _, b, k in sorted(found)]


def test_all_documents_match_a_plain_scan(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    rows = run_secret_spans(spark, data_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        base = plain_scan(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in base) for k in PATTERNS)
        assert set(base) <= set(r.spans.split(",") if r.spans else [])


def test_odd_texts(spark):
    texts = [None, "", "é🙂 token: secret='abcdefghijkl'", "0123456789abcdef" * 2, "AKIA1 AKIA" + "B" * 14, "x" * 100_000, "Password = short"]
    found = {r.doc_id: r for r in find_secrets(documents(spark, *texts)).collect()}
    for i, text in enumerate(texts):
        assert [f"{s.kind}:{s.start}:{s.end}" for s in sorted(found[i].base, key=lambda s: s.start)] == plain_scan(text)


def test_weak_parts_count_only_together(spark):
    identifier, secret = "ASIA5XK3Q9ZL7T2M4P8R", "wJalrXUtnFEMI7K9MDENG/bPxRfiCYzz8EXAMPLE"
    alone = f"see {secret} for details"
    near = f"id {identifier}\nkey {secret}\nat https://store.example.org/v1"
    far = identifier + " " * 1000 + secret
    kinds = {r.doc_id: sorted(s.kind for s in r.linked) for r in find_secrets(documents(spark, alone, near, far)).collect()}
    assert kinds == {0: [], 1: ["endpoint", "identifier", "secret"], 2: []}


def test_long_secrets(spark):
    identifier, token = "ASIA5XK3Q9ZL7T2M4P8R", "wJalrXUtnFEMI7K9MDENGbPxRfiCYzz8" * 30
    texts = [f"{identifier} {token}", f"{token} {identifier}", f"{identifier} {token} https://store.example.org/v1", token, identifier + " " * 401 + token]
    kinds = {r.doc_id: sorted(s.kind for s in r.linked) for r in find_secrets(documents(spark, *texts)).collect()}
    assert kinds == {0: ["identifier", "secret"], 1: ["identifier", "secret"], 2: ["identifier", "secret"], 3: [], 4: []}


def test_very_many_matches(spark):
    """Twice the matches take about twice the time."""
    token, seconds = "0123456789abcdef" * 2 + " ASIA5XK3Q9ZL7T2M4P8R ", []
    for n in (20_000, 40_000):
        started = time.monotonic()
        (row,) = find_secrets(documents(spark, token * n)).collect()
        seconds.append(time.monotonic() - started)
        assert len(row.base) == n == len(row.linked) and row.base[-1].start == len(token) * (n - 1)
    assert seconds[1] < 3 * seconds[0] + 2


def test_empty_table(spark):
    assert find_secrets(documents(spark, "x").limit(0)).collect() == []
