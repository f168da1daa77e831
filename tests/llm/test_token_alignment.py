"""Aligned tokens against the tokenizers' own libraries and a plain walk over both token lists."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlelab.llm import staging, token_alignment
from candlelab.llm.encoding import byte_characters, tokenizer_file
from candlelab.llm.token_alignment import align_tokenizers, run_token_alignment, shared_cuts
from tests.llm.conftest import documents

FIRST, SECOND = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
BYTE_LEVEL = Tokenizer.from_file(FIRST)
BYTE_LEVEL.encode_special_tokens = True
PIECES = sentencepiece.SentencePieceProcessor(model_file=SECOND)
BYTES = {c: b for b, c in byte_characters().items()}


def piece_bytes(i):
    piece = PIECES.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if PIECES.is_byte(i) else piece.replace("▁", " ").encode()


def plain_alignment(text):
    """Ids of both sides, groups and links of one text."""
    nothing = [], [], [], []
    if not text:
        return nothing
    a, b = BYTE_LEVEL.encode(" " + text, add_special_tokens=False).ids, PIECES.encode(text)
    spelled = [[bytes(map(BYTES.__getitem__, BYTE_LEVEL.id_to_token(i))) for i in a], list(map(piece_bytes, b))]
    if any(b"".join(s) != (" " + text).encode() for s in spelled):
        return nothing
    groups, links, i, j, i_end, j_end, group = [], [], 0, 0, len(spelled[0][0]), len(spelled[1][0]), ([a[0]], [b[0]])
    while True:
        links.append((a[i], b[j]))
        step_i, step_j = i_end <= j_end, j_end <= i_end
        if step_i and step_j:
            groups.append(group)
            group = ([], [])
        if i + step_i == len(a) or j + step_j == len(b):
            return a, b, groups, links
        if step_i:
            i, i_end = i + 1, i_end + len(spelled[0][i + 1])
            group[0].append(a[i])
        if step_j:
            j, j_end = j + 1, j_end + len(spelled[1][j + 1])
            group[1].append(b[j])


def check(rows, texts):
    aligned = [(k, plain_alignment(t)) for k, t in texts]
    counts = Counter(pair for _, (*_, links) in aligned for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    expected = []
    for k, (a, b, groups, links) in aligned:
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        n_best = sum(counts[pair] == best[pair[0]] for pair in links)
        expected.append((k, len(a), len(b), len(groups), len(links), n_best, sum(counts[pair] for pair in links), digest))
    assert sorted(tuple(r)[:8] for r in rows) == sorted(expected)


def test_all_documents(spark, data_dir):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()]
    check(run_token_alignment(spark, data_dir).collect(), texts)


def test_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_TOKENS", 60)  # so that the texts fill several blocks
    texts = [None, "", " ", "   x  ", "a▁b", "<|endoftext|></s><0x0A>", "\x00\n\t", "é🙂漢字" * 30, "don't 12345", "the cat", "the cat", "internationalisation " * 40]
    docs = documents(spark, *texts)
    rows = align_tokenizers(docs.union(docs.where("doc_id = 9")), FIRST, SECOND, with_groups=True).collect()
    check(rows, [*enumerate(texts), (9, texts[9])])
    assert all(hashlib.sha256(r.groups.encode()).hexdigest() == r.groups_sha256 for r in rows if r.n_a)
    assert align_tokenizers(docs.limit(0), FIRST, SECOND).collect() == []
    assert {r.n_links for r in align_tokenizers(docs.where("doc_id < 2"), FIRST, SECOND).collect()} == {0}


def test_readers_hold_few_blocks(spark, monkeypatch):
    stored = {}

    def stage(df, label, *options):
        stored[label] = staging.stage(df, label, *options)
        return stored[label]

    monkeypatch.setattr(token_alignment, "stage", stage)
    monkeypatch.setattr(token_alignment, "BLOCK_TOKENS", 1)  # so that every text fills a block
    texts = [f"the cat sat {i} times" for i in range(40)]
    check(align_tokenizers(documents(spark, *texts).coalesce(1), FIRST, SECOND).collect(), [*enumerate(texts)])
    files = stored["aligned-texts"].groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in files) == [8, 16, 16]


def test_cuts_far_from_the_middle():
    rng = np.random.default_rng(1)
    for _ in range(200):
        size = int(rng.integers(2, 400))
        a, b = (np.flatnonzero(np.append(rng.random(size) < rng.random() ** 3, True)) + 1 for _ in range(2))
        shared = np.intersect1d(a, b)
        got = shared_cuts(a, b, np.array([len(a)]), np.array([len(b)]))
        assert [c.tolist() for c in got] == [(np.searchsorted(side, shared) + 1).tolist() for side in (a, b)]
