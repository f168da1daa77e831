"""Packed pieces against the tokenizer's own ids."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from candlelab.llm.encoding import tokenizer_file
from candlelab.llm.packing import pack_documents, run_packed_sequences
from tests.llm.conftest import documents

PATH = tokenizer_file("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(PATH)


def expected_ids(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def check_pieces(rows, texts, length):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == set(texts)
    for doc, pieces in by_doc.items():
        ids, at = expected_ids(texts[doc]), 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for sequence, pieces in by_sequence.items():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == length or (sequence == max(by_sequence) and at < length)


def test_all_documents_are_packed(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    check_pieces(run_packed_sequences(spark, data_dir).collect(), texts, 1024)


def test_odd_texts(spark):
    texts = [None, "", "<|endoftext|> x", "word " * 5000, " \n\n  \t x", "é🙂"]
    check_pieces(pack_documents(documents(spark, *texts), PATH, length=64, quantum=16).collect(), dict(enumerate(texts)), 64)
    assert pack_documents(documents(spark, "x").limit(0), PATH).collect() == []


def test_windows_keep_the_mixture(spark):
    rows = [(i, "one two three four five six seven " * 20, "big" if i % 4 else "small") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    source = {r[0]: r[2] for r in rows}
    for targets, share in ((None, 0.25), ({"small": 0.5, "big": 0.5}, 0.5)):
        pieces = pack_documents(docs, PATH, length=256, quantum=32, targets=targets).collect()
        small = defaultdict(int)
        for p in pieces:
            small[p.sequence_id] += p.length * (source[p.doc_id] == "small")
        for sequence in range(10):
            assert abs(small[sequence] - 256 * share) <= 64
    pieces = pack_documents(docs, PATH, length=256, quantum=32, targets={"small": 0}).collect()
    place = {s: [p.sequence_id * 256 + p.offset for p in pieces if source[p.doc_id] == s] for s in ("small", "big")}
    assert len(place["small"]) and max(place["big"]) < min(place["small"])
