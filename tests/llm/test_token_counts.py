"""Token counts against the tokenizer's own, and reuse of stored counts."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from candlelab.llm.encoding import tokenizer_file
from candlelab.llm.token_counts import count_tokens, run_token_counts
from tests.llm.conftest import documents

WORDS, BYTES = tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_50k.json")


def own_counts(path, texts):
    encoded = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [len(e.ids) for e in encoded]


def test_all_documents(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    expected = dict(zip(texts, own_counts(WORDS, texts.values())))
    rows = run_token_counts(spark, data_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        n = expected[r.doc_id]
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[r.doc_id] or "").encode()), n, n > 2048)


@pytest.mark.parametrize("path, keep_spacing", [(WORDS, False), (BYTES, True)])
def test_odd_texts_and_stored_counts(spark, tmp_path, path, keep_spacing):
    texts = [None, "", "a  b", "a b", "A<|endoftext|>\tb", "<|ENDOFTEXT|>", "ΑΣ Σ İ", "é é 中文", "x\x1cy \x85", "it's " * 3000, "a b"]
    docs = documents(spark, *texts)
    for _ in range(2):
        got = {r.doc_id: r.n_tokens for r in count_tokens(docs, path, str(tmp_path), keep_spacing).collect()}
        assert got == dict(enumerate(own_counts(path, texts)))
    stored = spark.read.parquet(f"{tmp_path}/*")
    assert stored.count() == stored.distinct().count()
    assert count_tokens(docs.limit(0), path, str(tmp_path), keep_spacing).collect() == []
