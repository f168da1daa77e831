"""The whole pipeline on made-up documents: what each stage drops stays out, and clean documents come through."""

from __future__ import annotations

import random

import corpus_pipeline
from tokenizers import Tokenizer

from candlelab.llm.encoding import tokenizer_file


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choices("aeiou lnrst".replace(" ", ""), k=rng.randint(2, 8))) for _ in range(400)]

    def prose():
        return " ".join(rng.choices(words, k=120))

    phrase = " ".join(rng.choices(words, k=12))
    texts = [prose() for _ in range(20)]
    texts += [texts[0] + " end", prose() + " " + phrase, prose() + " mail jane.roe@example.org", "too short", None]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, phrase)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {*range(20), 22}
    ids = b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == 22), key=lambda p: p.start))
    text = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).decode([int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids) - 4, 4)])
    assert text == texts[22].replace("jane.roe@example.org", "<email>")


def test_repeated_and_missing_ids(spark, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(24)]
    ids = [*range(20), 19, None, None, None]
    rows = [(i, t, "en", "s", len(t)) for i, t in zip(ids, texts)]
    rows += [rows[3]] * 5 + [rows[-1]] * 2 + [(2, *rows[7][1:])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").collect()
    want = [2 if i == 7 else i for i in ids]
    assert sorted(p.doc_id or -1 for p in pieces) == sorted(i or -1 for i in want)
