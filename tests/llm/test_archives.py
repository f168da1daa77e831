"""Archives written and read back. The pages are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest

from candlelab.llm.archives import read_archive, run_archived_pages, write_archive


def b32(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_all_pages_come_back(spark, data_dir):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_dir}/pages.parquet").collect()}
    first = {}
    for page, html in sorted(pages.items()):
        first.setdefault(html or "", page)
    rows = run_archived_pages(spark, data_dir).collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    for r in rows:
        html = pages[r.page_id] or ""
        original = first[html]
        expected = ("response", None) if original == r.page_id else ("revisit", original)
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (len(html.encode()), b32(html), *expected)


def test_odd_payloads(spark, tmp_path):
    payload = "a\r\n\r\nWARC/1.1\r\n\r\n🙂\x00"
    rows = [(1, "http://a.org/\r\nX: y", payload, 9), (2, None, payload, 9), (3, "u", None, 9), (4, "u", "", 9), (5, "u", "tiny", 9), (6, "u", "tiny", 9), (6, "u", "tiny", 9), (None, "u", payload, 9)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, digest int")
    write_archive(pages, f"{tmp_path}/a", least_bytes=5)
    got = sorted((r.page_id or "", r.record_type, r.refers_to, bytes(r.payload).decode()) for r in read_archive(spark, f"{tmp_path}/a").collect())
    assert got == [
        ("", "response", None, payload), ("1", "response", None, payload), ("2", "revisit", "1", ""), ("3", "response", None, ""), ("4", "response", None, ""),
        ("5", "response", None, "tiny"), ("6", "response", None, "tiny"), ("6", "response", None, "tiny"),
    ]
    write_archive(pages.limit(0), f"{tmp_path}/b")
    assert read_archive(spark, f"{tmp_path}/b").collect() == []


def record(number, block, kind="response", **headers):
    """A record as other writers lay it out."""
    given = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{number}>", "Content-Length": len(block)} | headers
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in given.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_writers(spark, tmp_path):
    http = {"Content-Type": "application/http;msgtype=response"}
    pages = [b"<p>one</p>", b"WARC/1.0 in a page, WARC/1.", b"", b"\xff\x00 no text \r\n\r\n" * 5000]
    records = [record(0, b"software: x\r\n", "warcinfo")] + [record(i, b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + p, **http) for i, p in enumerate(pages, 1)]
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    rows = read_archive(spark, str(tmp_path)).collect()
    expected = [("urn:uuid:0", "warcinfo", b"software: x\r\n")] + [(f"urn:uuid:{i}", "response", p) for i, p in enumerate(pages, 1)]
    assert sorted((r.page_id, r.record_type, bytes(r.payload)) for r in rows) == sorted(expected * 2)
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(records[1][:-20]))
    with pytest.raises(Exception, match="ends within a record"):
        read_archive(spark, str(tmp_path)).collect()


def test_record_ids_differ_between_archives(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "x")], "page_id int, url string, html string")
    ids = set()
    for name in "ab":
        write_archive(pages, f"{tmp_path}/{name}")
        ids |= {r.value for r in spark.read.text(f"{tmp_path}/{name}").collect() if r.value.startswith("WARC-Record-ID")}
    assert len(ids) == 2
