"""Web archives (WARC 1.1) in which equal payloads are stored once.

Only headers are shuffled to find equal payloads: the first page with a digest keeps its payload in a response record,
and later ones become revisit records that refer to it. Archives are written by Spark's own text writer, whose record
separator is the blank line pair that ends a WARC record, so failed tasks leave no partial files. They are read by its
text reader, cut wherever a record may begin, so no file is ever held whole.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelab.llm.staging import map_slices, stage, stage_path
from candlelab.session import new_run_id

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 2_000
# How every record begins, but for the last digit of the version.
START = b"WARC/1."
_OWN_ID = "urn:page:"
# Payloads handed on at once.
BATCH_BYTES = 16_000_000


def base32_digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def find_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, digest, refers_to``: for each page, the smallest ``page_id`` with the same payload if that is another."""
    headers = pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes"))
    first = headers.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("original"))
    later = headers.join(first, "digest").where("page_id <> original")
    return later.select("page_id", "digest", F.col("original").alias("refers_to")).distinct()


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, date: datetime | None = None) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) as gzip files under ``path``.

    Payloads of at least ``least_bytes`` are stored once. A null page body is an empty payload, a null URL leaves its
    header out, and a row without ``page_id`` is a response. Repeated rows are written each, under one record id; ids differ
    between archives. Extra columns are ignored, and an empty table gives an archive without records.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    marked = pages.withColumn("digest", F.sha1("payload")).join(find_originals(pages, least_bytes), ["page_id", "digest"], "left")
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    archive = new_run_id()

    def step():
        def named(page_id) -> str:
            return f"<{_OWN_ID}{archive}:{'' if page_id is None else page_id}>"

        def record(page_id, url, payload, digest, refers_to) -> str:
            revisit = refers_to is not None
            target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
            http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload.encode())}\r\n\r\n"
            block = http if revisit else http + payload
            headers = {
                "WARC-Type": "revisit" if revisit else "response",
                "WARC-Record-ID": named(page_id),
                "WARC-Date": stamp,
                "WARC-Target-URI": target or None,
                "WARC-Payload-Digest": "sha1:" + base32_digest(bytes.fromhex(digest)),
                "WARC-Profile": PROFILE if revisit else None,
                "WARC-Refers-To": named(refers_to) if revisit else None,
                "Content-Type": "application/http; msgtype=response",
                "Content-Length": len(block.encode()),
            }
            lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
            return f"WARC/1.1\r\n{lines}\r\n{block}"

        def written(batch: pa.RecordBatch) -> dict:
            columns = (batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to"))
            return {"value": [record(*row) for row in zip(*columns)]}

        return written

    records = map_slices(marked, step, "value string")
    writer = records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def whole_records(chunks: Iterable[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers, with names in lower case, and the block of each record.

    ``chunks`` are a file's name and what stands between two places that read ``START``. That can also occur within a
    record, which is complete once it has its stated length. Raises if a file ends before that.
    """
    file, held, needed, headers = None, bytearray(), 0, {}
    for name, chunk in chunks:
        if name != file:
            if held:
                raise ValueError(f"{file} ends within a record")
            file = name
            if not chunk:
                continue  # nothing stands before a file's first record
        held += START + chunk
        if not needed:
            body = held.find(b"\r\n\r\n") + 4
            if body < 4:
                continue
            lines = held[: body - 4].decode("utf-8", "replace").split("\r\n")[1:]
            headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
            needed = body + int(headers["content-length"])
        if len(held) >= needed:
            yield headers, bytes(held[body:needed])
            held, needed = bytearray(), 0
    if held:
        raise ValueError(f"{file} ends within a record")


def http_body(headers: dict[str, str], block: bytes) -> bytes:
    """What an HTTP message carries; other blocks are returned whole."""
    if not headers.get("content-type", "").startswith("application/http"):
        return block
    return block.partition(b"\r\n\r\n")[2]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, url, record_type, refers_to, digest, payload`` of every record in the ``.gz`` files under ``path``.

    The files may come from any writer of WARC 1.0 or 1.1, with one gzip member for all records or one for each. Ids are
    strings: those of pages for archives of ``write_archive``, and else record ids. A missing digest is computed. Raises
    if a file is cut off, or a response written by ``write_archive`` does not have its stated digest.
    """
    cut = spark.read.option("lineSep", START.decode()).option("pathGlobFilter", "*.gz").schema("value string").text(path)
    cut = cut.select(F.input_file_name().alias("file"), F.col("value").cast("binary").alias("value"))
    names = ["page_id", "url", "record_type", "refers_to", "digest", "payload"]
    schema = pa.schema([(n, pa.binary() if n == "payload" else pa.string()) for n in names])

    def bare(uri: str | None) -> str | None:
        """The page's id in a record id of our own, or another's record id as it is."""
        uri = uri and uri.strip("<>")
        return (uri.split(":", 3)[3] or None) if uri and uri.startswith(_OWN_ID) else uri

    def row(headers: dict[str, str], block: bytes) -> tuple:
        kind, payload = headers["warc-type"], http_body(headers, block)
        payload = b"" if kind == "revisit" else payload
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if kind == "response":
            own = base32_digest(hashlib.sha1(payload).digest())
            if digest != own and headers["warc-record-id"].startswith(f"<{_OWN_ID}"):
                raise ValueError(f"damaged payload in record {headers['warc-record-id']}")
            digest = digest or own
        return bare(headers["warc-record-id"]), headers.get("warc-target-uri"), kind, bare(headers.get("warc-refers-to")), digest, payload

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = ((f, v.as_py()) for b in batches for f, v in zip(b.column("file").to_pylist(), b.column("value")))
        rows, size = [], 0
        for headers, block in whole_records(chunks):
            rows.append(row(headers, block))
            size += len(block)
            if len(rows) >= 500 or size >= BATCH_BYTES:
                yield as_batch(rows)
                rows, size = [], 0
        if rows:
            yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return cut.mapInArrow(run, ", ".join(f"{n} {'binary' if n == 'payload' else 'string'}" for n in names))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit record the payload size of the response with its digest; payloads themselves stay put."""
    headers = records.select("page_id", "record_type", "refers_to", "digest", F.octet_length("payload").cast("long").alias("bytes"))
    # Stored, so that the archives are read once.
    headers = stage(headers, "record-headers")
    responses = headers.where("record_type = 'response'").groupBy("digest").agg(F.max("bytes").alias("payload_bytes"))
    revisits = headers.where("record_type = 'revisit'").drop("bytes").join(responses, "digest", "left")
    return headers.where("record_type = 'response'").withColumnRenamed("bytes", "payload_bytes").unionByName(revisits)


def run_archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated archives, read these back, and resolve every record's payload."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    path = stage_path(pages, "archive")
    write_archive(pages, path)
    id_type = pages.schema["page_id"].dataType
    return resolve_revisits(read_archive(spark, path)).select(
        F.col("page_id").cast(id_type).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        "record_type", F.col("refers_to").cast(id_type).alias("refers_to"),
    )
