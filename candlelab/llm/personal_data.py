"""Personal data in texts, also where it is disguised, with spans in the original text.

Plain identifiers are matched as they stand. Disguised ones are first normalised: look-alike letters become ASCII,
spelled digits become digits, and written-out "at" and "dot" become signs. Each normalised character remembers the
source characters it came from, so what is found there maps back to an exact span of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelab.llm.staging import map_slices, schema_of

KINDS = ["email", "ip", "card", "phone"]
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each kind, by kind and start; time grows with the text's length alone."""
    spans, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            spans.append(("email", start, last))
        at = text.find("@", max(at + 1, last))
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
            spans.append(("phone", *m.span()))
    return spans


# Cyrillic and Greek letters that look like the Latin letter after the colon.
LOOKALIKES = dict(p.split(":") for p in (
    "а:a е:e о:o р:p с:c у:y х:x і:i ј:j ѕ:s ԁ:d һ:h А:A В:B Е:E К:K М:M Н:H О:O Р:P С:C Т:T Х:X І:I "
    "α:a ο:o ρ:p ν:v ι:i Α:A Β:B Ε:E Η:H Ι:I Κ:K Μ:M Ν:N Ο:O Ρ:P Τ:T Χ:X Ζ:Z"
).split())
SPELLED = dict(zip("zero oh one two three four five six seven eight nine plus".split(), "00123456789+"))
_WORD_SIGNS = {"at": "@", "dot": ".", "punkt": ".", "punto": ".", "point": ".", "arroba": "@"}
_digit = "|".join(SPELLED)
_hidden = "​-‍⁠﻿­"
_alike = "！-～" + "".join(LOOKALIKES)
# Words that a place follows, as in "available at example.org"; they name no mailbox.
_BEFORE_PLACES = "available found look see us it them here online hosted located live more is are was were visit page site".split()
_no_place = "".join(rf"(?<!\b{w})" for w in _BEFORE_PLACES)
_host = r"[A-Za-z0-9-]+(?:[ ]+dot[ ]+|\.)[A-Za-z]{2,}"
# What follows "at" is no host if it is an address itself, or the end of a sentence without a space after it.
_no_host = rf"(?:\S+[ ]+dot[ ]+)*\S*(?:@|\s*[\[({{<]\s*(?:at|arroba)\s*[\])}}>]|[ ]+at[ ]+{_host})|(?-i:[a-z0-9-]+\.[A-Z][a-z])"
_RULES = re.compile(
    # Signs in brackets, as in "name [at] host (dot) org", or as words between words of an address.
    r"(?P<sign>(?<!\s)\s*[\[({<]\s*(?:at|dot|punkt|punto|point|arroba)\s*[\])}>]\s*)"
    rf"|(?P<word>(?<=[A-Za-z0-9])(?=[ ]+at[ ]){_no_place}[ ]+at[ ]+(?={_host})(?!{_no_host})|(?<=[A-Za-z0-9])[ ]+dot[ ]+(?=[A-Za-z]{{2,}}))"
    # Three or more spelled digits in a row.
    rf"|(?P<digits>\b(?:{_digit})(?:[ -]+(?:{_digit})\b){{2,}})"
    rf"|(?P<hidden>[{_hidden}])"
    rf"|(?P<alike>[{_alike}])",
    re.IGNORECASE,
)
# Quick tests that together accept every text in which a rule can match; the last two read lower case.
_MAY_HIDE_SIGNS = re.compile(rf"[{_hidden}{_alike}]")
_MAY_HIDE_BRACKETS = re.compile(rf"[\[({{<]\s*(?:{'|'.join(_WORD_SIGNS)})\s*[\])}}>]")
_MAY_HIDE_WORDS = re.compile(rf"[ -](?:at[ ]+{_host}|dot[ ]+[a-z]|(?:{_digit})[ -]+(?:{_digit})\b)")


def plain_letters(word: str) -> str:
    """Lower case, also of the letters that match i and s only without regard to case (dotless i, long s)."""
    return word.upper().lower()


def may_hide(text: str) -> bool:
    if _MAY_HIDE_SIGNS.search(text):
        return True
    lower = plain_letters(text)
    return bool(_MAY_HIDE_BRACKETS.search(lower) or _MAY_HIDE_WORDS.search(lower))


def normalise(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and for each of its characters the source span ``starts[i], ends[i]``."""
    out: list[str] = []
    starts: list[int] = []
    ends: list[int] = []

    def put(chars: str, start: int, end: int) -> None:
        out.append(chars)
        starts.extend([start] * len(chars))
        ends.extend([end] * len(chars))

    def copy(start: int, end: int) -> None:
        out.append(text[start:end])
        starts.extend(range(start, end))
        ends.extend(range(start + 1, end + 1))

    done = 0
    for m in _RULES.finditer(text):
        copy(done, m.start())
        done = m.end()
        if m.lastgroup in ("sign", "word"):
            put(_WORD_SIGNS[plain_letters(re.sub(r"[\W_]", "", m.group()))], *m.span())
        elif m.lastgroup == "digits":
            for d in re.finditer(r"[a-z]+", m.group(), re.IGNORECASE):
                put(SPELLED[plain_letters(d.group())], m.start() + d.start(), m.start() + d.end())
        elif m.lastgroup == "alike":
            put(LOOKALIKES.get(m.group()) or unicodedata.normalize("NFKC", m.group()), *m.span())
    copy(done, len(text))
    return "".join(out), starts, ends


def find_personal_data(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain spans of a text, and further spans that show only without disguises.

    A disguised span can overlap a plain one, as where a look-alike letter splits an address, but none lies within a
    plain span of its kind.
    """
    if not text:
        return [], []
    plain = plain_spans(text)
    if not may_hide(text):
        return plain, []
    clear, starts, ends = normalise(text)
    if clear == text:
        return plain, []
    hidden = [(kind, starts[a], ends[b - 1]) for kind, a, b in plain_spans(clear)]
    # Plain spans of a kind don't overlap, so only the last to start no later can cover a disguised one.
    own = {k: [(start, end) for kind, start, end in plain if kind == k] for k in KINDS}

    def is_covered(kind: str, start: int, end: int) -> bool:
        at = bisect_right(own[kind], start, key=lambda s: s[0])
        return at > 0 and end <= own[kind][at - 1][1]

    return plain, [h for h in hidden if not is_covered(*h)]


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans are replaced together."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def scan_personal_data(docs: DataFrame, masked: bool = False, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id, plain, disguised`` per row of ``docs``, with spans in code points; ``masked`` adds the masked text.

    Null and empty texts have no spans, and a null text stays null. Repeated rows are scanned each. The columns
    named in ``carried`` are passed on with their rows, and others are ignored.
    """

    def step():
        def scanned(batch: pa.RecordBatch) -> dict:
            texts = batch.column("text").to_pylist()
            found = [find_personal_data(t) for t in texts]
            as_rows = [[[dict(zip(("kind", "start", "end"), s)) for s in part] for part in f] for f in found]
            columns = {"doc_id": batch.column("doc_id"), "plain": [f[0] for f in as_rows], "disguised": [f[1] for f in as_rows]}
            columns |= {c: batch.column(c) for c in carried}
            return columns | {"masked": [t and mask(t, p + d) for t, (p, d) in zip(texts, found)]} if masked else columns

        return scanned

    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, plain {spans}, disguised {spans}" + (", masked string" if masked else "")
    schema += f", {schema_of(docs, *carried)}" if carried else ""
    return map_slices(docs.select("doc_id", "text", *carried), step, schema)


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of the plain spans, and all spans."""
    found = scan_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])

    def text_of(spans):
        keyed = F.transform(spans, lambda s: F.struct(kinds[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
        return F.array_join(F.transform(F.sort_array(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(text_of(F.col("plain")), 256).alias("base_sha256"), text_of(F.concat("plain", "disguised")).alias("spans"))
