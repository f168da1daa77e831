"""Personal data against plain regular expressions, and disguised data. All persons and numbers are made up."""

from __future__ import annotations

import hashlib
import re
import time

from candlelab.llm.personal_data import find_personal_data, mask, passes_luhn, plain_spans, run_personal_data, scan_personal_data
from tests.llm.conftest import documents


def plain_scan(text):
    def digits(s):
        return re.sub(r"[^0-9]", "", s)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and passes_luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(k, *m.span()) for k, (p, ok) in rules.items() for m in re.finditer(p, text or "") if ok(m.group())]


def test_all_documents_match_plain_expressions(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    rows = run_personal_data(spark, data_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        spans = [f"{k}:{a}:{b}" for k, a, b in plain_scan(texts[r.doc_id])]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(spans)
        assert set(spans) <= set(r.spans.split(",") if r.spans else [])


def test_odd_plain_texts():
    odd = [
        "a@b.c_x@d.e", "a@b@c.d", "@@x.y", "..@a.b.", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "1.2.3.256 001.2.3.4", "+1 (555) 010-9999 +", "4111 1111 1111 1111",
        "4111-1111-1111-1111-", "+" * 9, "é@b.c", "9" * 4000 + ".1.2.3", "x@y.z" * 3, "+12345678", "1" * 300,
    ]
    for text in odd:
        assert plain_spans(text) == plain_scan(text), text


def test_disguised_data_maps_back_to_the_source():
    cases = {
        "write to jane.roe [at] example [dot] org today": "jane.roe [at] example [dot] org",
        "write to jane at example dot org today": "jane at example dot org",
        "mail jаne@exаmple.org now": "jаne@exаmple.org",
        "call plus four four two oh seven nine four six oh nine five eight now": "plus four four two oh seven nine four six oh nine five eight",
        "host １９２.168.0.1 up": "１９２.168.0.1",
    }
    for text, source in cases.items():
        plain, hidden = find_personal_data(text)
        spans = [(a, b) for _, a, b in plain + hidden]
        assert text.index(source) in [a for a, _ in spans] and source in [text[a:b] for a, b in spans], (text, spans)


def test_each_disguise_alone_in_a_text():
    signs = [f"{a}{w}{b}" for a, b in ("[]", "()", "{}", "<>") for w in ("at", "AT", "arroba")]
    dots = [f" ({w}) " for w in ("dot", "punkt", "punto", "point", "poınt")]
    addresses = [f"jane {s} example.org" for s in signs] + [f"jane@example{d}org" for d in dots]
    addresses += ["jane at example.org", "Jane At Example.Com", "jane@example dot org", "jane@exam\u00adple.org", "jane@ехample.org", "jane＠example.org"]
    for address in addresses:
        plain, hidden = find_personal_data(f"write to {address} today")
        assert [f"write to {address} today"[a:b] for _, a, b in plain + hidden] == [address]


def test_a_disguise_that_leaves_part_of_an_address_plain():
    for address in ("ivаn.petrov@example.com", "ivan.petrov@example.cоm.org", "jane (dot) roe@example.org", "jane.roe@example.co [dot] uk"):
        text = f"to {address} now"
        plain, hidden = find_personal_data(text)
        assert [text[a:b] for _, a, b in hidden] == [address]
        assert mask(text, plain + hidden) == "to <email> now"


def test_a_place_after_at_is_no_part_of_an_address():
    for text in ("It is available at example.org now.", "We met at noon.Then we left."):
        assert find_personal_data(text) == ([], [])
    for address in ("jane.roe@example.org", "jane.roe [at] example.org", "jane dot roe at example dot org"):
        text = f"reach me at {address} today"
        assert mask(text, sum(find_personal_data(text), [])) == "reach me at <email> today"


def test_ordinary_prose_is_left_alone():
    for text in ("We met at noon. The dot on the map is Paris.", "one two three go", "look at dot plots", "Привет, мир. Это текст."):
        assert find_personal_data(text) == ([], [])


def test_rows_with_nulls_and_masking(spark):
    rows = {r.doc_id: r.masked for r in scan_personal_data(documents(spark, None, "", "to a@b.org.", "é 🙂 a@b.org"), masked=True).collect()}
    assert rows == {0: None, 1: "", 2: "to <email>.", 3: "é 🙂 <email>"}
    assert mask("ab", [("x", 0, 1), ("y", 0, 2)]) == "<y>"
    assert scan_personal_data(documents(spark, "x").limit(0)).collect() == []


def test_very_many_addresses():
    """Twice the addresses take about twice the time, also where one hidden character makes the text be read twice."""
    seconds = []
    for n in (20_000, 40_000):
        started = time.monotonic()
        plain, hidden = find_personal_data("jane\u200b@example.org " + "joe@example.com " * n)
        seconds.append(time.monotonic() - started)
        assert len(plain) == n and len(hidden) == 1
    assert seconds[1] < 3 * seconds[0] + 1
