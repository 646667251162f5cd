"""All addresses and numbers here are made up for the tests."""

import hashlib
import random
import re
import time

import pytest
from corpus import frame, odd_texts

from tabulae.llm import jobs
from tabulae.llm.identifiers import find_disguised, find_identifiers, find_plain

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for at, digit in enumerate(reversed(digits)):
        value = int(digit) * (2 if at % 2 else 1)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def brute_force(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            fits = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in m.group().split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((kind, *m.span()))
    return found


def pieces(rng):
    return rng.choice(["a", "b.", "@", "@x.yz", ".", "-", "+", " ", "1", "7", "255", "256", "192.168.1.1", "4111 1111", "(0)", "é", "_", "+49 15", "\n"])


def test_plain_identifiers_equal_the_patterns():
    rng = random.Random(1)
    hits = 0
    for _ in range(6000):
        text = "".join(pieces(rng) for _ in range(rng.randrange(30)))
        got = [s[:3] for s in find_plain(text)]
        assert got == brute_force(text), text
        hits += len(got)
    assert hits > 1000


DISGUISED = [
    ("email", "jo.doe [at] site (dot) org", "jo.doe@site.org"),
    ("email", "jo at mail dot site dot org", "jo@mail.site.org"),
    ("email", "jo arroba sitio punto es", "jo@sitio.es"),
    ("email", "jо@site.org", "jo@site.org"),
    ("email", "ｊｏ＠ｓｉｔｅ．ｏｒｇ", "jo@site.org"),
    ("email", "jo\u200bhn@si\u00adte.org", "john@site.org"),
    ("ip", "192 dot one six eight dot 0 dot one", "192.168.0.1"),
    ("ip", "١٢.٣.4.5", "12.3.4.5"),
    ("phone", "plus four nine one five one two three four five six", "+4915123456"),
    ("phone", "+49 eins fünf eins zwei drei vier fünf sechs", "+4915123456"),
    ("card", "4111 1111\u20131111 1111", "4111 1111-1111 1111"),
]


@pytest.mark.parametrize(("kind", "written", "read"), DISGUISED)
def test_disguises_are_seen_through_and_placed(kind, written, read):
    text = f"Déjà: {written}, ok"
    spans = find_disguised(text, find_plain(text))
    assert [(s.kind, text[s.start : s.end], s.value) for s in spans] == [(kind, written, read)]


def test_prose_is_left_alone():
    texts = ["See you at noon, dot the i at one or two.", "One two three, at four (at home) [dot].", "Привет, как дела? 12 34 56 78.", "jo@site.org at 10.0.0.1"]
    assert [find_disguised(t, find_plain(t)) for t in texts] == [[]] * 4


@pytest.mark.parametrize("unit", ["1", "1.", "a", "1 ", "+1", "a@", "one ", "at ", "a.", " ", "(", "-"])
def test_time_grows_with_the_text(unit):
    text, began = unit * 100_000, time.monotonic()
    find_disguised(text, find_plain(text))
    assert time.monotonic() - began < 10


def test_job_over_odd_texts(spark, tmp_path):
    texts = odd_texts() + ["a@b.co +49 151 234567 4111 1111 1111 1111 10.0.0.300", "\U0001f600 x@y.zz jo [at] z [dot] org", "x@y.zz"]
    frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in jobs.personal_data(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    order = list(PATTERNS)
    for i, text in enumerate(texts):
        # The plain patterns take hours for a single very long word; the long texts hold no identifier.
        want = sorted(brute_force(text) if len(text or "") < 10_000 else [], key=lambda s: (s[1], order.index(s[0])))
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert [rows[i][f"n_{k}"] for k in order] == [sum(s[0] == k for s in want) for k in order]
        assert rows[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(joined.split(",")) - {""} <= set(rows[i].spans.split(","))
    assert rows[len(texts) - 2].spans == "email:2:8,email:9:28"


def test_empty_table_and_clashing_columns(spark):
    assert find_identifiers(frame(spark, [])).count() == 0
    docs = spark.createDataFrame([(1, "a@b.co", 5), (1, "a@b.co", 5), (None, None, None)], "doc_id int, text string, spans int")
    assert sorted(len(r.spans) for r in find_identifiers(docs).collect()) == [0, 1, 1]
