"""Personal identifiers in running text, also disguised ones, with their exact places.

Mail addresses, network addresses, card numbers and phone numbers are first found as
they are written.  Then disguises are undone by transducers, which read a text and
write it anew together with the place in the source of every character: look-alike
letters and foreign digits become ASCII, invisible characters go, spelled digits become
digits, and ``name [at] host dot org`` becomes an address.  What is found in that
reading is mapped back to the characters it came from.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Possessive runs, which start only where a run starts, take time in proportion to the text.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones.
LOOK_ALIKES = {
    "Cyrillic": ("АВЕЅІЈКМНОРСТУХаеѕіјорсухԁһӏԛԝ", "ABESIJKMHOPCTYXaesijopcyxdhlqw"),
    "Greek": ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ", "ABEZHIKMNOPTYXaikvopu"),
}
# Names of the digits 0 to 9 in English, French, German and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
AT_NAMES = "at arobase arroba"
DOT_NAMES = "dot point punkt punto"


class Span(NamedTuple):
    """An identifier, its place in the text in characters, and what it reads."""

    kind: str
    start: int
    end: int
    value: str


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(done, at + 1))


def _luhn(digits: str) -> bool:
    """Whether the last digit checks the others: every second one from the right counts double."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_plain(text: str) -> list[Span]:
    """Identifiers as they are written, in the order of `KINDS`."""
    found = [Span("email", a, b, text[a:b]) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m.group().split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(Span("ip", *m.span(), m.group()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m.group())) <= 19 and _luhn(digits):
            found.append(Span("card", *m.span(), m.group()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m.group())) <= 15:
            found.append(Span("phone", *m.span(), m.group()))
    return found


@dataclass
class Reading:
    """A text as it reads, and where in the source each of its characters starts and ends."""

    text: str
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class Transducer:
    """Writes ``output(match)`` for each match: pieces of text, each with the range that it stands for."""

    pattern: re.Pattern
    output: Callable[[re.Match], list[tuple[str, int, int]] | None]

    def apply(self, reading: Reading) -> Reading:
        parts, starts, ends, done = [], [], [], 0
        for match in self.pattern.finditer(reading.text):
            pieces = self.output(match)
            if pieces is None:
                continue
            parts.append(reading.text[done : match.start()])
            starts.append(reading.starts[done : match.start()])
            ends.append(reading.ends[done : match.start()])
            for new, a, b in pieces:
                parts.append(new)
                starts.append(np.full(len(new), reading.starts[a]))
                ends.append(np.full(len(new), reading.ends[b - 1]))
            done = match.end()
        if not done:
            return reading
        parts.append(reading.text[done:])
        return Reading("".join(parts), np.concatenate([*starts, reading.starts[done:]]), np.concatenate([*ends, reading.ends[done:]]))


_SYMBOLS = {name: str(i) for names in DIGIT_NAMES for i, name in enumerate(names.split())}
_SYMBOLS |= {name: "." for name in DOT_NAMES.split()} | {name: "@" for name in AT_NAMES.split()} | {"plus": "+"}


def _any_of(names: Iterable[str]) -> str:
    """A pattern of names in three ways of writing, grouped by first letter so that most places fail at once."""
    forms = sorted({form for n in names for form in (n, n.capitalize(), n.upper())})
    groups = ((first, sorted((f[1:] for f in group), key=len, reverse=True)) for first, group in groupby(forms, key=itemgetter(0)))
    return "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in groups)


_SPELLED = f"(?:{_any_of(n for n in _SYMBOLS if _SYMBOLS[n] != '@')}|[0-9]{{1,4}})"
_AT, _DOT = (f"(?:{_any_of(names.split())})" for names in (AT_NAMES, DOT_NAMES))
_TOKEN = re.compile(r"\w+")


def _spelled(match: re.Match) -> list[tuple[str, int, int]] | None:
    """The symbols of a run of spelled and written digits; None if none is spelled."""
    tokens = list(_TOKEN.finditer(match.string, *match.span()))
    if not any(t.group().lower() in _SYMBOLS for t in tokens):
        return None
    return [(_SYMBOLS.get(t.group().lower(), t.group()), *t.span()) for t in tokens]


def _named(match: re.Match) -> list[tuple[str, int, int]]:
    """The sign that the only word, or the only sign, of the match names."""
    name = match.group().strip(" []{}()<>")
    return [(_SYMBOLS.get(name.lower(), name), *match.span())]


TRANSDUCERS = (
    # Characters that can't be seen: soft hyphens, joiners, marks of direction.
    Transducer(re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]+"), lambda match: [("", *match.span())]),
    # Four tokens or more, such as "plus four nine one" or "ten dot one": too many for prose.
    Transducer(re.compile(rf"(?<!\w)(?:{_SPELLED}[ ,-]{{1,2}}){{3,}}{_SPELLED}(?!\w)"), _spelled),
    Transducer(re.compile(rf" ?[\[({{<] ?(?:{_AT}|{_DOT}|[@.]) ?[\])}}>] ?"), _named),
    # A bare "at" is a sign only before a host whose dots are spelled too.
    Transducer(
        re.compile(rf" (?:{_AT} (?=(?:[A-Za-z0-9-]{{1,63}} {_DOT} ){{1,4}}[A-Za-z]{{2}})|{_DOT} (?=[A-Za-z0-9]))"), _named
    ),
)


@lru_cache(maxsize=1)
def _look_alikes() -> dict[int, str]:
    """Single characters that read as an ASCII one: look-alikes, wide and styled forms, digits, dashes."""
    table = {ord(a): b for letters in LOOK_ALIKES.values() for a, b in zip(*letters, strict=True)}
    for code in range(0x80, sys.maxunicode + 1):
        char = chr(code)
        plain, digit = unicodedata.normalize("NFKC", char), unicodedata.decimal(char, None)
        if digit is not None:
            table[code] = str(digit)
        elif len(plain) == 1 and plain.isascii():
            table[code] = plain
        elif unicodedata.category(char) == "Pd":
            table[code] = "-"
    return table


def read_through(text: str) -> Reading:
    """``text`` with its disguises undone."""
    places = np.arange(len(text))
    reading = Reading(text if text.isascii() else text.translate(_look_alikes()), places, places + 1)
    for transducer in TRANSDUCERS:
        reading = transducer.apply(reading)
    return reading


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only the reading of ``text`` shows, or shows to be longer than in ``plain``."""
    reading = read_through(text)
    if reading.text == text:
        return []
    found = []
    for kind, a, b, value in find_plain(reading.text):
        start, end = int(reading.starts[a]), int(reading.ends[b - 1])
        known = any(p.kind == kind and p.start <= start and end <= p.end for p in plain)
        if not known and text[start:end] != value:
            found.append(Span(kind, start, end, value))
    return found


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()), ("disguised", pa.bool_())])
_SPANS = "array<struct<kind string, start long, end long, value string, disguised boolean>>"


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Where personal identifiers stand in each document.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id`` and ``spans``, by start, then
    in the order of `KINDS`: the kind, ``start`` and ``end`` in characters (end exclusive),
    the identifier as it reads and whether it is disguised.  A disguised span may
    hold a shorter plain one.  A null or empty text has none; repeated
    rows are searched each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                plain = find_plain(text)
                spans = [(*s, False) for s in plain] + [(*s, True) for s in find_disguised(text, plain)]
                spans.sort(key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
                rows.append([dict(zip(("kind", "start", "end", "value", "disguised"), s, strict=True)) for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(_SPAN))], ["doc_id", "spans"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, f"doc_id long, spans {_SPANS}")
