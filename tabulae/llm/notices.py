"""License notices in running text, found even if they are slightly misspelt.

A notice of which up to ``k`` characters may differ is cut into ``k + 1`` seeds.
``k`` edits can touch at most ``k`` of them, so wherever the notice stands, one
seed stands unchanged.  Fast exact search for the seeds locates candidates; only
around those does the regex library match the notice with bounded errors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    """Words of a notice in lower case, separated by single spaces; at most ``edits`` characters may differ."""

    label: str
    words: str
    edits: int = 0


# Short phrases that count only as written.
PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)
# Longer notices, with about one edit in ten characters.
NOTICES = (
    Notice("apache", "licensed under the apache license version 2 0", 4),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "licensed under cc by", 2),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", 2),
    Notice("gpl", "licensed under the gnu general public license", 4),
    Notice("mit", "released under the mit license", 3),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "subject to the terms of the mozilla public license", 4),
    Notice("reserved", "all rights are reserved by the author", 3),
)

# Bytes of words stay, A-Z in lower case; all others become spaces.
_LETTERS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)
_MATCH = pa.struct(
    [("label", pa.string()), ("notice", pa.string()), ("first_word", pa.int64()), ("edits", pa.int32()), ("span", pa.string())]
)
_MATCHES = "array<struct<label string, notice string, first_word long, edits int, span string>>"


def _seeds(notice: Notice) -> list[tuple[int, bytes]]:
    """The seeds of a notice with their offsets."""
    cuts = np.linspace(0, len(notice.words), notice.edits + 2).astype(int)
    return [(int(a), notice.words[a:b].encode()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _pattern(notice: Notice) -> regex.Pattern:
    body = regex.escape(notice.words, special_only=True)
    fuzzy = f"(?:{body}){{e<={notice.edits}}}" if notice.edits else body
    return regex.compile(f"(?<![^ ]){fuzzy}(?![^ ])", regex.BESTMATCH if notice.edits else 0)


def _candidates(words: bytes, notice: Notice, seeds: list[tuple[int, bytes]]) -> list[list[int]]:
    """Ranges in which the notice could lie, merged where they overlap."""
    length, found = len(notice.words), []
    for offset, seed in seeds:
        at = words.find(seed)
        while at >= 0:
            found.append((max(at - offset - notice.edits - 1, 0), at - offset + length + notice.edits + 1))
            at = words.find(seed, at + 1)
    ranges: list[list[int]] = []
    for lo, hi in sorted(found):
        if ranges and lo <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], hi)
        else:
            ranges.append([lo, hi])
    return ranges


def _all_matches(pattern: regex.Pattern, part: str) -> Iterator[regex.Match]:
    """The best match in ``part`` and, on both sides of it, the best of what is left, in order.

    A best match may have passed over a misspelt notice before it.
    """
    open_ranges: list[tuple[int, int] | regex.Match] = [(0, len(part))]
    while open_ranges:
        here = open_ranges.pop()
        if not isinstance(here, tuple):
            yield here
        elif match := pattern.search(part, *here):
            open_ranges += [(match.end(), here[1]), match, (here[0], match.start())]


def _matches(words: bytes, notices: Sequence[tuple[Notice, list[tuple[int, bytes]], regex.Pattern]]) -> list[dict]:
    found = []
    for notice, seeds, pattern in notices:
        seen, at = 0, 0  # words before the byte offset `at`
        for lo, hi in _candidates(words, notice, seeds):
            # Widened to whole words, so no character is cut and the ends can be judged.
            lo = words.rfind(b" ", 0, lo) + 1
            hi = words.find(b" ", hi) if words.find(b" ", hi) >= 0 else len(words)
            part = words[lo:hi].decode(errors="replace")
            for match in _all_matches(pattern, part):
                start = lo + len(part[: match.start()].encode())
                seen, at = seen + words.count(b" ", at, start), start
                found.append(
                    {"label": notice.label, "notice": notice.words, "first_word": seen, "edits": sum(match.fuzzy_counts), "span": match.group()}
                )
    return found


def find_notices(docs: DataFrame, notices: Sequence[Notice] = PHRASES + NOTICES) -> DataFrame:
    """Where license notices stand in each document.

    ``docs`` has a ``doc_id`` and a ``text``.  Texts are compared as words of
    letters, digits and non-ASCII characters, A-Z in lower case, whatever stands
    between them.  Returns ``doc_id``, ``n_words`` and ``matches``: per place its
    label, notice, first word (from 0), number of edited characters and the words
    found.  A null text has no words.
    """
    known = list(dict.fromkeys(notices))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = [(n, _seeds(n), _pattern(n)) for n in known]
        for batch in batches:
            counts, matches = [], []
            for text in batch.column("text"):
                words = text.as_buffer().to_pybytes().translate(_LETTERS).split(b" ") if text.is_valid else []
                words = [w for w in words if w]
                counts.append(len(words))
                matches.append(_matches(b" ".join(words), ready))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(matches, pa.list_(_MATCH))],
                ["doc_id", "n_words", "matches"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, f"doc_id long, n_words long, matches {_MATCHES}")
