"""Words of many texts as arrays: where they lie, which text they belong to, and their hashes.

A word is a longest run of bytes of one class.  All classes here are decided by
single ASCII bytes, so working on UTF-8 bytes gives the same words as working
on characters.  Texts are handled in slices of a few megabytes, so the arrays
stay small whatever the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4_000_000
_HASH_BYTES = 1 << 20

# Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _BYTES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    inverse = pow(_BASE, -1, 1 << 64)
    both = []
    for base in (_BASE, inverse):
        factors = np.full(n, base, dtype=np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


_POWERS = _powers(_HASH_BYTES + 1)


@dataclass
class Words:
    """Words of one slice of texts, in order.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are byte offsets into ``data``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``fold_case`` treats A-Z as a-z."""
        table = _FOLDED if fold_case else _BYTES
        out = np.empty(len(self.start), dtype=np.uint64)
        lo = 0
        while lo < len(out):
            begin = int(self.start[lo])
            hi = max(int(np.searchsorted(self.end, begin + _HASH_BYTES, side="right")), lo + 1)
            stop = int(self.end[hi - 1])
            power, inverse = _POWERS if stop - begin <= _HASH_BYTES else _powers(stop - begin + 1)
            sums = np.zeros(stop - begin + 1, dtype=np.uint64)
            np.cumsum(table[self.data[begin:stop]] * power[: stop - begin], out=sums[1:])
            at = self.start[lo:hi] - begin
            out[lo:hi] = (sums[self.end[lo:hi] - begin] - sums[at]) * inverse[at]
            lo = hi
        return mix(out)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text; a longer text is a range of its own."""
    ends = np.cumsum(np.asarray(_lengths(texts)))
    lo = 0
    while lo < len(texts):
        done = ends[lo - 1] if lo else 0
        hi = max(int(np.searchsorted(ends, done + size, side="right")), lo + 1)
        yield lo, hi
        lo = hi


def _lengths(texts: pa.Array) -> pa.Array:
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())


def find_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """The words of an array of texts; a null text has none."""
    lengths = np.asarray(_lengths(texts))
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    data = np.frombuffer(b"".join(x.as_buffer() for x in texts if x.is_valid), dtype=np.uint8)
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(opens)
    return Words(data, start, np.flatnonzero(closes) + 1, np.searchsorted(start, bounds))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, whichever text they belong to."""
    if len(hashes) < size:
        return np.empty(0, dtype=np.uint64)
    total, covered = np.zeros(len(hashes), dtype=np.uint64), 0
    block, width = hashes, 1
    while True:  # doubles the block and adds those that make up the size
        if size & width:
            part = block[covered:] * np.uint64(pow(_STEP, covered, 1 << 64))
            total = total[: len(part)] + part
            covered += width
        if covered == size:
            return mix(total[: len(hashes) - size + 1])
        block = block[:-width] + block[width:] * np.uint64(pow(_STEP, width, 1 << 64))
        width *= 2


def inside_one_text(first: np.ndarray, size: int) -> np.ndarray:
    """Start positions of the windows of ``size`` words that lie in one text."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    shift = np.repeat(first[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return np.arange(len(shift)) + shift
