"""Byte-level BPE encoding and decoding with a public tokenizer file.

Texts are cut into pieces by the tokenizer's pattern.  In each piece, the pair of
neighbouring symbols with the lowest merge rank is merged, the leftmost first,
until no pair can be merged.  A segment tree over the pair ranks has that pair at
its root, and a merge changes three leaves, so a piece of ``n`` bytes takes
``n log n`` steps even if it is a whole text without a space.  Pieces recur, so
each task keeps the ids of short ones in a table of bounded size, and it merges the
ones that are new in a batch of texts together, one tree a row of an array.

The tokenizer file is read once by the caller and sent to the tasks.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulae.llm.words import slices

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A single space between two other characters always opens a piece, so long texts can be cut there.
_CUT = regex.compile(r"(?<=\S) (?=\S)")
_CHUNK = 1 << 20
_KEPT_PIECES = 300_000
# Pieces of up to so many bytes are kept, and merged together with others of their size, up to so many bytes at once.
_SIZES = (8, 16, 32, 64)
_TOGETHER = 1 << 18
_NONE = 1 << 62


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: itself if it prints, else one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class Bpe:
    """A byte-level BPE vocabulary with its merge ranks."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        before = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or spec["normalizer"] or before["add_prefix_space"]:
            raise ValueError("only byte-level BPE without normalizer and prefix space is supported")
        vocab = spec["model"]["vocab"]
        letters = _byte_letters()
        self.of_byte = [vocab[letters[b]] for b in range(256)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        bytes_of = {c: b for b, c in letters.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: bytes(map(bytes_of.__getitem__, t)) for t, i in vocab.items() if t not in self.special}
        tokens |= {i: t.encode() for t, i in self.special.items()}
        self.tokens = pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary())
        longest_first = sorted(self.special, key=len, reverse=True)
        self._split = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        pairs = np.array([a << 32 | b for a, b in self.merges], dtype=np.int64)
        ranks, merged = np.array(list(self.merges.values()), dtype=np.int64).reshape(-1, 2).T
        order = np.argsort(pairs)
        self._pairs, self._ranks = pairs[order], ranks[order]
        self._merged = np.zeros(len(ranks), dtype=np.int64)
        self._merged[ranks] = merged
        self._letters = np.array(self.of_byte, dtype=np.int64)
        self._ids: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        symbols = [self.of_byte[b] for b in piece]
        n = len(symbols)
        if n < 2:
            return symbols
        bits = (n - 1).bit_length()
        size = 1 << bits
        merges = self.merges

        def leaf(i: int, j: int) -> int:
            """Rank, then position, so the least leaf is the leftmost pair of the lowest rank."""
            found = merges.get((symbols[i], symbols[j]))
            return _NONE if found is None else found[0] << bits | i

        tree = [_NONE] * (2 * size)
        for i in range(n - 1):
            tree[size + i] = leaf(i, i + 1)
        for k in range(size - 1, 0, -1):
            tree[k] = min(tree[2 * k], tree[2 * k + 1])

        def put(i: int, value: int) -> None:
            k = size + i
            tree[k] = value
            while k > 1:
                k >>= 1
                least = min(tree[2 * k], tree[2 * k + 1])
                if tree[k] == least:
                    return
                tree[k] = least

        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        while tree[1] != _NONE:
            i = tree[1] & size - 1
            j = after[i]
            symbols[i] = merges[symbols[i], symbols[j]][1]
            symbols[j] = -1
            after[i] = k = after[j]
            put(j, _NONE)
            if k < n:
                before[k] = i
                put(i, leaf(i, k))
            else:
                put(i, _NONE)
            if before[i] >= 0:
                put(before[i], leaf(before[i], i))
        return [s for s in symbols if s >= 0]

    def _merge_rows(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Packed ids of pieces of up to ``size`` bytes, a power of two: :meth:`merge` for all rows at once."""
        n, bits = len(pieces), size.bit_length()
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        data = np.frombuffer(b"".join(piece.ljust(size) for piece in pieces), np.uint8).reshape(n, size)
        used = np.arange(size) < lengths[:, None]
        symbols = np.full((n, size + 1), -1, dtype=np.int64)
        symbols[:, :size][used] = self._letters[data[used]]
        after = np.tile(np.arange(1, size + 2), (n, 1))
        before = np.tile(np.arange(-1, size), (n, 1))

        def leaves(rows: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
            left, right = symbols[rows, i], symbols[rows, j]
            pairs = left << 32 | right
            at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
            found = (self._pairs[at] == pairs) & (left >= 0) & (right >= 0)
            return np.where(found, self._ranks[at] << bits | i, _NONE)

        tree = np.full((n, 2 * size), _NONE, dtype=np.int64)
        rows, places = np.nonzero(used[:, 1:])
        tree[rows, size + places] = leaves(rows, places, places + 1)
        for k in range(size - 1, 0, -1):
            tree[:, k] = np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1])

        rows = np.arange(n)
        while True:
            rows = rows[tree[rows, 1] != _NONE]
            if not len(rows):
                break
            root = tree[rows, 1]
            i = root & (1 << bits) - 1
            j = after[rows, i]
            k = after[rows, j]
            symbols[rows, i] = self._merged[root >> bits]
            symbols[rows, j] = -1
            after[rows, i] = k
            before[rows, k] = i
            first = before[rows, i]
            head = first >= 0
            changed = [(rows, j, np.full(len(rows), _NONE)), (rows, i, leaves(rows, i, k))]
            changed.append((rows[head], first[head], leaves(rows[head], first[head], i[head])))
            for row, leaf, value in changed:
                at = size + leaf
                tree[row, at] = value
                while at[0] > 1 if len(at) else False:
                    at = at >> 1
                    tree[row, at] = np.minimum(tree[row, 2 * at], tree[row, 2 * at + 1])
        left = symbols >= 0
        packed, ends = symbols[left].astype("<i4").tobytes(), (4 * np.cumsum(left.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, pieces: set[str]) -> None:
        """Keep the ids of the short ones among ``pieces``."""
        if len(self._ids) + len(pieces) > _KEPT_PIECES:
            self._ids.clear()
        shorter = 0
        coded = [(piece, piece.encode()) for piece in pieces]
        for size in _SIZES:
            fit = [(piece, code) for piece, code in coded if shorter < len(code) <= size]
            for lo in range(0, len(fit), _TOGETHER // size):
                part = fit[lo : lo + _TOGETHER // size]
                self._ids.update(zip((p for p, _ in part), self._merge_rows([c for _, c in part], size), strict=True))
            shorter = size

    def _piece(self, piece: str) -> bytes:
        known = self._ids.get(piece)
        return np.array(self.merge(piece.encode()), dtype="<i4").tobytes() if known is None else known

    def _cut(self, text: str) -> Iterator[list[str]]:
        """The pieces of a text in lists of bounded size; a special token is a list of its own."""
        for part in self._split.split(text) if self._split else [text]:
            if part in self.special:
                yield [part]
                continue
            at = 0
            while at < len(part):
                cut = _CUT.search(part, at + _CHUNK) if len(part) - at > _CHUNK else None
                stop = cut.start() if cut else len(part)
                yield PIECES.findall(part[at:stop])
                at = stop

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit ids of each text."""
        cut = [[pieces for pieces in self._cut(text)] for text in texts]
        seen = {piece for lists in cut for pieces in lists for piece in pieces}
        new = seen.difference(self._ids)
        if len(self._ids) + len(new) > _KEPT_PIECES:
            new = seen
        self._learn(new)
        special = {token: np.array([i], dtype="<i4").tobytes() for token, i in self.special.items()}

        def ids(pieces: list[str]) -> bytes:
            if len(pieces) == 1 and pieces[0] in special:
                return special[pieces[0]]
            try:
                return b"".join(map(self._ids.__getitem__, pieces))
            except KeyError:  # a piece too long to keep
                return b"".join(map(self._piece, pieces))

        return [b"".join(map(ids, lists)) for lists in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for."""
        ids = ids[(ids >= 0) & (ids < len(self.tokens))]
        # Taken together, the tokens' bytes lie one after the other.
        data = self.tokens.take(pa.array(ids, pa.int64())).buffers()[2]
        return data.to_pybytes().decode(errors="replace") if data and len(ids) else ""


@lru_cache(maxsize=2)
def _bpe(content: bytes) -> Bpe:
    return Bpe(content)


def _content(tokenizer: str | None) -> bytes:
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer: str | None = None, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of its ``text`` column in ``ids``, an array of int.

    ``tokenizer`` is a byte-level BPE tokenizer file; by default the 50k one in
    the folder that TOKENIZER_DIR names.  Special tokens written out in a text
    get their own ids; none are added.  A null text is encoded like an empty
    one, as no ids.  ``decoded`` names a further column for the text that the ids
    stand for, as :func:`decode` gives it, to check the ids or store what a model
    will see.  Other columns stay; those already named ``ids`` or ``decoded`` are replaced.
    """
    content = docs.sparkSession.sparkContext.broadcast(_content(tokenizer))
    made = [ids] if decoded is None else [ids, decoded]
    kept = [c for c in docs.columns if c not in made]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(content.value)
        for batch in batches:
            at = batch.schema.get_field_index(text)
            for lo, hi in slices(batch.column(at), _CHUNK):
                packed = bpe.encode([t or "" for t in batch.column(at)[lo:hi].to_pylist()])
                ends = np.cumsum([0, *map(len, packed)]) // 4
                numbers = np.frombuffer(b"".join(packed), "<i4")
                columns = [batch.column(k)[lo:hi] for k in range(len(kept))]
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers)))
                if decoded is not None:
                    columns.append(pa.array([bpe.decode(numbers[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *made])

    rows = docs.select(*(F.col(f"`{c}`") for c in kept))
    types = {ids: F.lit(None).cast("array<int>"), **({decoded: F.lit(None).cast("string")} if decoded else {})}
    return rows.mapInArrow(run, rows.withColumns(types).schema)


def decode(encoded: DataFrame, tokenizer: str | None = None, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text its ``ids`` stand for in ``text``.

    Ids that are null or that the tokenizer lacks stand for nothing, and bytes that are
    no UTF-8 become U+FFFD.  Null ids give an empty text.  The ``ids`` column itself is not
    returned; other columns stay.
    """
    content = encoded.sparkSession.sparkContext.broadcast(_content(tokenizer))
    kept = [c for c in encoded.columns if c not in (ids, text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(content.value)
        for batch in batches:
            lists = batch.column(len(kept))
            texts = [bpe.decode(np.asarray(row.values.drop_null())) if row.is_valid else "" for row in lists]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in range(len(kept))), pa.array(texts, pa.string())], names=[*kept, text]
            )

    rows = encoded.select(*(F.col(f"`{c}`") for c in kept), ids)
    return rows.mapInArrow(run, rows.drop(ids).withColumn(text, F.lit("").cast("string")).schema)
