"""Removal of long word passages that already stand earlier in the corpus.

Two texts that share at least ``WINDOW`` consecutive words are found without
hashing every position.  Anchors of ``ANCHOR`` words are hashed only where the
word position modulo ``PERIOD`` lies in ``COVER``, a difference cover: every
difference modulo the period is a difference of two of its members.  So for any
two places of a shared passage, some shift below the period puts an anchor on
both, whatever their positions are, and that anchor lies inside the passage.

1. *Anchors*: every anchor hash is compared with all others; each text learns
   which of its anchors stand anywhere else.
2. *Extension*: only around those anchors, the full windows are hashed, and each
   window that has an earlier copy is reported to its text.
3. Words covered by such a window are removed.

Both comparisons work the same way.  A task first settles what it can among its
own texts, so it sends each hash once, however often it occurs there.  The
hashes then travel by value range as compact sorted arrays, and what is found
travels back by document id.  A passage that stands in a third of all texts
costs one entry a task.  A shuffle partition is held in memory as a whole: at
about 100 partitions per GB of input that is some 15 MB.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulae.llm.words import find_words, inside_one_text, mix, slices, windows

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1

_ENTRY = np.dtype([("hash", "<u8"), ("doc", "<i8"), ("start", "<i4")])
_PLACE = np.dtype([("doc", "<i8"), ("start", "<i4")])
_SENT = "shard int, settled boolean, entries binary"


def _pack(entries: np.ndarray) -> bytes:
    """Sorted entries, byte position by byte position, which compresses well."""
    return entries.view(np.uint8).reshape(len(entries), -1).T.tobytes()


def _unpack(packed: pa.Array, kind: np.dtype) -> np.ndarray:
    planes = [np.frombuffer(x.as_buffer(), np.uint8).reshape(kind.itemsize, -1) for x in packed]
    return np.concatenate([np.ascontiguousarray(p.T).view(kind).ravel() for p in planes]) if planes else np.empty(0, kind)


def _by_shard(entries: np.ndarray, hashes: np.ndarray, shards: int, settled: bool) -> pa.RecordBatch:
    """Entries as one packed row for each range of their ``hashes``, which are sorted."""
    shard = ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    bounds = np.searchsorted(shard, np.arange(shards + 1))
    ranges = [(k, a, b) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([k for k, _, _ in ranges], pa.int32()),
            pa.array([settled] * len(ranges), pa.bool_()),
            pa.array([_pack(entries[a:b]) for _, a, b in ranges], pa.binary()),
        ],
        ["shard", "settled", "entries"],
    )


def _found(entries: np.ndarray, shards: int) -> pa.RecordBatch:
    """Places found, packed for the shards that their documents belong to."""
    places = np.empty(len(entries), dtype=_PLACE)
    places["doc"], places["start"] = entries["doc"], entries["start"]
    hashes = mix(places["doc"].astype(np.uint64))
    order = np.argsort(hashes, kind="stable")
    return _by_shard(places[order], hashes[order], shards, settled=True)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document, with the positions of all its places."""
    held = [_unpack(batch.column("entries"), _PLACE) for batch in batches]
    places = np.concatenate(held) if held else np.empty(0, _PLACE)
    places = places[np.argsort(places["doc"], kind="stable")]
    docs, first = np.unique(places["doc"], return_index=True)
    starts = places["start"].astype("<i4")
    for lo in range(0, len(docs), 10_000):
        some = range(lo, min(lo + 10_000, len(docs)))
        ends = [*first[1:], len(starts)]
        packed = [starts[first[i] : ends[i]].tobytes() for i in some]
        yield pa.RecordBatch.from_arrays([pa.array(docs[some.start : some.stop], pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "places"])


def _groups(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries by hash, then document and start; and whether each opens its hash's group."""
    entries = entries[np.lexsort((entries["start"], entries["doc"], entries["hash"]))]
    opens = np.ones(len(entries), dtype=bool)
    opens[1:] = entries["hash"][1:] != entries["hash"][:-1]
    return entries, opens


def _shared(entries: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Entries whose hash occurs more than once."""
    return ~opens | ~np.append(opens[1:], True)


def _later(entries: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Entries that have an earlier one of the same hash; rows that share an id are one document."""
    first = np.maximum.accumulate(np.where(opens, np.arange(len(entries)), 0))
    return (entries["doc"] != entries["doc"][first]) | (entries["start"] != entries["start"][first])


def _compare(
    docs: DataFrame, hashed: Callable[[pa.RecordBatch, int, int], np.ndarray], chosen: Callable, shards: int
) -> DataFrame:
    """Document ids and packed positions of the hashed places that ``chosen`` picks among all texts."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for lo, hi in slices(batch.column("text")):
                held.append(hashed(batch, lo, hi))
                size += len(held[-1])
                if size > 1_000_000:
                    yield from settle(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield from settle(np.concatenate(held))

    def settle(entries: np.ndarray) -> Iterator[pa.RecordBatch]:
        entries, opens = _groups(entries)
        found = chosen(entries, opens)
        if found.any():
            yield _found(entries[found], shards)
        sent = entries[opens]
        yield _by_shard(sent, sent["hash"], shards, settled=False)

    def far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            yield batch.filter(batch.column("settled"))
            held.append(_unpack(batch.filter(pc.invert(batch.column("settled"))).column("entries"), _ENTRY))
        if held:
            entries, opens = _groups(np.concatenate(held))
            found = chosen(entries, opens)
            if found.any():
                yield _found(entries[found], shards)

    sent = docs.mapInArrow(near, _SENT).repartition(shards, "shard")
    found = sent.mapInArrow(far, _SENT).repartition(shards, "shard")
    return found.mapInArrow(_gather, "doc_id long, places binary")


def _entries(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    out = np.empty(len(hashes), dtype=_ENTRY)
    out["hash"], out["doc"], out["start"] = hashes, docs, starts
    return out


def _anchors(batch: pa.RecordBatch, lo: int, hi: int) -> np.ndarray:
    words = find_words(batch.column("text")[lo:hi])
    at = inside_one_text(words.first, ANCHOR)
    text = words.text_of_word()[at]
    start = at - words.first[text]
    on_cover = np.isin(np.arange(PERIOD), COVER)[start % PERIOD]
    at, text, start = at[on_cover], text[on_cover], start[on_cover]
    ids = np.asarray(batch.column("doc_id")[lo:hi])
    return _entries(windows(words.hashes(), ANCHOR)[at], ids[text], start)


def _positions(places: pa.Scalar) -> np.ndarray:
    return np.frombuffer(places.as_buffer(), "<i4")


def _windows_at_anchors(batch: pa.RecordBatch, lo: int, hi: int) -> np.ndarray:
    """Hashes of the full windows that hold an anchor which stands elsewhere too."""
    words = find_words(batch.column("text")[lo:hi])
    if not len(words.start):
        return np.empty(0, dtype=_ENTRY)
    near = np.zeros(len(words.start) + 1, dtype=np.int32)
    for i, places in enumerate(batch.column("places")[lo:hi]):
        starts = _positions(places) + words.first[i]
        np.add.at(near, np.maximum(starts - (WINDOW - ANCHOR), words.first[i]), 1)
        np.add.at(near, starts + 1, -1)
    at = inside_one_text(words.first, WINDOW)
    at = at[np.cumsum(near)[at] > 0]
    text = words.text_of_word()[at]
    ids = np.asarray(batch.column("doc_id")[lo:hi])
    return _entries(windows(words.hashes(), WINDOW)[at], ids[text], at - words.first[text])


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi in slices(batch.column("text")):
            part = batch.slice(lo, hi - lo)
            kept, counts, removed = [], [], []
            for text, places in zip(part.column("text"), part.column("places"), strict=True):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                counts.append(len(words))
                if places.is_valid:
                    edge = np.zeros(len(words) + 1, dtype=np.int32)
                    starts = _positions(places)
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + WINDOW, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document without the words of passages that stand earlier in the corpus.

    ``docs`` has a unique ``doc_id`` (long) and a ``text``; other columns are not used.
    Words are separated by ASCII white space and compared exactly.  A word is
    removed if some ``WINDOW`` consecutive words around it also start earlier:
    in a document with a smaller id, or further up in the same one.  Windows
    are judged on the texts as given.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_text``, the kept words joined by single spaces.  A
    null or empty text has no words and an empty ``kept_text``; rows whose id is
    null take no part in the comparison and keep their words.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", "text")
    # Filtered alike in all three joins by document id, so one exchange of the texts serves them.
    known = texts.filter(F.col("doc_id").isNotNull()).repartition(shards, "doc_id")
    anchors = _compare(known, _anchors, _shared, shards)
    copies = _compare(known.join(anchors, "doc_id"), _windows_at_anchors, _later, shards)
    unnamed = texts.filter(F.col("doc_id").isNull()).withColumn("places", F.lit(None).cast("binary"))
    judged = known.join(copies, "doc_id", "left").select("doc_id", "text", "places")
    result = "doc_id long, n_words long, n_removed long, kept_text string"
    return judged.mapInArrow(_strip, result).union(unnamed.mapInArrow(_strip, result))
