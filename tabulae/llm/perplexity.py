"""Quality rules: text measures, and bands of perplexity for each language.

Two models judge the texts, one by spelling and one by words.

The spelling model is an interpolated, modified Kneser-Ney model of character
trigrams.  Characters fall into ``CLASSES`` classes: the letters a to z whatever
their case, and six others.  So a language has at most 32,768 trigrams, and the
model of up to ``LANGUAGES`` languages at most 100 MB, whatever the size of the
corpus; languages are told apart by a hash, so any value of ``lang`` has a place.

1. Spark counts the trigrams of all texts.
2. The counts give probabilities, kept as one sorted array of n-gram keys an
   order with values beside it, and sent to the tasks.
3. Every text gets its perplexity.

The word model counts all words and pairs of neighbouring words of a language.  It
grows with the corpus, so it is never sent to the tasks: the words and pairs of the
texts travel to the part of the table that their hash belongs to, and only sums for
each text come back.  Counts of pairs are discounted as in Kneser-Ney smoothing; every
text is part of the table, so no pair is unseen and no lower order has to stand in.
It gives a text's mean rarity of words, and its perplexity of a word after the one before.

A language's quartiles over all its texts that pass the fixed rules give its bands, and
texts outside of any are rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulae.llm.words import SLICE_BYTES, find_words, inside_one_text, mix, slices, windows
from tabulae.session import fresh_dir, shared_dir

CLASSES = 32
LANGUAGES = 256
MIN_WORDS = 20
REPEAT_WINDOW = 8
# How much text is measured at once: its arrays are many times as large, and each task has its own.
MEASURE_BYTES = SLICE_BYTES // 4
MAX_REPEAT_PERCENT = 30
# A band ends at the lower quartile of perplexity divided by the first and at the upper one times the
# second.  Good texts that quote passages in other languages reach 2.6 times the quartile.
BAND = (2.0, 3.5)
# How far a text's words may be rarer, and less expected after the word before, than at the upper
# quartile, as logarithms.  Set on labelled texts, so that few good ones are lost.
RARER, LESS_EXPECTED = 1.2, 0.5
DISCOUNT = 0.75
_GRAMS = CLASSES**3

_SPACE, _DIGIT, _SYMBOL, _MARK, _LEAD, _TAIL = range(26, 32)
SYMBOLS = "#*$%&|<>"


def _class_table() -> np.ndarray:
    table = np.full(256, _MARK, dtype=np.uint16)
    table[:0x21] = _SPACE
    table[ord("0") : ord("9") + 1] = _DIGIT
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1] = np.arange(26)
    table[[ord(c) for c in SYMBOLS]] = _SYMBOL
    table[0x80:0xC0] = _TAIL
    table[0xC0:] = _LEAD
    return table


_CLASS_OF_BYTE = _class_table()
_IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])


def _grams(text: np.ndarray) -> np.ndarray:
    """The trigram that ends at each character, the text being preceded by two spaces."""
    c = np.concatenate((np.full(2, _SPACE, np.uint16), _CLASS_OF_BYTE[text]))
    return (c[:-2] * np.uint16(CLASSES) + c[1:-1]) * np.uint16(CLASSES) + c[2:]


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for language, text in zip(batch.column("language").to_pylist(), batch.column("text"), strict=True):
        yield language, np.frombuffer(text.as_buffer() if text.is_valid else b"", dtype=np.uint8)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for language, text in _texts(batch):
            if language not in counts:
                counts[language] = np.zeros(_GRAMS, dtype=np.int64)
            for lo in range(0, len(text), 1 << 22):  # a part begins with the two characters before it
                part = _grams(text[max(lo - 2, 0) : lo + (1 << 22)])[2 if lo else 0 :]
                if len(part) > _GRAMS // 8:
                    counts[language] += np.bincount(part, minlength=_GRAMS)
                else:
                    np.add.at(counts[language], part, 1)
    for language, found in counts.items():
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(seen), language), pa.int32()), pa.array(seen, pa.int32()), pa.array(found[seen], pa.int64())],
            ["language", "gram", "n"],
        )


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2 and 3 or more."""
    n = [np.count_nonzero(counts == k) for k in range(5)]
    if not all(n[1:]):  # a large corpus may have no rare n-grams left to estimate from
        return np.array([0.0, 0.5, 0.75, 1.0])
    y = n[1] / (n[1] + 2 * n[2])
    return np.clip([0.0, *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))], 0.0, [0.0, 1.0, 2.0, 3.0])


def _smoothed(counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the last character of each n-gram, and each context's weight of the lower order."""
    taken = _discounts(counts)[np.minimum(counts, 3)]
    total = counts.sum(axis=-1, keepdims=True)
    weight = np.where(total > 0, taken.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1.0)
    return (counts - taken) / np.maximum(total, 1) + weight * lower, weight[..., 0]


@dataclass
class Model:
    """Seen trigrams of all languages as sorted keys with their log probabilities, and what unseen ones fall back to."""

    keys: np.ndarray
    logs: np.ndarray
    pair_keys: np.ndarray
    pair_logs: np.ndarray
    weight_logs: np.ndarray

    @classmethod
    def of_counts(cls, language: np.ndarray, gram: np.ndarray, n: np.ndarray) -> Model:
        parts = []
        for k in np.unique(language):
            counts = np.zeros(_GRAMS, dtype=np.int64)
            counts[gram[language == k]] = n[language == k]
            counts = counts.reshape(CLASSES, CLASSES, CLASSES)
            before_pair = np.count_nonzero(counts, axis=0)
            before_one = np.count_nonzero(before_pair, axis=0)
            one, _ = _smoothed(before_one, np.full(CLASSES, 1 / CLASSES))
            pair, _ = _smoothed(before_pair, one)
            triple, weight = _smoothed(counts, pair)
            seen = np.flatnonzero(counts)
            base = int(k)
            parts.append(
                (
                    base * _GRAMS + seen,
                    np.log(triple.ravel()[seen]),
                    base * CLASSES**2 + np.arange(CLASSES**2),
                    np.log(pair.ravel()),
                    np.log(np.maximum(weight.ravel(), 1e-9)),
                )
            )
        joined = [np.concatenate(p) for p in zip(*parts, strict=True)] if parts else [np.empty(0)] * 5
        return cls(*(p.astype(np.int32 if i in (0, 2) else np.float32) for i, p in enumerate(joined)))

    def table(self, language: int) -> np.ndarray:
        """Log probabilities of all trigrams of one language."""
        pairs = slice(*np.searchsorted(self.pair_keys, [language * CLASSES**2, (language + 1) * CLASSES**2]))
        out = (self.weight_logs[pairs].reshape(CLASSES, CLASSES, 1) + self.pair_logs[pairs].reshape(1, CLASSES, CLASSES)).ravel()
        seen = slice(*np.searchsorted(self.keys, [language * _GRAMS, (language + 1) * _GRAMS]))
        out[self.keys[seen] - language * _GRAMS] = self.logs[seen]
        return out


def _log_perplexity(text: np.ndarray, logs: np.ndarray) -> float | None:
    if not len(text):
        return None
    total = 0.0
    for lo in range(0, len(text), 1 << 22):
        total += float(logs[_grams(text[max(lo - 2, 0) : lo + (1 << 22)])[2 if lo else 0 :]].sum(dtype=np.float64))
    return -total / len(text)


def _repeated_words(words, size: int) -> np.ndarray:
    """Per text, the words in windows that occur twice or more in it."""
    at = inside_one_text(words.first, size)
    cover = np.zeros(len(words.start) + 1, dtype=np.int32)
    if len(at):
        keys = windows(words.hashes(), size)[at] ^ mix(words.text_of_word()[at].astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        equal = keys[order][1:] == keys[order][:-1]
        again = np.unique(np.concatenate((at[order[1:][equal]], at[order[:-1][equal]])))
        cover[again] += 1
        cover[again + size] -= 1
    inside = np.concatenate(([0], np.cumsum(np.cumsum(cover[:-1]) > 0)))
    return np.diff(inside[words.first])


def _repeated_lines(text: np.ndarray) -> int:
    lines = [line for line in text.tobytes().split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _with_language(docs: DataFrame) -> DataFrame:
    language = F.pmod(F.xxhash64(F.coalesce(F.col("lang").cast("string"), F.lit(""))), F.lit(LANGUAGES)).cast("int")
    return docs.select(F.col("doc_id").cast("long"), language.alias("language"), F.col("text").cast("string"))


def measure(docs: DataFrame) -> DataFrame:
    """Measures of each document, with its log perplexity by character (null without text).

    ``docs`` has a ``doc_id``, a ``text`` and a ``lang``; a null ``lang`` is a language
    of its own and a null text has no words.  Words are separated by ASCII white
    space.  Returns ``doc_id``, ``language``, ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words in windows of eight that occur twice or more in
    the text) and ``log_perplexity``.
    """
    texts = _with_language(docs)
    counted = texts.select("language", "text").mapInArrow(_count, "language int, gram int, n long")
    # At most CLASSES**3 rows a language.
    counts = counted.groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    model = docs.sparkSession.sparkContext.broadcast(Model.of_counts(*(counts[c].to_numpy() for c in ("language", "gram", "n"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray] = {}
        for batch in batches:
            for lo, hi in slices(batch.column("text"), MEASURE_BYTES):
                part = batch.slice(lo, hi - lo)
                words = find_words(part.column("text"))
                rows = []
                for language, text in _texts(part):
                    if language not in tables:
                        tables[language] = model.value.table(language)
                    symbols = np.count_nonzero(_IS_SYMBOL[text])
                    rows.append((symbols, _repeated_lines(text), _log_perplexity(text, tables[language])))
                symbols, lines, logs = zip(*rows, strict=True)
                # Characters are counted at their first byte.
                chars = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
                in_word = np.concatenate(([0], np.cumsum(chars[words.end] - chars[words.start])))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("language"),
                        pa.array(np.diff(words.first), pa.int64()),
                        pa.array(np.diff(in_word[words.first]), pa.int64()),
                        pa.array(symbols, pa.int64()),
                        pa.array(lines, pa.int64()),
                        pa.array(_repeated_words(words, REPEAT_WINDOW), pa.int64()),
                        pa.array(logs, pa.float64()),
                    ],
                    ["doc_id", "language", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_perplexity"],
                )

    return texts.mapInArrow(
        run,
        "doc_id long, language int, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, log_perplexity double",
    )


# A word or pair of one text: its place in its part of the table, how often the text has it, and the text's number.
_ENTRY = np.dtype([("key", "<u4"), ("n", "<u4"), ("text", "<u2"), ("pair", "u1")])
_TEXTS = 1 << 16
_PLANES = pa.list_(pa.binary())


def _planes(values: np.ndarray) -> list[bytes]:
    """Integers byte position by byte position, each packed by itself, since the higher ones repeat most."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return [pa.compress(np.ascontiguousarray(plane), codec="zstd", asbytes=True) for plane in planes]


def _values(planes: Iterator[bytes], n: int, kind: str) -> np.ndarray:
    """``n`` integers from the next of the planes."""
    taken = [pa.decompress(next(planes), n, codec="zstd", asbytes=True) for _ in range(np.dtype(kind).itemsize)]
    return np.stack([np.frombuffer(plane, np.uint8) for plane in taken], axis=-1).reshape(-1).view(kind)


def _pack(entries: np.ndarray) -> list[bytes]:
    """Entries sorted by key and text; a key that several texts have is kept once, and texts as differences."""
    key, text, pair = (np.ascontiguousarray(entries[c]) for c in ("key", "text", "pair"))
    new = np.ones(len(entries), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (pair[1:] != pair[:-1])
    steps = np.diff(text, prepend=text[:1])[~new]
    parts = np.packbits(new), np.packbits(pair[new]), np.diff(key[new], prepend=np.uint32(0)), text[new], steps, entries["n"].copy()
    return [plane for part in parts for plane in _planes(part)]


def _unpack(packed: list[bytes], n: int) -> np.ndarray:
    planes = iter(packed)
    new = np.unpackbits(_values(planes, (n + 7) // 8, "u1"), count=n).astype(bool)
    runs, run = np.count_nonzero(new), np.cumsum(new) - 1
    entries = np.empty(n, dtype=_ENTRY)
    entries["pair"] = np.unpackbits(_values(planes, (runs + 7) // 8, "u1"), count=runs)[run]
    entries["key"] = np.cumsum(_values(planes, runs, "<u4"), dtype=np.uint32)[run]
    first, steps = _values(planes, runs, "<u2"), np.zeros(n, dtype=np.uint16)
    steps[~new] = _values(planes, n - runs, "<u2")
    steps = np.cumsum(steps, dtype=np.uint16)
    entries["text"] = (first - steps[new])[run] + steps
    entries["n"] = _values(planes, n, "<u4")
    return entries


def _word_entries(part: pa.RecordBatch, shards: int) -> pa.RecordBatch:
    """The words and pairs of at most ``_TEXTS`` texts, as one packed row for each part of the table."""
    words = find_words(part.column("text"))
    text = words.text_of_word().astype(np.uint64)
    languages = mix(np.asarray(part.column("language")).astype(np.uint64) + np.uint64(1))
    hashes = mix(words.hashes(fold_case=True) ^ languages[words.text_of_word()])
    at = inside_one_text(words.first, 2)
    # 47 bits of hash, 16 of the text's number, and one that tells pairs from words.
    low = np.uint64(17)
    both = np.concatenate(((hashes >> low << low) | text << np.uint64(1), (windows(hashes, 2)[at] >> low << low) | text[at] << np.uint64(1) | np.uint64(1)))
    found, n = np.unique(both, return_counts=True)
    place = (found >> low) * np.uint64(shards)
    entries = np.empty(len(found), dtype=_ENTRY)
    entries["key"], entries["n"] = (place >> np.uint64(15)) & np.uint64(0xFFFFFFFF), n
    entries["text"], entries["pair"] = (found >> np.uint64(1)) & np.uint64(_TEXTS - 1), found & np.uint64(1)
    bounds = np.searchsorted(place >> np.uint64(47), np.arange(shards + 1, dtype=np.uint64))
    ids = np.asarray(part.column("doc_id"))
    rows = []
    for shard, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if b > a:
            some = entries[a:b]
            there, some["text"] = np.unique(some["text"], return_inverse=True)
            rows.append((shard, int(ids[0]), b - a, _planes(np.diff(ids[there], prepend=np.int64(0))), _pack(some)))
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    kinds = (pa.int32(), pa.int64(), pa.int64(), _PLANES, _PLANES)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["shard", "sender", "n", "ids", "entries"])


def _sum_logs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text, the summed log counts of its words and pairs in one part of the table, packed for each sender.

    Rows stay packed but for the one at hand, so a word of every text takes little memory.
    """
    held = [row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("sender", "n", "ids", "entries")), strict=True)]
    if not held:
        return
    keys, counts = [], []
    for _, n, _, packed in held:
        entries = _unpack(packed, n)
        first = np.flatnonzero(np.diff(entries["key"], prepend=entries["key"][0] ^ np.uint32(1)))
        keys.append(entries["key"][first])
        counts.append(np.add.reduceat(entries["n"].astype(np.int64), first))
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] ^ np.uint32(1)))
    keys, counts = keys[first], np.add.reduceat(counts[order], first)
    for sender, n, ids, packed in held:
        entries = _unpack(packed, n)
        logs = entries["n"] * np.log(counts[np.searchsorted(keys, entries["key"])] - DISCOUNT * entries["pair"])
        sums = [np.bincount(entries["text"], logs * (entries["pair"] == k)) for k in (0, 1)]
        packed = pa.compress(np.stack(sums).astype("<f4").tobytes(), codec="zstd", asbytes=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([sender]), pa.array([len(sums[0])]), pa.array([ids], _PLANES), pa.array([packed], pa.binary())], ["sender", "n", "ids", "sums"]
        )


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text, with its sums over all parts of the table."""
    totals: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for sender, n, ids, sums in zip(*(batch.column(c).to_pylist() for c in ("sender", "n", "ids", "sums")), strict=True):
            ids = np.cumsum(_values(iter(ids), n, "<i8"))
            sums = np.frombuffer(pa.decompress(sums, 8 * n, codec="zstd", asbytes=True), "<f4").reshape(2, n).astype(float)
            if sender in totals:
                ids, sums = np.concatenate((totals[sender][0], ids)), np.concatenate((totals[sender][1], sums), axis=1)
            ids, at = np.unique(ids, return_inverse=True)
            totals[sender] = ids, np.stack([np.bincount(at, x, minlength=len(ids)) for x in sums])
    for ids, (words, pairs) in totals.values():
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(words), pa.array(pairs)], ["doc_id", "words", "pairs"])


def count_words(docs: DataFrame) -> DataFrame:
    """How common the words of each text are in its language, and its pairs of neighbouring words.

    ``docs`` has a unique, non-null ``doc_id``, a ``text`` and a ``language`` (int).  Returns
    ``doc_id``, and in ``words`` and ``pairs`` the sums of the logarithms of their counts.
    Texts without words are left out.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column("text"), 2 * SLICE_BYTES):
                for at in range(lo, hi, _TEXTS):
                    yield _word_entries(batch.slice(at, min(hi - at, _TEXTS)), shards)

    sent = docs.select("doc_id", "text", "language").mapInArrow(send, "shard int, sender long, n long, ids array<binary>, entries array<binary>")
    sums = sent.repartition(shards, "shard").mapInArrow(_sum_logs, "sender long, n long, ids array<binary>, sums binary")
    return sums.repartition(shards, "sender").mapInArrow(_add_up, "doc_id long, words double, pairs double")


def judge(docs: DataFrame) -> DataFrame:
    """Whether each document is fit to train on: the measures of :func:`measure`, ``base_failed`` and ``kept``.

    The fixed rules reject texts of under ``MIN_WORDS`` words and those where more
    than ``MAX_REPEAT_PERCENT`` percent of the words lie in repeated windows.  Of
    the others, those outside their language's bands are rejected: of perplexity by
    character, of the rarity of words, and of perplexity by word.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    path, counted = fresh_dir(spark, "measures"), fresh_dir(spark, "word-counts")
    few = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    measure(docs).withColumn("base_failed", few | repetitive).write.parquet(path)
    count_words(_with_language(docs).filter("doc_id is not null")).write.parquet(counted)
    # Up to a constant of the language, which its band has too.
    rarity = -F.col("words") / F.col("n_words")
    measured = spark.read.parquet(path).join(spark.read.parquet(counted), "doc_id", "left")
    measured = measured.withColumn("rarity", rarity).withColumn(
        "log_word_perplexity", F.when(F.col("n_words") > 1, -F.col("rarity") - F.col("pairs") / (F.col("n_words") - 1))
    )
    scores = ("log_perplexity", "rarity", "log_word_perplexity")
    quartiles = [F.percentile_approx(c, [0.25, 0.75], 10_000).alias(f"q{i}") for i, c in enumerate(scores)]
    bands = measured.filter(~F.col("base_failed")).groupBy("language").agg(*quartiles)
    # One row a language, so at most LANGUAGES rows.
    judged = measured.join(F.broadcast(bands), "language", "left")
    inside = (
        F.col("log_perplexity").between(F.col("q0")[0] - math.log(BAND[0]), F.col("q0")[1] + math.log(BAND[1]))
        & (F.col("rarity") <= F.col("q1")[1] + RARER)
        & (F.col("log_word_perplexity") <= F.col("q2")[1] + LESS_EXPECTED)
    )
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))).drop("words", "pairs", "q0", "q1", "q2")
