"""Ranked search for documents by the terms they share with each of many items.

A term that few documents hold weighs more, and a term often repeated in a short
document counts more than once in a long one.  All items are scored at once by
dense matrix products: the weights of an item tile's own vocabulary times the
impacts of a tile of documents.  Weights and impacts are whole numbers, and a
product is split before a partial sum could pass 2^53, so float64 arithmetic is
exact and equal scores are truly equal.

Documents stay where they are read.  The items are held in blocks of a bounded size,
and each block reads the documents twice: to count its terms, then to score.  Every
task returns only its best documents of each item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulae.llm.words import find_words, slices

# Everything but ASCII characters other than letters and digits.
TERM_BYTES = np.ones(256, dtype=bool)
TERM_BYTES[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False

# Share of a document's length, in percent, that lowers the impact of its terms.
LENGTH_PERCENT = 75
IMPACT_SCALE = 1_000_000_000
# An impact is below this, as is clear from the formula in `_impacts`.
MOST_IMPACT = 1_000_000
MOST_WEIGHT = (2**53 - 1) // MOST_IMPACT

BLOCK_BYTES = 1 << 20  # text of the items held at once
TILE_TERMS = 2048  # different terms of the items scored in one product
TILE_CELLS = 1 << 21  # documents times terms in one product


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of the texts, and the text it stands in."""
    words = find_words(texts, TERM_BYTES)
    return words.hashes(fold_case=True), words.text_of_word()


class _Vocabulary:
    """Terms by their place in a sorted array; most other words are told by 16 bits of their hash."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.known = np.zeros(1 << 16, dtype=bool)
        self.known[self.hashes >> np.uint64(48)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a known term, and which term."""
        if not len(self.hashes):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.flatnonzero(self.known[hashes >> np.uint64(48)])
        term = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[term] == hashes[at]
        return at[same], term[same]


def _tiles(batches: Iterator[pa.RecordBatch], vocabulary: _Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, their lengths in terms, and how often each holds each known term."""
    width = max(len(vocabulary.hashes), 1)
    step = max(TILE_CELLS // width, 1)
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for lo, hi in slices(batch.column("text")):
            hashes, doc = _terms(batch.column("text").slice(lo, hi - lo))
            lengths = np.bincount(doc, minlength=hi - lo)
            at, term = vocabulary.find(hashes)
            doc = doc[at]
            for a in range(0, hi - lo, step):
                b = min(a + step, hi - lo)
                i, j = np.searchsorted(doc, (a, b))
                cells = np.bincount((doc[i:j] - a) * width + term[i:j], minlength=(b - a) * width)
                yield ids[lo + a : lo + b], lengths[a:b], cells.reshape(b - a, width)


def _impacts(often: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What each term of each document adds to a score for every unit of weight."""
    slowness = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * int(n) * n_docs // n_terms for n in lengths], np.int64)
    impacts = np.zeros(often.shape)
    doc, term = np.nonzero(often)
    times = often[doc, term]
    impacts[doc, term] = IMPACT_SCALE * times // (1000 * times + 8 * slowness[doc])
    return impacts


def _products(weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Columns and values that add up to ``weights``, of which no row adds up to more than `MOST_WEIGHT`."""
    left = weights.copy()
    while left.any():
        before = np.cumsum(left, axis=1) - left
        part = np.clip(MOST_WEIGHT - before, 0, left)
        columns = np.flatnonzero(part.any(axis=0))
        yield columns, part[:, columns].astype(np.float64)
        left -= part


def _item_tiles(n_items: int, item: np.ndarray, term: np.ndarray, weight: np.ndarray) -> list[tuple[int, int, list]]:
    """Ranges of items with the products that score them.

    Terms are given item by item; those of a tile are numbered anew, so that its
    matrix has columns for its own terms only.
    """
    tiles, lo = [], 0
    ends = np.searchsorted(item, np.arange(n_items + 1))
    while lo < n_items:
        hi = max(int(np.searchsorted(ends, ends[lo] + TILE_TERMS, side="right")) - 1, lo + 1)
        here = slice(ends[lo], ends[hi])
        columns, column = np.unique(term[here], return_inverse=True)
        weights = np.zeros((hi - lo, len(columns)), np.int64)
        np.add.at(weights, (item[here] - lo, column), weight[here])
        tiles.append((lo, hi, [(columns[c], w) for c, w in _products(weights)]))
        lo = hi
    return tiles


class _Best:
    """The ``k`` documents of each item with the highest scores, equal scores by smaller id."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.least = np.ones(n_items, np.int64)  # what a score must reach
        self.item, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        item, at = np.nonzero(scores >= self.least[:, None])
        if not len(item):
            return
        score = np.concatenate([self.score, scores[item, at]])
        item, doc = np.concatenate([self.item, item]), np.concatenate([self.doc, docs[at]])
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept, last = rank < self.k, rank == self.k - 1
        self.item, self.doc, self.score = item[kept], doc[kept], score[kept]
        self.least[item[last]] = score[last]


def _search_block(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """The best documents of each task for every item of a block."""
    ids = items.column("item_id").to_numpy()
    hashes, item = _terms(items.column("text").combine_chunks())
    vocabulary = _Vocabulary(hashes)
    width = len(vocabulary.hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(width + 2, np.int64)  # documents by term, then documents and terms in all
        for _, lengths, often in _tiles(batches, vocabulary):
            counts[:width] += (often > 0).sum(axis=0)[:width]
            counts[width:] += np.count_nonzero(lengths), lengths.sum()
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[at])], ["term", "n"])

    found = docs.mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(width + 2, np.int64)
    counts[found.column("term").to_numpy()] = found.column("n").to_numpy()
    n_docs, n_terms = (int(n) for n in counts[width:])
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in counts[:width]], np.int64)
    term = np.searchsorted(vocabulary.hashes, hashes)
    tiles = _item_tiles(len(ids), item, term, rarity[term])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(ids), k)
        for doc_ids, lengths, often in _tiles(batches, vocabulary):
            if not often.any():
                continue
            impacts = _impacts(often, lengths, n_docs, n_terms)
            scores = np.zeros((len(ids), len(doc_ids)), np.int64)
            for lo, hi, products in tiles:
                for columns, weights in products:
                    scores[lo:hi] += (weights @ impacts[:, columns].T).astype(np.int64)
            best.add(scores, doc_ids)
        yield pa.RecordBatch.from_arrays([pa.array(ids[best.item]), pa.array(best.doc), pa.array(best.score)], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(score, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case,
    and are told apart by 64-bit hashes.  Returns ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``, highest first and equal scores by smaller ``doc_id``;
    documents that share no term with an item are not listed, so an item may have
    fewer than ``k``, or none.

    Null texts hold no terms.  Rows without an id take no part.  Documents count row by
    row, also repeated ones.  Repeated rows of ``items`` count once, and different
    texts of one ``item_id`` are searched for as one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id IS NOT NULL")
    items = (
        items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
        .filter("item_id IS NOT NULL AND text IS NOT NULL")
        .groupBy("item_id")
        .agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text"))
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(math.ceil(size / BLOCK_BYTES), 1)
    block = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
    found = [_search_block(docs, items.filter(block == b).toArrow(), k) for b in range(n_blocks)]
    best = reduce(DataFrame.union, found).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    # Many tasks return documents for an item, so these are thinned out in parts first.
    for keys in (["item_id", "part"], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")


# The same ranking of the documents table for each benchmark item, as DuckDB SQL for checking.
_TERMS_SQL = (
    "regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),"
    r" '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"
)
RANKED_DOCUMENTS_SQL = rf"""
WITH words AS (SELECT doc_id, unnest({_TERMS_SQL}) AS term FROM documents),
     sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
     totals AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM sizes),
     often AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
     rarity AS (SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
                FROM often, totals GROUP BY term, docs),
     wanted AS (SELECT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark),
     scores AS (SELECT item_id, doc_id,
                       CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + 75 * n * docs // terms)))) AS BIGINT) AS score
                FROM wanted JOIN often USING (term) JOIN rarity USING (term) JOIN sizes USING (doc_id), totals
                GROUP BY item_id, doc_id)
SELECT item_id, CAST(row_number() OVER best AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0
WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 10
"""
