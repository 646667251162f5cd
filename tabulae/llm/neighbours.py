"""Nearest vectors by inner product, with an inverted multi-index.

Each vector is cut into two halves, and each half goes to the nearest of
``CENTROIDS`` centroids of its own, so a pair of centroids names one of
``CENTROIDS ** 2`` cells.  A query ranks the pairs by the sum of its inner products
with both centroids, best first, with a heap that only ever looks at the next
pairs in line, until the cells passed hold ``share`` of all vectors, and ``k`` at least.  Their entries
are then ranked by the exact inner product.

Vectors without structure, like random directions, need a large share for a high
recall; clustered ones need little.  At most ``k + 1`` copies of equal vectors can be
among the nearest of any query, those with the smallest ids, so only they are
indexed, and equal queries are searched once.  Entries and queries meet in blocks
of bounded size, however full a cell is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulae.session import fresh_dir, shared_dir

CENTROIDS = 64
SHARE = 0.6
# Rows that the centroids are fitted on.
SAMPLE = 20_000
_ENTRIES, _QUERIES = 4_096, 2_048


def _fit(points: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Centroids of a sample by k-means."""
    k = min(CENTROIDS, len(points))
    centroids = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centroids)
        counts = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def _stacked(vectors: pa.Array, size: int) -> np.ndarray:
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(-1, size)


def cells_in_order(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by the sum of their scores, the highest first."""
    by_first, by_second = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    a, b = first[by_first].tolist(), second[by_second].tolist()
    heap = [(-a[0] - b[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(by_first[i]), int(by_second[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


def _search(k: int, size: int):
    def run(entries: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(entries) and len(queries):
            entries = entries.sort_by("vec_id")  # so that ties go to the smaller id
            ids = np.asarray(entries["vec_id"])
            vectors = _stacked(entries["vector"].combine_chunks(), size)
            cell = np.asarray(entries["second"])
            asked = _stacked(queries["vector"].combine_chunks(), size)
            passed = np.array(queries["passed"].combine_chunks().flatten()).reshape(len(queries), -1)
            rough = np.where(passed[:, cell], asked @ vectors.T, -np.inf)
            most = min(k, len(ids))
            least = -np.partition(-rough, most - 1, axis=1)[:, most - 1]
            for query, vector, scores, bound in zip(queries["query"].to_pylist(), asked, rough, least, strict=True):
                # Products of large matrices may differ in the last bits for equal vectors; these don't.
                near = np.flatnonzero((scores >= bound - 1e-9 * max(abs(bound), 1)) & (scores > -np.inf)) if bound > -np.inf else np.flatnonzero(scores > -np.inf)
                exact = (vectors[near] * vector).sum(axis=1)
                best = np.argsort(-exact, kind="stable")[:k]
                found.append((np.full(len(best), query), ids[near[best]], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["query", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, share: float = SHARE) -> DataFrame:
    """The ``k`` nearest rows found for each row that ``is_query`` holds for.

    ``vectors`` has a unique ``vec_id`` and an ``embedding``, an array of numbers.
    Nearness is the inner product in double precision; ties go to the smaller
    ``vec_id``, and a row is no neighbour of its own.  Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``.  Embeddings that are null, all zero, hold null or
    non-finite numbers, or have another length than most, take no part.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        vectors.withColumn("asked", F.coalesce(is_query, F.lit(False)))
        .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), "asked")
        .filter(good & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())
    )
    size = usable.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    usable = usable.filter(F.size("vector") == size)
    sample = usable.select("vector", F.xxhash64("vec_id").alias("h"), "vec_id").orderBy("h", "vec_id").limit(SAMPLE)
    points = np.array([row.vector for row in sample.select("vector").toLocalIterator()], dtype=np.float64).reshape(-1, max(size, 1))
    if not len(points):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    half = size // 2
    books = _fit(points[:, :half]), _fit(points[:, half:])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _stacked(batch.column("vector"), size)
            first, second = _nearest(rows[:, :half], books[0]), _nearest(rows[:, half:], books[1])
            yield batch.append_column("first", pa.array(first, pa.int32())).append_column("second", pa.array(second, pa.int32()))

    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    kept = usable.select("vec_id", "vector").withColumn("copy", copy).filter(F.col("copy") <= k + 1).drop("copy")
    path = fresh_dir(spark, "vector-index")
    kept.mapInArrow(place, "vec_id long, vector array<double>, first int, second int").write.parquet(path)
    index = spark.read.parquet(path)

    counts = np.zeros((len(books[0]), len(books[1])), dtype=np.int64)
    for row in index.groupBy("first", "second").count().collect():  # at most CENTROIDS ** 2 rows
        counts[row["first"], row["second"]] = row["count"]
    enough = max(share * counts.sum(), k + 1)  # the query may be among them

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each first centroid a query passes, with the second ones it passes there."""
        for batch in batches:
            vectors = _stacked(batch.column("vector"), size)
            rows, firsts, passes = [], [], []
            for n, vector in enumerate(vectors):
                passed, seen = np.zeros(counts.shape, dtype=bool), 0
                for i, j in cells_in_order(books[0] @ vector[:half], books[1] @ vector[half:]):
                    passed[i, j] = True
                    seen += counts[i, j]
                    if seen >= enough:
                        break
                for i in np.flatnonzero((passed & (counts > 0)).any(axis=1)):
                    rows.append(n), firsts.append(i), passes.append(passed[i])
            part = batch.take(pa.array(rows, pa.int64()))
            yield part.append_column("first", pa.array(firsts, pa.int32())).append_column(
                "passed", pa.array(passes, pa.list_(pa.bool_()))
            )

    asked = usable.filter("asked").select(F.col("vec_id").alias("query_id"), "vector")
    groups = asked.groupBy("vector").agg(F.min("query_id").alias("query"))
    query_blocks = -(-groups.count() // _QUERIES) or 1
    entry_blocks = F.array(*(F.lit(int(-(-n // _ENTRIES) or 1)) for n in counts.sum(axis=1)))
    blocks = F.get(entry_blocks, F.col("first"))
    entries = index.select(
        "*", F.pmod(F.xxhash64("vec_id"), blocks).alias("e"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q")
    )
    routed = groups.select("query", "vector").mapInArrow(route, "query long, vector array<double>, first int, passed array<boolean>")
    routed = routed.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1)).alias("e"), F.pmod(F.hash("query"), F.lit(query_blocks)).alias("q")
    )
    key = ["first", "e", "q"]
    found = entries.groupBy(*key).cogroup(routed.groupBy(*key)).applyInArrow(_search(k + 1, size), "query long, vec_id long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1).drop("n")

    members = asked.join(groups, "vector").select("query_id", "query")
    ranks = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    answers = members.join(found, "query").filter("query_id != vec_id").withColumn("rank", ranks)
    return answers.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
