import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulae.llm.neighbours import cells_in_order, nearest


def brute_force(vectors, queries, k):
    usable = {i: np.array(v, float) for i, v in vectors.items() if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = {}
    for q in queries:
        if q in usable:
            scores = [(-float((v * usable[q]).sum()), i) for i, v in usable.items() if i != q]
            out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def search(spark, vectors, **options):
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").withColumn("vector", F.lit("other"))
    found = {}
    for row in nearest(table.repartition(4), F.col("vec_id") % 20 == 0, **options).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(found[row.query_id])
    return found


def test_a_search_of_all_cells_is_exact(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-3, 4, 8).astype(float).tolist() for i in range(300)}
    vectors |= {i: [1.0] * 8 for i in range(300, 360)}  # more equal vectors than a query has places
    vectors |= {400: None, 420: [0.0] * 8, 440: [None] + [1.0] * 7, 460: [float("nan")] + [1.0] * 7, 480: [float("inf")] * 8, 500: []}
    assert search(spark, vectors, share=1.0) == brute_force(vectors, range(0, 600, 20), 20)
    few = {i: v for i, v in vectors.items() if i < 15}
    assert search(spark, few, share=0.0) == brute_force(few, range(0, 15, 20), 20)  # widened until there are enough


@pytest.mark.parametrize("n", [400, 4_000])
def test_recall_on_vectors_without_structure(spark, n):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(n, 32))
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    vectors = dict(enumerate(points.astype(float).tolist()))
    best = brute_force(vectors, range(0, n, 20), 20)
    found = search(spark, vectors)
    hits = [len({i for i, _ in best[q]} & {i for i, _ in found[q]}) / 20 for q in best]
    assert np.mean(hits) >= 0.9


def test_no_usable_vector(spark):
    assert search(spark, {0: None, 1: [0.0]}) == {}
    assert search(spark, {0: [1.0, 2.0]}) == {}


def test_cells_come_by_their_sum():
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=9), rng.normal(size=7)
    sums = [a[i] + b[j] for i, j in cells_in_order(a, b)]
    assert len(sums) == 63 and sums == sorted(sums, reverse=True)
