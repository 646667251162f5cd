import math
import random
import re
from collections import Counter

import numpy as np
from corpus import frame, odd_texts, prose

from tabulae.llm import jobs, lexical
from tabulae.llm.lexical import rank_documents


def terms_of(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def brute_force(texts, items, k=10):
    docs = {i: Counter(terms_of(t)) for i, t in enumerate(texts)}
    sizes = {i: sum(c.values()) for i, c in docs.items()}
    n_docs, n_terms = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    holders = Counter(term for c in docs.values() for term in c)
    out = []
    for item, text in items:
        scores = []
        for i, often in docs.items():
            score = 0
            for term in terms_of(text):
                if often[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                    slowness = 100 - 75 + 75 * sizes[i] * n_docs // n_terms
                    score += weight * (10**9 * often[term] // (1000 * often[term] + 8 * slowness))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -minus) for rank, (minus, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def items_frame(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").repartition(2)


def ranked(spark, texts, items):
    rows = rank_documents(frame(spark, texts), items_frame(spark, items)).collect()
    return sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in rows)


def test_equals_scoring_every_pair(spark):
    rng = random.Random(5)
    texts = odd_texts() + [" ".join(prose(rng, rng.randrange(1, 80))) for _ in range(150)]
    texts += texts[-20:] * 2  # equal scores
    items = [(i, ", ".join(prose(rng, 30)).upper()) for i in range(12)]
    items += [(20, None), (21, "?!"), (22, "nowhere"), (23, "one ONE one, naïve CAFé café"), (-4, "again")]
    assert ranked(spark, texts, items) == sorted(brute_force(texts, items))


def test_many_blocks_and_tiles_change_nothing(spark, monkeypatch):
    rng = random.Random(6)
    texts = [" ".join(prose(rng, 40)) for _ in range(90)]
    items = [(i, " ".join(prose(rng, 25))) for i in range(9)]
    whole = ranked(spark, texts, items)
    monkeypatch.setattr(lexical, "BLOCK_BYTES", 400)
    monkeypatch.setattr(lexical, "TILE_TERMS", 40)
    monkeypatch.setattr(lexical, "MOST_WEIGHT", 9000)
    assert ranked(spark, texts, items) == whole == sorted(brute_force(texts, items))


def test_products_add_up_and_stay_exact():
    weights = np.array([[3 * lexical.MOST_WEIGHT, 5, 0], [7, 0, 2]], np.int64)
    total = np.zeros_like(weights)
    for columns, values in lexical._products(weights):
        assert (values.sum(axis=1) * lexical.MOST_IMPACT < 2**53).all()
        total[:, columns] += values.astype(np.int64)
    assert (total == weights).all()


def test_rows_without_ids_repeated_items_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "blue sky", 9), (None, "blue", 9), (2, "green", 9)], "doc_id long, text string, score int")
    items = spark.createDataFrame([(1, "blue", 0), (1, "blue", 0), (None, "blue", 0), (2, "sky", 0), (2, "green", 0)], "item_id long, text string, rank int")
    got = sorted((r.item_id, r["rank"], r.doc_id) for r in rank_documents(docs, items).collect())
    assert got == [(1, 1, 1), (2, 1, 2), (2, 2, 1)]


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "a")]) == []
    assert ranked(spark, ["a", "b"], []) == []


def test_job_equals_its_sql(spark, small):
    import duckdb

    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{small}/{table}.parquet')")
    want = con.execute(lexical.RANKED_DOCUMENTS_SQL).fetchall()
    got = jobs.ranked_documents(spark, small)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(want)
