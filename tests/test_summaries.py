"""Exact median and lateness detection against brute force on small made-up rows."""

import datetime as dt
import random
import statistics

from tabulae.operators import summaries


def test_exact_median_matches_statistics(spark):
    rnd = random.Random(7)
    rows = [(g, rnd.choice([None, *range(15, 60)])) for g in ["a", "b", "c", None] for _ in range(rnd.randint(1, 40))]
    df = spark.createDataFrame(rows, "g string, x int")
    got = {r.g: (r.n, r.m) for r in summaries.exact_median(df, ["g"], "x", "n", "m").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        xs = [x for h, x in rows if h == g and x is not None]
        if xs:
            want[g] = (len(xs), float(statistics.median(xs)))
    assert got == want


FEED = "change_id bigint, changed_at timestamp, op string, ano smallint, id_ies int, nome_curso string, cpf string"
START = dt.datetime(2023, 1, 1)
