"""Compare a Spark result with DuckDB SQL over the same raw tables.

Rows are compared as multisets; doubles are rounded to 9 significant digits
and lists are compared as they are (their order is part of the result).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("sisu_raw", "prouni_raw", "sisu_corrections", "sisu_2023", "source_lines", "correction_arrivals")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def compare(df: DataFrame, folder: str, sql: str) -> tuple[bool, str]:
    """True when ``df`` and the SQL give the same columns and the same rows."""
    cols, expected = duckdb_rows(folder, sql)
    if cols != df.columns:
        return False, f"columns differ: spark {df.columns} vs sql {cols}"
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    want = Counter(tuple(_norm(v) for v in row) for row in expected)
    if got == want:
        return True, f"{sum(got.values())} rows"
    only_spark = list((got - want).items())[:3]
    only_sql = list((want - got).items())[:3]
    return False, f"{sum(got.values())} vs {sum(want.values())} rows; spark only {only_spark}; sql only {only_sql}"
