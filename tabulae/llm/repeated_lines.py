"""Removal of lines that repeat, in windows of three, anywhere earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines of ``text`` taken out; all rows and columns stay.

    Every ``WINDOW`` consecutive lines are hashed, lines that hold only white space
    left aside and others compared without it at their ends.  Where a window also
    stands earlier (in a document with a smaller ``doc_id``, or further up), its
    lines are removed; overlapping windows are merged, so a long passage goes as a
    whole.  Windows are judged on the texts as given.  A single repeated line, or
    two, stay.  A null text stays null, and rows whose ``doc_id`` is null or shared
    are never the later copy of one another.
    """
    given = docs.select("doc_id", F.split("text", "\n", -1).alias("lines")).filter("doc_id is not null")
    keys = F.transform(
        "lines", lambda line, i: F.struct(i.alias("at"), F.xxhash64(F.trim(F.regexp_replace(line, r"\s+", " "))).alias("key"))
    )
    blank = F.xxhash64(F.lit(""))
    solid = given.select("doc_id", F.filter(keys, lambda x: x["key"] != blank).alias("lines")).filter(F.size("lines") >= WINDOW)
    shifted = [F.slice("lines", k + 1, F.size("lines") - WINDOW + 1).alias(f"l{k}") for k in range(WINDOW)]
    windows = solid.select("doc_id", F.explode(F.arrays_zip(*shifted)).alias("w")).select(
        "doc_id",
        F.xxhash64(*(F.col(f"w.l{k}.key") for k in range(WINDOW))).alias("key"),
        F.array(*(F.col(f"w.l{k}.at") for k in range(WINDOW))).alias("at"),
    )
    first = windows.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("first")).filter("n > 1")
    later = windows.join(first, "key").filter(F.struct("doc_id", "at") != F.col("first"))
    covered = later.select("doc_id", F.explode("at").alias("at")).groupBy("doc_id").agg(F.collect_set("at").alias("_covered"))
    # As one column, so that no column of `docs` can be taken for another.
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(covered, "doc_id", "left")
    lines = F.split("row.text", "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_covered"))
    text = F.when(F.col("_covered").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    )
    return rows.select(*((text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns))
