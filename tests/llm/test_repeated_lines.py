import random

from corpus import frame, odd_texts
from pyspark.sql import functions as F

from tabulae.llm.repeated_lines import WINDOW, remove_repeated_lines


def brute_force(texts):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        if text is None:
            out[i] = None
            continue
        lines = text.split("\n")
        solid = [(n, " ".join(line.split())) for n, line in enumerate(lines) if line.split()]
        gone = set()
        for at in range(len(solid) - WINDOW + 1):
            window = tuple(line for _, line in solid[at : at + WINDOW])
            if window in seen:
                gone.update(n for n, _ in solid[at : at + WINDOW])
            seen.add(window)
        out[i] = "\n".join(line for n, line in enumerate(lines) if n not in gone)
    return out


def test_equals_a_scan_of_all_windows(spark):
    rng = random.Random(8)
    texts = odd_texts()[:5] + ["\n\n\n", "a\nb\nc\na\nb\nc\na\nb\nc", "x  y\nz\n\nq", "x y \n\n z\nq"]
    for _ in range(150):
        lines = [rng.choice(["", " ", *(f"line {k}" for k in range(9))]) for _ in range(rng.randrange(14))]
        texts.append("\n".join(lines))
    rows = remove_repeated_lines(frame(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == brute_force(texts)


def test_columns_of_any_name_stay(spark):
    docs = frame(spark, ["a\nb\nc", "a\nb\nc"])
    for name in ("_covered", "_lines", "lines", "key", "at", "doc"):
        docs = docs.withColumn(name, F.lit(name))
    left = remove_repeated_lines(docs)
    assert left.columns == docs.columns
    assert [(r.text, r._covered, r._lines, r.doc) for r in left.orderBy("doc_id").collect()] == [
        ("a\nb\nc", "_covered", "_lines", "doc"),
        ("", "_covered", "_lines", "doc"),
    ]
    assert remove_repeated_lines(frame(spark, [])).count() == 0
