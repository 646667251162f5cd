"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SPACES = " \t\n\x0b\x0c\r"


def words_of(text: str | None) -> list[str]:
    """Words between ASCII white space, as the operators define them."""
    for space in SPACES:
        text = (text or "").replace(space, " ")
    return [w for w in text.split(" ") if w]


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Texts that are missing, empty, blank, very short, very long, or hold unusual characters."""
    return [None, "", " \n\t ", "one", "a b c d", " non breaking \x85 next", "naïve \U0001f600 café " * 9, "x" * 200_000, "again and " * 30_000]


def frame(spark, texts: list[str | None]):
    """Texts as a documents table in several partitions, ids from 0."""
    rows = [(i, t, "en" if i % 3 else None, "made-up", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
