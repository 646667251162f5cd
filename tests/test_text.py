"""Text folding and id cleaning against Python's own Unicode rules."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabulae.functions.text import digits_only, fold_text, id_format, strip_accents


def python_fold(s):
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFKD", s) if unicodedata.combining(c) == 0).lower()


def run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", fn(F.col("s")).alias("o")).orderBy("i").collect()
    return [r.o for r in rows]


def test_fold_edge_characters(spark):
    values = ["ÁNALISE", "1º", "ﬁm", "a b", "ß ø ł æ", "ÁÉÍÓÚ ÇÃÕ", "", None, "½", "가", "𝐀"]
    assert run(spark, values, fold_text) == [python_fold(v) for v in values]


def test_strip_keeps_case(spark):
    assert run(spark, ["Análise", "CIÊNCIA"], strip_accents) == ["Analise", "CIENCIA"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_fold_matches_python_nfkd(spark, values):
    assert run(spark, values, fold_text) == [python_fold(v) for v in values]


def test_fold_idempotent(spark):
    values = ["Tecnologia em Análise", "ANÁLISE DE DADOS", "ﬁ"]
    once = run(spark, values, fold_text)
    assert run(spark, once, fold_text) == once


def test_digits(spark):
    values = ["000.123.456-78", "***.123.456-**", "XXX", "", None, "12٣", "00123456789   "]
    assert run(spark, values, digits_only) == ["00012345678", "123456", "", "", None, "12٣", "00123456789"]


def test_id_formats(spark):
    values = [None, "XXX", "***.123.456-**", "000.123.456-78", "00123456789", "00123456789   ", "123"]
    expected = ["nulo", "sem_digitos", "mascarado", "pontuado", "onze_digitos", "preenchido", "outro"]
    assert run(spark, values, id_format) == expected
