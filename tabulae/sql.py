"""The library's rules as Spark SQL functions, for users who work in SQL.

:func:`register` creates temporary views of the raw tables and temporary SQL
functions for the column rules, so analyses can be written as ``spark.sql``
text (derived tables, ``WITH`` clauses, ``ILIKE``) and still fold text and
compute ages exactly as the DataFrame jobs do:

* ``strip_accents(s)`` (also ``unaccent(s)``) - NFKD, combining marks removed
* ``fold_text(s)`` - the same, lower-cased
* ``digits_only(s)`` - the decimal digits of ``s``
* ``age_months(birth, as_of)`` and ``age_calendar(birth, as_of)``

The functions are SQL expressions, not Python: Spark inlines them into the
plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulae.functions.text import EXPANDS_SENTINEL, NON_DIGIT_PATTERN, fold_tables
from tabulae.sources import tables

RAW_TABLES = ("sisu_raw", "prouni_raw", "sisu_corrections", "sisu_2023", "source_lines")


def _literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_functions(spark: SparkSession) -> None:
    """Create the temporary SQL functions of the column rules."""
    src, dst, combining = fold_tables()
    single = f"translate(s, {_literal(src)}, {_literal(dst)})"
    exact = (
        "regexp_replace(try_reflect('com.ibm.icu.text.Normalizer', 'decompose', s, true), "
        f"{_literal(combining)}, '')"
    )
    strip = f"CASE WHEN contains({single}, {_literal(EXPANDS_SENTINEL)}) THEN {exact} ELSE {single} END"
    definitions = {
        "strip_accents(s STRING) RETURNS STRING": strip,
        "unaccent(s STRING) RETURNS STRING": "strip_accents(s)",
        "fold_text(s STRING) RETURNS STRING": "lower(strip_accents(s))",
        "digits_only(s STRING) RETURNS STRING": f"regexp_replace(s, {_literal(NON_DIGIT_PATTERN)}, '')",
        "age_months(birth DATE, as_of DATE) RETURNS INT":
            "CAST(floor(months_between(as_of, birth, false) / 12) AS INT)",
        "age_calendar(birth DATE, as_of DATE) RETURNS INT":
            "year(as_of) - year(birth) - CASE WHEN month(as_of) < month(birth) OR "
            "(month(as_of) = month(birth) AND day(as_of) < day(birth)) THEN 1 ELSE 0 END",
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def register(spark: SparkSession, folder: str) -> None:
    """Views of the raw tables of ``folder`` under their names, and the SQL functions."""
    for name in RAW_TABLES:
        tables.read_table(spark, folder, name).createOrReplaceTempView(name)
    register_functions(spark)


def run(spark: SparkSession, folder: str, sql: str) -> DataFrame:
    """Run SQL text over the raw tables of ``folder``."""
    register(spark, folder)
    return spark.sql(sql)
