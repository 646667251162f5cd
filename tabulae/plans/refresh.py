"""The demand for each course from year to year, reported when a new year's applications are in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulae.functions.text import digits_only, fold_text
from tabulae.operators import checks
from tabulae.plans.corrections import APPLY_CORRECTIONS_SQL
from tabulae.plans.sql_forms import digits, fold
from tabulae.sources.tables import SISU_COLUMNS, SISU_FIELDS


def course_demand(apps: DataFrame) -> DataFrame:
    """Applications and people per year and folded course, and the change since the year before.

    Courses without a name are one course.  ``anterior`` is NULL if the year before has no
    application for the course.  Every count also goes to the year after it, so the two
    years meet in one aggregation, which treats NULL names as equal.
    """
    rows = apps.select("ano", fold_text("nome_curso").alias("curso"), digits_only("cpf").alias("cpf"))
    people = rows.groupBy("ano", "curso", "cpf").agg(F.count(F.lit(1)).alias("n"))
    counts = people.groupBy("ano", "curso").agg(F.sum("n").alias("n"), F.count_if(F.col("cpf") != "").alias("pessoas"))
    none = F.lit(None).cast("bigint")
    here = F.struct("ano", F.col("n").alias("inscricoes"), "pessoas", none.alias("anterior"))
    next_year = (F.col("ano") + 1).cast("smallint").alias("ano")
    after = F.struct(next_year, none.alias("inscricoes"), none.alias("pessoas"), F.col("n").alias("anterior"))
    both = counts.select("curso", F.explode(F.array(here, after)).alias("year")).select("curso", "year.*")
    met = both.groupBy("ano", "curso").agg(*(F.max(c).alias(c) for c in ("inscricoes", "pessoas", "anterior")))
    change = (F.col("inscricoes") - F.col("anterior")) / F.col("anterior")
    return met.filter("inscricoes IS NOT NULL").withColumn("variacao", change)


# --- The demand after a yearly refresh, as DuckDB SQL over the raw tables ----------------------

_COLUMNS = ", ".join(SISU_COLUMNS)

YEARLY_REFRESH_SQL = f"""
WITH demand AS (
  SELECT ano, {fold('nome_curso')} AS curso, count(*) AS n,
         count(DISTINCT {digits('cpf')}) FILTER (WHERE {digits('cpf')} <> '') AS pessoas
  FROM (SELECT {_COLUMNS} FROM ({APPLY_CORRECTIONS_SQL}) UNION ALL SELECT {_COLUMNS} FROM sisu_2023)
  WHERE len({checks.violations_sql(SISU_FIELDS)}) = 0 GROUP BY 1, 2)
SELECT d.ano, d.curso, d.n AS inscricoes, d.pessoas, b.n AS anterior, (d.n - b.n) / b.n AS variacao
FROM demand d LEFT JOIN demand b ON b.ano + 1 = d.ano AND b.curso IS NOT DISTINCT FROM d.curso
"""
