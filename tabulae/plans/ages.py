"""Age statistics over both record sources.

Ages are measured at a fixed date (``as_of``), never at the day of the run,
so a result can be reproduced.  Two rules are offered: ``"months"`` (whole
twelve-month periods of Spark's ``months_between``, the default) and
``"calendar"`` (completed birthdays).

Both sources are reduced to ``(id_ies, curso, idade)`` before they are
stacked, so the union moves three columns per row, and every statistic is a
grouped aggregation that Spark pre-aggregates within each task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulae.functions.ages import age_at_year_start, age_calendar, age_months
from tabulae.functions.text import fold_text
from tabulae.operators import summaries
from tabulae.plans.sql_forms import age_calendar as age_calendar_sql
from tabulae.plans.sql_forms import age_months as age_months_sql
from tabulae.plans.sql_forms import fold, round2_mean

AGE_RULES = {"months": age_months, "calendar": age_calendar}


def age(birth: str, as_of: dt.date | str, method: str = "months"):
    """Age column by the named rule."""
    return AGE_RULES[method](birth, as_of)


def person_ages(sisu: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each application with its age by both rules."""
    return sisu.select(
        "ano",
        "id_ies",
        "cpf",
        "data_nascimento",
        age_months("data_nascimento", as_of).alias("idade_meses"),
        age_calendar("data_nascimento", as_of).alias("idade_calendario"),
    )


def source_ages(df: DataFrame, course: str, as_of: dt.date | str, method: str = "months",
                folded: bool = False) -> DataFrame:
    """``(id_ies, curso, idade)`` of one source; ``course`` is folded unless ``folded``."""
    curso = F.col(course) if folded else fold_text(course)
    return df.select(
        F.col("id_ies").cast("int").alias("id_ies"),
        curso.alias("curso"),
        age("data_nascimento", as_of, method).alias("idade"),
    )


def stacked_sources(sisu: DataFrame, prouni: DataFrame, as_of: dt.date | str, method: str = "months",
                    folded: bool = False) -> DataFrame:
    """Institution, folded course and age of every record of both sources.

    ``sisu`` carries its course in ``nome_curso`` (``curso`` when ``folded``:
    already-cleaned tables), ``prouni`` in ``curso``.
    """
    apps = source_ages(sisu, "curso" if folded else "nome_curso", as_of, method, folded)
    grants = source_ages(prouni, "curso", as_of, method, folded)
    return grants.unionByName(apps)


def source_age_counts(df: DataFrame, course: str, as_of: dt.date | str, method: str = "months") -> DataFrame:
    """``(id_ies, curso, idade)`` of one source with the number ``n`` of its records.

    Records are counted by the course as it is written, so a spelling is folded once
    for each institution and age and not for each record.
    """
    raw = df.select("id_ies", F.col(course).alias("_raw"), age("data_nascimento", as_of, method).alias("idade"))
    counts = summaries.count_by(raw, ["id_ies", "_raw", "idade"], "n")
    return counts.select(F.col("id_ies").cast("int").alias("id_ies"), fold_text("_raw").alias("curso"), "idade", "n")


def stacked_counts(sisu: DataFrame, prouni: DataFrame, as_of: dt.date | str, method: str = "months") -> DataFrame:
    """The rows of :func:`stacked_sources`, counted."""
    return source_age_counts(prouni, "curso", as_of, method).unionByName(source_age_counts(sisu, "nome_curso", as_of, method))


def age_by_course(stacked: DataFrame, weight: str | None = None) -> DataFrame:
    """Count and rounded mean of ages per (course, institution), oldest first; a row counts ``weight`` times, if given."""
    result = summaries.summarize(stacked, ["curso", "id_ies"], "idade", "total_pessoas", "media_idade", weight)
    return summaries.desc_nulls_last(result, "media_idade", "curso", "id_ies")


def age_by_course_decimal(counts: DataFrame) -> DataFrame:
    """As :func:`age_by_course`, from :func:`stacked_counts`, the mean as an exact decimal(38,2)."""
    known = F.coalesce(F.sum(F.when(F.col("idade").isNotNull(), F.col("n"))), F.lit(0))
    sums = counts.groupBy("curso", "id_ies").agg(known.alias("total_pessoas"), F.sum(F.col("idade") * F.col("n")).alias("_sum"))
    result = sums.select(
        "curso",
        "id_ies",
        "total_pessoas",
        summaries.exact_rounded_mean(F.col("_sum"), F.col("total_pessoas")).alias("media_idade"),
    )
    return summaries.desc_nulls_last(result, "media_idade", "curso", "id_ies")


def age_by_course_per_source(sisu: DataFrame, prouni: DataFrame, as_of: dt.date | str) -> DataFrame:
    apps = source_age_counts(sisu, "nome_curso", as_of).withColumn("fonte", F.lit("sisu"))
    grants = source_age_counts(prouni, "curso", as_of).withColumn("fonte", F.lit("prouni"))
    counts = grants.unionByName(apps)
    return summaries.summarize(counts, ["fonte", "curso", "id_ies"], "idade", "total_pessoas", "media_idade", "n")


def median_age_by_course(counts: DataFrame) -> DataFrame:
    """Exact median age per course, from the histogram of :func:`stacked_counts`."""
    return summaries.exact_median(counts.withColumnRenamed("n", "_times"), ["curso"], "idade", "n", "mediana", "_times")


def approx_age_quartiles_by_course(stacked: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Age quartiles per course by Spark's mergeable quantile sketch.

    ``accuracy`` bounds the rank error at ``n / accuracy``; each quartile is
    one of the group's ages.
    """
    ages = stacked.filter(F.col("idade").isNotNull())
    q = F.percentile_approx("idade", [0.25, 0.5, 0.75], accuracy)
    per_course = ages.groupBy("curso").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per_course.select(
        "curso",
        "n",
        F.col("_q")[0].cast("int").alias("q1"),
        F.col("_q")[1].cast("int").alias("q2"),
        F.col("_q")[2].cast("int").alias("q3"),
    )


def age_histogram(sisu: DataFrame, prouni: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Records per age and source; NULL age is its own bucket."""
    apps = sisu.select(F.lit("sisu").alias("fonte"), age_months("data_nascimento", as_of).alias("idade"))
    grants = prouni.select(F.lit("prouni").alias("fonte"), age_months("data_nascimento", as_of).alias("idade"))
    stacked = apps.unionByName(grants).withColumn("idade", F.col("idade").cast("bigint"))
    return summaries.count_by(stacked, ["fonte", "idade"], "n")


def implausible_birth_dates(sisu: DataFrame, prouni: DataFrame, low: int = 10, high: int = 90) -> DataFrame:
    """Per source and year, records whose age at 1 January is below ``low`` or above ``high``."""

    def per_source(df: DataFrame, name: str) -> DataFrame:
        years = age_at_year_start("data_nascimento", "ano")
        bad = F.col("data_nascimento").isNotNull() & ((years < low) | (years > high))
        return df.select(F.lit(name).alias("fonte"), "ano", bad.alias("_bad"))

    stacked = per_source(sisu, "sisu").unionByName(per_source(prouni, "prouni"))
    counts = stacked.groupBy("fonte", "ano").agg(
        F.count_if("_bad").alias("n_implausiveis"), F.count(F.lit(1)).alias("n_total")
    )
    return counts.filter(F.col("n_implausiveis") > 0)


# --- What these analyses return, as DuckDB SQL over the raw tables ----------------------------


def _stacked_sql(age) -> str:
    return f"""
    SELECT CAST(id_ies AS INTEGER) AS id_ies, {fold('curso')} AS curso, {age('data_nascimento')} AS idade
    FROM prouni_raw
    UNION ALL
    SELECT id_ies, {fold('nome_curso')} AS curso, {age('data_nascimento')} AS idade FROM sisu_raw
    """


PERSON_AGES_SQL = f"""
SELECT ano, id_ies, cpf, data_nascimento, {age_months_sql('data_nascimento')} AS idade_meses,
       {age_calendar_sql('data_nascimento')} AS idade_calendario
FROM sisu_raw
"""

STACKED_SOURCES_SQL = f"SELECT id_ies, curso, CAST(idade AS BIGINT) AS idade FROM ({_stacked_sql(age_months_sql)})"

AGE_BY_COURSE_SQL = f"""
SELECT curso, id_ies, count(idade) AS total_pessoas, {round2_mean('sum(idade)', 'count(idade)')} AS media_idade
FROM ({_stacked_sql(age_months_sql)}) GROUP BY curso, id_ies
"""

AGE_BY_COURSE_CALENDAR_SQL = f"""
SELECT curso, id_ies, count(idade) AS total_pessoas, {round2_mean('sum(idade)', 'count(idade)')} AS media_idade
FROM ({_stacked_sql(age_calendar_sql)}) GROUP BY curso, id_ies
"""

AGE_BY_COURSE_DECIMAL_SQL = f"""
SELECT curso, id_ies, count(idade) AS total_pessoas,
       CAST(CAST(CASE WHEN count(idade) > 0 THEN sign(sum(idade)) * ((200 * abs(sum(idade)) + count(idade))
            // (2 * count(idade))) END AS DECIMAL(38, 0)) / 100 AS DECIMAL(38, 2)) AS media_idade
FROM ({_stacked_sql(age_months_sql)}) GROUP BY curso, id_ies
"""

AGE_BY_COURSE_PER_SOURCE_SQL = f"""
SELECT fonte, curso, id_ies, count(idade) AS total_pessoas,
       {round2_mean('sum(idade)', 'count(idade)')} AS media_idade
FROM (
  SELECT 'prouni' AS fonte, CAST(id_ies AS INTEGER) AS id_ies, {fold('curso')} AS curso,
         {age_months_sql('data_nascimento')} AS idade FROM prouni_raw
  UNION ALL
  SELECT 'sisu', id_ies, {fold('nome_curso')}, {age_months_sql('data_nascimento')} FROM sisu_raw)
GROUP BY fonte, curso, id_ies
"""

MEDIAN_AGE_BY_COURSE_SQL = f"""
SELECT curso, count(idade) AS n, CAST(quantile_cont(idade, 0.5) AS DOUBLE) AS mediana
FROM ({_stacked_sql(age_months_sql)}) WHERE idade IS NOT NULL GROUP BY curso
"""

AGE_HISTOGRAM_SQL = f"""
SELECT fonte, CAST(idade AS BIGINT) AS idade, count(*) AS n FROM (
  SELECT 'sisu' AS fonte, {age_months_sql('data_nascimento')} AS idade FROM sisu_raw
  UNION ALL
  SELECT 'prouni', {age_months_sql('data_nascimento')} FROM prouni_raw)
GROUP BY ALL
"""

_YEARS_AT_JAN_1 = "(ano - year(data_nascimento) - CASE WHEN month(data_nascimento) > 1 OR day(data_nascimento) > 1 THEN 1 ELSE 0 END)"

IMPLAUSIBLE_BIRTH_DATES_SQL = f"""
SELECT fonte, ano,
       count(*) FILTER (WHERE data_nascimento IS NOT NULL AND ({_YEARS_AT_JAN_1} < 10 OR {_YEARS_AT_JAN_1} > 90))
         AS n_implausiveis,
       count(*) AS n_total
FROM (SELECT 'sisu' AS fonte, ano, data_nascimento FROM sisu_raw
      UNION ALL SELECT 'prouni', ano, data_nascimento FROM prouni_raw)
GROUP BY ALL HAVING n_implausiveis > 0
"""
