"""Following people across the application and scholarship sources.

People are matched on the digits of their personal id, within one folded
course name.  Each side is reduced to one row per ``(id, course)`` before any
join (:mod:`tabulae.operators.linkage`), so joins are one-to-one whatever the
number of raw rows per person, including the empty id that every masked id
collapses to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulae.functions.text import digits_only, fold_text
from tabulae.operators import linkage, summaries
from tabulae.plans.sql_forms import digits, fold

# The cohort of the linkage study: the folded course name it must contain.
COHORT_TERM = "analise e desenvolvimento de sistemas"


def _keyed(df: DataFrame, course: str, folded: bool) -> DataFrame:
    """``cpf`` (digits), ``curso`` (folded) and ``ano`` of one source."""
    if folded:
        return df.select("cpf", F.col(course).alias("curso"), "ano")
    return df.select(digits_only("cpf").alias("cpf"), fold_text(course).alias("curso"), "ano")


def later_applicants(
    sisu: DataFrame,
    prouni: DataFrame,
    term: str = COHORT_TERM,
    drop_empty_keys: bool = False,
    folded: bool = False,
) -> DataFrame:
    """People whose latest application year in the cohort follows their latest scholarship year.

    The cohort filter comes before the per-person maxima.  With
    ``drop_empty_keys`` ids without any digit are left out before grouping.
    ``folded`` says the inputs are already cleaned tables (course in
    ``curso``, ``cpf`` already digits).
    """
    apps = _keyed(sisu, "curso" if folded else "nome_curso", folded)
    grants = _keyed(prouni, "curso", folded)
    apps = apps.filter(F.col("curso").contains(term))
    grants = grants.filter(F.col("curso").contains(term))
    if drop_empty_keys:
        apps = apps.filter(F.col("cpf") != "")
        grants = grants.filter(F.col("cpf") != "")
    pairs = linkage.later_on_right(grants, apps, ["cpf"], "ano", "ano_prouni", "ano_sisu")
    return pairs.select("cpf", "ano_prouni", "ano_sisu")


def _both_keys(sisu: DataFrame, prouni: DataFrame) -> tuple[DataFrame, DataFrame]:
    apps = _keyed(sisu, "nome_curso", False).filter(F.col("curso").isNotNull())
    grants = _keyed(prouni, "curso", False).filter(F.col("curso").isNotNull())
    return apps, grants


def later_applicants_all_courses(sisu: DataFrame, prouni: DataFrame) -> DataFrame:
    """Per (course, id): latest application year after latest scholarship year, every course."""
    apps, grants = _both_keys(sisu, prouni)
    pairs = linkage.later_on_right(grants, apps, ["curso", "cpf"], "ano", "ano_prouni", "ano_sisu")
    return pairs.select("curso", "cpf", "ano_prouni", "ano_sisu")


def later_applicants_per_course(sisu: DataFrame, prouni: DataFrame) -> DataFrame:
    """Number of later applicants per course and their mean gap in years."""
    pairs = later_applicants_all_courses(sisu, prouni)
    return pairs.groupBy("curso").agg(
        F.count(F.lit(1)).alias("n_pessoas"),
        F.avg(F.col("ano_sisu") - F.col("ano_prouni")).cast("double").alias("media_anos"),
    )


def latest_year_per_person(sisu: DataFrame, prouni: DataFrame) -> DataFrame:
    """Latest scholarship and application year per (id, course) present in either source."""
    apps, grants = _both_keys(sisu, prouni)
    both = linkage.latest_on_each_side(grants, apps, ["cpf", "curso"], "ano", "ano_prouni", "ano_sisu")
    return both.select("cpf", "curso", "ano_prouni", "ano_sisu")


def people_in_both_programs(sisu: DataFrame, prouni: DataFrame) -> DataFrame:
    """Per course, ids with a scholarship and an application in it, and those granted first."""
    apps, grants = _both_keys(sisu, prouni)
    apps = apps.filter(F.col("cpf") != "").groupBy("cpf", "curso").agg(F.max("ano").alias("_last_app"))
    grants = grants.filter(F.col("cpf") != "").groupBy("cpf", "curso").agg(F.min("ano").alias("_first_grant"))
    both = grants.join(apps, ["cpf", "curso"], "inner")
    return both.groupBy("curso").agg(
        F.count(F.lit(1)).alias("n_pessoas"),
        F.count_if(F.col("_first_grant") < F.col("_last_app")).alias("n_antes"),
    )


def course_name_variants(sisu: DataFrame, prouni: DataFrame) -> DataFrame:
    """Per folded course, the distinct raw spellings and the rows of both sources."""
    raw = sisu.select(F.col("nome_curso").alias("_raw")).unionByName(prouni.select(F.col("curso").alias("_raw")))
    spellings = summaries.count_by(raw.filter(F.col("_raw").isNotNull()), ["_raw"], "_n")
    folded = spellings.withColumn("curso", fold_text("_raw"))
    return folded.groupBy("curso").agg(
        F.array_sort(F.collect_list("_raw")).alias("variantes"),
        F.sum("_n").alias("n_linhas"),
    )


def new_applicants(batch: DataFrame, earlier: DataFrame, selected: str = "Selecionado") -> DataFrame:
    """Ids of the later batch that never applied before, with their rows and selection."""
    people = batch.select(digits_only("cpf").alias("cpf"), "situacao").filter(F.col("cpf") != "")
    per_id = people.groupBy("cpf").agg(
        F.count(F.lit(1)).alias("n_inscricoes"),
        F.max(F.coalesce(F.col("situacao") == selected, F.lit(False))).alias("selecionado"),
    )
    # One row an id: partly masked ids repeat in very many rows.
    known = earlier.select(digits_only("cpf").alias("cpf")).filter(F.col("cpf") != "").distinct()
    return per_id.join(known, "cpf", "left_anti")


def scholars_selected(prouni: DataFrame, batch: DataFrame, selected: str = "Selecionado") -> DataFrame:
    """Per institution of the application, distinct scholarship holders selected in the batch."""
    chosen = (
        batch.filter(F.col("situacao") == selected)
        .select(digits_only("cpf").alias("cpf"), "id_ies")
        .filter(F.col("cpf") != "")
        .distinct()
    )
    holders = prouni.select(digits_only("cpf").alias("cpf")).filter(F.col("cpf") != "").distinct()
    qualified = chosen.join(holders, "cpf", "left_semi")
    return qualified.groupBy("id_ies").agg(F.count(F.lit(1)).alias("n_pessoas"))


# --- What these analyses return, as DuckDB SQL over the raw tables ----------------------------

_APPS = f"SELECT {digits('cpf')} AS cpf, {fold('nome_curso')} AS curso, ano FROM sisu_raw"
_GRANTS = f"SELECT {digits('cpf')} AS cpf, {fold('curso')} AS curso, ano FROM prouni_raw"


def _later_sql(extra: str = "") -> str:
    return f"""
    SELECT p.cpf, p.ano_prouni, s.ano_sisu
    FROM (SELECT cpf, max(ano) AS ano_prouni FROM ({_GRANTS})
          WHERE contains(curso, '{COHORT_TERM}') AND cpf IS NOT NULL {extra} GROUP BY cpf) p
    JOIN (SELECT cpf, max(ano) AS ano_sisu FROM ({_APPS})
          WHERE contains(curso, '{COHORT_TERM}') AND cpf IS NOT NULL {extra} GROUP BY cpf) s
      ON p.cpf = s.cpf
    WHERE s.ano_sisu > p.ano_prouni
    """


LATER_APPLICANTS_SQL = _later_sql()
LATER_APPLICANTS_NONEMPTY_SQL = _later_sql("AND cpf <> ''")

_PAIR_MAXIMA = f"""
  (SELECT cpf, curso, max(ano) AS ano_prouni FROM ({_GRANTS})
   WHERE cpf IS NOT NULL AND curso IS NOT NULL GROUP BY ALL) p
  {{join}} (SELECT cpf, curso, max(ano) AS ano_sisu FROM ({_APPS})
   WHERE cpf IS NOT NULL AND curso IS NOT NULL GROUP BY ALL) s
  USING (cpf, curso)
"""

LATER_APPLICANTS_ALL_COURSES_SQL = f"""
SELECT curso, cpf, ano_prouni, ano_sisu FROM {_PAIR_MAXIMA.format(join='JOIN')} WHERE ano_sisu > ano_prouni
"""

LATER_APPLICANTS_PER_COURSE_SQL = f"""
SELECT curso, count(*) AS n_pessoas, avg(ano_sisu - ano_prouni) AS media_anos
FROM ({LATER_APPLICANTS_ALL_COURSES_SQL}) GROUP BY curso
"""

LATEST_YEAR_PER_PERSON_SQL = f"""
SELECT cpf, curso, ano_prouni, ano_sisu FROM {_PAIR_MAXIMA.format(join='FULL OUTER JOIN')}
"""

PEOPLE_IN_BOTH_PROGRAMS_SQL = f"""
SELECT curso, count(*) AS n_pessoas, count(*) FILTER (WHERE first_grant < last_app) AS n_antes
FROM (SELECT cpf, curso, min(ano) AS first_grant FROM ({_GRANTS})
      WHERE cpf <> '' AND curso IS NOT NULL GROUP BY ALL)
JOIN (SELECT cpf, curso, max(ano) AS last_app FROM ({_APPS})
      WHERE cpf <> '' AND curso IS NOT NULL GROUP BY ALL) USING (cpf, curso)
GROUP BY curso
"""

COURSE_NAME_VARIANTS_SQL = f"""
SELECT {fold('raw')} AS curso, list_sort(list(DISTINCT raw)) AS variantes, count(*) AS n_linhas
FROM (SELECT nome_curso AS raw FROM sisu_raw UNION ALL SELECT curso FROM prouni_raw)
WHERE raw IS NOT NULL GROUP BY 1
"""

NEW_APPLICANTS_SQL = f"""
SELECT {digits('cpf')} AS cpf, count(*) AS n_inscricoes, bool_or(coalesce(situacao = 'Selecionado', false))
       AS selecionado
FROM sisu_2023
WHERE {digits('cpf')} <> ''
  AND {digits('cpf')} NOT IN (SELECT {digits('cpf')} FROM sisu_raw WHERE cpf IS NOT NULL)
GROUP BY 1
"""

SCHOLARS_SELECTED_SQL = f"""
SELECT id_ies, count(DISTINCT {digits('cpf')}) AS n_pessoas
FROM sisu_2023
WHERE situacao = 'Selecionado' AND {digits('cpf')} <> ''
  AND {digits('cpf')} IN (SELECT {digits('cpf')} FROM prouni_raw WHERE cpf IS NOT NULL)
GROUP BY id_ies
"""
