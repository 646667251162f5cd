"""Analyses of the admission applications table.

Each function takes the applications DataFrame (the columns of the raw
table) and returns a result DataFrame.  Counts always count rows, repeats
included: the table has no key, and an exact repeat is still an application
as published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulae.functions.text import digits_only, fold_term, fold_text, id_format
from tabulae.operators import summaries
from tabulae.plans.sql_forms import digits, fold

# Term of the course search: "ANÁLISE" with a precomposed Á (U+00C1).
SEARCH_TERM = "ANÁLISE"


def applications_by_sex(sisu: DataFrame, sex: str = "F") -> DataFrame:
    """Every application whose ``sexo`` equals ``sex`` exactly, all columns."""
    return sisu.filter(F.col("sexo") == F.lit(sex))


def search_courses(sisu: DataFrame, term: str = SEARCH_TERM, case_sensitive: bool = True) -> DataFrame:
    """Per acronym, the sorted distinct raw course names containing ``term``.

    Case-sensitive matching is a plain substring test, which Spark pushes to
    the Parquet scan; otherwise both sides are lower-cased (accents still
    matter).
    """
    if case_sensitive:
        hit = F.col("nome_curso").contains(term)
    else:
        hit = F.lower(F.col("nome_curso")).contains(term.lower())
    return summaries.distinct_values(sisu.filter(hit), ["sigla_ies"], "nome_curso", "cursos_analise")


def search_courses_folded(sisu: DataFrame, term: str = SEARCH_TERM) -> DataFrame:
    """Search ignoring case and accents: per institution id, raw spellings and matching rows."""
    spellings = summaries.count_by(sisu, ["id_ies", "nome_curso"], "_n").filter(fold_text("nome_curso").contains(fold_term(term)))
    return spellings.groupBy("id_ies").agg(
        F.array_sort(F.collect_list("nome_curso")).alias("cursos"),
        F.sum("_n").alias("n"),
    )


def applications_per_course(sisu: DataFrame) -> DataFrame:
    """Rows per exact (acronym, raw course name)."""
    return summaries.count_by(sisu, ["sigla_ies", "nome_curso"], "total_pessoas")


def mean_course_size(sisu: DataFrame) -> DataFrame:
    """Per acronym, the mean rows per raw course name, largest first."""
    means = summaries.mean_group_size(sisu, ["sigla_ies"], ["nome_curso"], "media_pessoas_por_curso")
    return summaries.desc_nulls_last(means, "media_pessoas_por_curso", "sigla_ies")


def female_share_by_institution(sisu: DataFrame) -> DataFrame:
    """Rows, rows with ``sexo`` exactly 'F' and their share, per acronym."""
    return summaries.category_share(sisu, ["sigla_ies"], F.col("sexo") == "F", "total", "femininas", "share")


def applications_per_institution_year(sisu: DataFrame) -> DataFrame:
    return summaries.count_by(sisu, ["id_ies", "ano"], "total_pessoas")


def applications_by_quota(sisu: DataFrame) -> DataFrame:
    """Rows per year and quota text, and their share of the year."""
    return summaries.share_within(sisu, ["ano"], ["modalidade_concorrencia"], "total", "share")


def applications_by_sex_year(sisu: DataFrame) -> DataFrame:
    """Rows per year and sex code with surrounding white space removed, upper-cased."""
    trimmed = F.regexp_replace(F.col("sexo"), r"^\s+|\s+$", "")
    folded = sisu.select("ano", F.upper(trimmed).alias("sexo_norm"))
    return summaries.count_by(folded, ["ano", "sexo_norm"], "total")


def _with_clean_id(sisu: DataFrame, name: str = "cpf_norm") -> DataFrame:
    """Applications with the digits of ``cpf``; NULL and empty ids left out."""
    return sisu.withColumn(name, digits_only("cpf")).filter(F.col(name) != "")


def applications_per_person(sisu: DataFrame) -> DataFrame:
    """Rows, distinct years and institutions, first and last year per cleaned id.

    Rows are first counted per id, year and institution, so the sets of a person's years and
    institutions are no longer than the lists of all years and institutions.
    """
    people = summaries.count_by(_with_clean_id(sisu), ["cpf_norm", "ano", "id_ies"], "_n")
    return people.groupBy(F.col("cpf_norm").alias("cpf")).agg(
        F.sum("_n").alias("n_inscricoes"),
        F.size(F.collect_set("ano")).cast("bigint").alias("n_anos"),
        F.size(F.collect_set("id_ies")).cast("bigint").alias("n_ies"),
        F.min("ano").alias("primeiro_ano"),
        F.max("ano").alias("ultimo_ano"),
    )


def distinct_people_per_course(sisu: DataFrame) -> DataFrame:
    """Rows and distinct cleaned ids per institution id and folded course.

    Rows are first counted per ``(group, id)`` with a partial aggregation;
    the second aggregation sums those counts and counts the non-empty ids, so
    a hot institution is spread over many tasks and no join is needed.
    """
    rows = sisu.select("id_ies", fold_text("nome_curso").alias("curso"), digits_only("cpf").alias("_id"))
    pairs = summaries.count_by(rows, ["id_ies", "curso", "_id"], "_n")
    return pairs.groupBy("id_ies", "curso").agg(
        F.sum("_n").alias("n_inscricoes"),
        F.count_if(F.col("_id").isNotNull() & (F.col("_id") != "")).alias("n_pessoas"),
    )


def applications_per_course_normalized(sisu: DataFrame, name: str = "total_pessoas") -> DataFrame:
    """Rows per institution id and folded course; each spelling is folded once an institution, not once a row."""
    spellings = summaries.count_by(sisu, ["id_ies", "nome_curso"], "_n").withColumn("curso", fold_text("nome_curso"))
    return spellings.groupBy("id_ies", "curso").agg(F.sum("_n").alias(name))


def mean_course_size_normalized(sisu: DataFrame) -> DataFrame:
    """Per institution id, folded course groups and their mean size, largest first."""
    sizes = applications_per_course_normalized(sisu, "_n")
    means = sizes.groupBy("id_ies").agg(F.count(F.lit(1)).alias("n_cursos"), F.avg("_n").alias("media_pessoas_por_curso"))
    return summaries.desc_nulls_last(means, "media_pessoas_por_curso", "id_ies")


def top_courses_per_institution(sisu: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` folded courses with most rows per institution id.

    Ranks over the per-course counts (one row per institution and course), so
    the window never sees raw rows; ties go to the smaller course name.
    """
    counts = applications_per_course_normalized(sisu.filter("nome_curso IS NOT NULL"), "total")
    order = Window.partitionBy("id_ies").orderBy(F.col("total").desc(), F.col("curso").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("id_ies", "rank", "curso", "total")


def acronym_conflicts(sisu: DataFrame) -> DataFrame:
    """Institution ids written with two or more distinct acronyms, and their NULL rows."""
    pairs = summaries.count_by(sisu, ["id_ies", "sigla_ies"], "_n")
    per_id = pairs.groupBy("id_ies").agg(
        F.array_sort(F.collect_list("sigla_ies")).alias("siglas"),
        F.coalesce(F.sum(F.when(F.col("sigla_ies").isNull(), F.col("_n"))), F.lit(0)).alias("n_nulos"),
    )
    return per_id.filter(F.size("siglas") >= 2)


def approx_people_per_institution(sisu: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct cleaned ids (HyperLogLog++) per institution id.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps a
    5% error five standard deviations away.
    """
    rows = sisu.select("id_ies", digits_only("cpf").alias("_id"))
    return rows.groupBy("id_ies").agg(
        F.count(F.lit(1)).alias("n_inscricoes"),
        F.approx_count_distinct(F.when(F.col("_id") != "", F.col("_id")), rsd).alias("n_pessoas"),
    )


def id_formats(df: DataFrame, source: str) -> DataFrame:
    """Rows per written format of ``cpf`` for one source."""
    rows = df.select(F.lit(source).alias("fonte"), id_format("cpf").alias("formato"))
    return summaries.count_by(rows, ["fonte", "formato"], "n")


# --- What these analyses return, as DuckDB SQL over the raw tables ----------------------------

APPLICATIONS_BY_SEX_SQL = "SELECT * FROM sisu_raw WHERE sexo = 'F'"

SEARCH_COURSES_SQL = """
SELECT sigla_ies, list_sort(list(DISTINCT nome_curso)) AS cursos_analise
FROM sisu_raw WHERE contains(nome_curso, 'ANÁLISE') GROUP BY sigla_ies
"""

SEARCH_COURSES_CI_SQL = """
SELECT sigla_ies, list_sort(list(DISTINCT nome_curso)) AS cursos_analise
FROM sisu_raw WHERE contains(lower(nome_curso), 'análise') GROUP BY sigla_ies
"""

SEARCH_COURSES_FOLDED_SQL = f"""
SELECT id_ies, list_sort(list(DISTINCT nome_curso)) AS cursos, count(*) AS n
FROM sisu_raw WHERE contains({fold('nome_curso')}, 'analise') GROUP BY id_ies
"""

APPLICATIONS_PER_COURSE_SQL = """
SELECT sigla_ies, nome_curso, count(*) AS total_pessoas FROM sisu_raw GROUP BY ALL
"""

MEAN_COURSE_SIZE_SQL = """
SELECT sigla_ies, avg(n) AS media_pessoas_por_curso
FROM (SELECT sigla_ies, nome_curso, count(*) AS n FROM sisu_raw GROUP BY ALL) GROUP BY sigla_ies
"""

FEMALE_SHARE_SQL = """
SELECT sigla_ies, count(*) AS total, count(*) FILTER (WHERE sexo = 'F') AS femininas,
       count(*) FILTER (WHERE sexo = 'F') / count(*) AS share
FROM sisu_raw GROUP BY sigla_ies
"""

APPLICATIONS_PER_INSTITUTION_YEAR_SQL = """
SELECT id_ies, ano, count(*) AS total_pessoas FROM sisu_raw GROUP BY ALL
"""

APPLICATIONS_BY_QUOTA_SQL = """
SELECT ano, modalidade_concorrencia, count(*) AS total,
       count(*) / sum(count(*)) OVER (PARTITION BY ano) AS share
FROM sisu_raw GROUP BY ano, modalidade_concorrencia
"""

APPLICATIONS_BY_SEX_YEAR_SQL = """
SELECT ano, upper(regexp_replace(sexo, '^\\s+|\\s+$', '', 'g')) AS sexo_norm, count(*) AS total
FROM sisu_raw GROUP BY ALL
"""

APPLICATIONS_PER_PERSON_SQL = f"""
SELECT {digits('cpf')} AS cpf, count(*) AS n_inscricoes, count(DISTINCT ano) AS n_anos,
       count(DISTINCT id_ies) AS n_ies, min(ano) AS primeiro_ano, max(ano) AS ultimo_ano
FROM sisu_raw WHERE {digits('cpf')} <> '' GROUP BY 1
"""

DISTINCT_PEOPLE_PER_COURSE_SQL = f"""
SELECT id_ies, {fold('nome_curso')} AS curso, count(*) AS n_inscricoes,
       count(DISTINCT nullif({digits('cpf')}, '')) AS n_pessoas
FROM sisu_raw GROUP BY ALL
"""

APPLICATIONS_PER_COURSE_NORMALIZED_SQL = f"""
SELECT id_ies, {fold('nome_curso')} AS curso, count(*) AS total_pessoas FROM sisu_raw GROUP BY ALL
"""

MEAN_COURSE_SIZE_NORMALIZED_SQL = f"""
SELECT id_ies, count(*) AS n_cursos, avg(n) AS media_pessoas_por_curso
FROM (SELECT id_ies, {fold('nome_curso')} AS curso, count(*) AS n FROM sisu_raw GROUP BY ALL)
GROUP BY id_ies
"""

TOP_COURSES_SQL = f"""
SELECT id_ies, rank, curso, total FROM (
  SELECT id_ies, curso, total,
         CAST(row_number() OVER (PARTITION BY id_ies ORDER BY total DESC, curso) AS INTEGER) AS rank
  FROM (SELECT id_ies, {fold('nome_curso')} AS curso, count(*) AS total FROM sisu_raw
        WHERE nome_curso IS NOT NULL GROUP BY ALL))
WHERE rank <= 3
"""

ACRONYM_CONFLICTS_SQL = """
SELECT id_ies, list_sort(list(DISTINCT sigla_ies) FILTER (WHERE sigla_ies IS NOT NULL)) AS siglas,
       count(*) FILTER (WHERE sigla_ies IS NULL) AS n_nulos
FROM sisu_raw GROUP BY id_ies HAVING count(DISTINCT sigla_ies) >= 2
"""

REPEATED_ROWS_SQL = """
SELECT ano, id_ies, sigla_ies, nome_curso, modalidade_concorrencia, cpf, sexo, data_nascimento, count(*) AS n
FROM sisu_raw GROUP BY ALL HAVING count(*) > 1
"""

_FORMAT = """CASE WHEN cpf IS NULL THEN 'nulo'
  WHEN NOT regexp_matches(cpf, '[0-9]') THEN 'sem_digitos'
  WHEN contains(cpf, '*') THEN 'mascarado'
  WHEN regexp_full_match(cpf, '[0-9]{3}\\.[0-9]{3}\\.[0-9]{3}-[0-9]{2}') THEN 'pontuado'
  WHEN regexp_full_match(cpf, '[0-9]{11}') THEN 'onze_digitos'
  WHEN regexp_full_match(cpf, '[0-9]{11} +') THEN 'preenchido'
  ELSE 'outro' END"""

ID_FORMAT_REPORT_SQL = f"""
SELECT 'sisu' AS fonte, {_FORMAT} AS formato, count(*) AS n FROM sisu_raw GROUP BY ALL
UNION ALL
SELECT 'prouni' AS fonte, {_FORMAT} AS formato, count(*) AS n FROM prouni_raw GROUP BY ALL
"""

STREAM_APPLICATIONS_PER_YEAR_SQL = """
SELECT ano, id_ies, count(*) AS total FROM sisu_raw GROUP BY ALL
"""
