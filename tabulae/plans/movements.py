"""Where applicants go: institutions that share them, courses they move to, years they come back.

Every analysis first reduces a person's rows of a year to sets of courses or
institutions.  Such a set is no longer than the list of all courses or institutions,
however many rows an id has, which matters for ids whose hidden digits make many people
look alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulae.functions.text import digits_only, fold_text
from tabulae.plans.sql_forms import digits, fold


def _with_id(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Rows whose id has a digit, with the id as ``cpf``."""
    return df.select(digits_only("cpf").alias("cpf"), *columns).filter("cpf <> ''")


def shared_applicants(sisu: DataFrame) -> DataFrame:
    """For each two institutions, the applicants of both in one year and their share of those of either.

    Applicants are counted by their set of institutions before any pairs are made, so
    the many who chose the same few institutions make each pair once.
    """
    chosen = _with_id(sisu, "ano", "id_ies").groupBy("cpf", "ano").agg(F.array_sort(F.collect_set("id_ies")).alias("ies"))
    sets = chosen.groupBy("ies").agg(F.count(F.lit(1)).alias("n"))
    sizes = sets.select(F.explode("ies").alias("id_ies"), "n").groupBy("id_ies").agg(F.sum("n").alias("n"))
    firsts = sets.filter(F.size("ies") > 1).select(F.posexplode("ies").alias("at", "id_ies_a"), "ies", "n")
    seconds = F.explode(F.slice("ies", F.col("at") + 2, F.size("ies"))).alias("id_ies_b")
    pairs = firsts.select("id_ies_a", seconds, "n").groupBy("id_ies_a", "id_ies_b").agg(F.sum("n").alias("n_comuns"))

    def size_of(side: str) -> DataFrame:
        return sizes.select(F.col("id_ies").alias(f"id_ies_{side}"), F.col("n").alias(f"_{side}"))

    either = F.col("_a") + F.col("_b") - F.col("n_comuns")
    both = pairs.join(size_of("a"), "id_ies_a").join(size_of("b"), "id_ies_b")
    return both.select("id_ies_a", "id_ies_b", "n_comuns", (F.col("n_comuns") / either).alias("share"))


def _courses_by_year(df: DataFrame, course: str) -> DataFrame:
    """The folded courses of each id and year."""
    rows = _with_id(df, F.col(course).alias("_raw"), "ano").filter("_raw IS NOT NULL").distinct()
    return rows.withColumn("_curso", fold_text("_raw")).groupBy("cpf", "ano").agg(F.collect_set("_curso").alias("cursos"))


def scholar_course_flows(sisu: DataFrame, prouni: DataFrame) -> DataFrame:
    """From each course of people's last scholarships to those they next applied for, in a later year.

    ``n_pessoas`` people made the move, which is ``share`` of all who had the scholarship
    and applied later for anything.
    """
    last = _courses_by_year(prouni, "curso").groupBy("cpf").agg(F.max_by(F.struct("ano", "cursos"), "ano").alias("last"))
    later = _courses_by_year(sisu, "nome_curso").join(last, "cpf").filter(F.col("ano") > F.col("last.ano"))
    moves = later.groupBy("cpf").agg(F.any_value("last.cursos").alias("de"), F.min_by("cursos", "ano").alias("para"))
    # A NULL beside the courses applied for counts the people themselves.
    links = moves.select(F.explode("de").alias("curso_prouni"), F.array_append("para", F.lit(None).cast("string")).alias("para"))
    flows = links.select("curso_prouni", F.explode("para").alias("curso_sisu"))
    flows = flows.groupBy("curso_prouni", "curso_sisu").agg(F.count(F.lit(1)).alias("n_pessoas"))
    people = F.max(F.when(F.col("curso_sisu").isNull(), F.col("n_pessoas"))).over(Window.partitionBy("curso_prouni"))
    return flows.withColumn("share", F.col("n_pessoas") / people).filter("curso_sisu IS NOT NULL")


def reapplicant_cohorts(sisu: DataFrame, batch: DataFrame) -> DataFrame:
    """How many people of each first year apply in it and in each later one, and how many by then changed.

    ``n_outro_curso`` have courses in both years but none in common, ``n_outra_ies`` no
    institution in common.
    """
    columns = ["ano", fold_text("nome_curso").alias("_curso"), "id_ies"]
    rows = _with_id(sisu, *columns).unionByName(_with_id(batch, *columns))
    # All years of a person are gathered at once, so the rows are shuffled a single time.
    people = rows.groupBy("cpf").agg(
        F.collect_set(F.struct("ano", F.col("_curso").alias("chosen"))).alias("cursos"),
        F.collect_set(F.struct("ano", F.col("id_ies").alias("chosen"))).alias("ies"),
    )
    years = F.explode(F.array_distinct("ies.ano")).alias("ano")
    seen = people.select(F.array_min("ies")["ano"].alias("coorte"), years, "cursos", "ies")

    def chosen(what: str, year: str) -> Column:
        return F.filter(what, lambda x: x["ano"].eqNullSafe(F.col(year)) & x["chosen"].isNotNull())["chosen"]

    first, now = chosen("cursos", "coorte"), chosen("cursos", "ano")
    known = (F.size(first) > 0) & (F.size(now) > 0)
    counts = seen.groupBy("coorte", "ano").agg(
        F.count(F.lit(1)).alias("n_pessoas"),
        F.count_if(known & ~F.arrays_overlap(first, now)).alias("n_outro_curso"),
        F.count_if(~F.arrays_overlap(chosen("ies", "coorte"), chosen("ies", "ano"))).alias("n_outra_ies"),
    )
    everyone = F.max(F.when(F.col("ano") == F.col("coorte"), F.col("n_pessoas"))).over(Window.partitionBy("coorte"))
    share = (F.col("n_pessoas") / everyone).alias("share")
    return counts.select("coorte", "ano", "n_pessoas", share, "n_outro_curso", "n_outra_ies")


# --- What these analyses return, as DuckDB SQL over the raw tables ----------------------------

SHARED_APPLICANTS_SQL = f"""
WITH chosen AS (SELECT DISTINCT {digits('cpf')} AS cpf, ano, id_ies FROM sisu_raw WHERE {digits('cpf')} <> ''),
     sizes AS (SELECT id_ies, count(*) AS n FROM chosen GROUP BY id_ies)
SELECT a.id_ies AS id_ies_a, b.id_ies AS id_ies_b, count(*) AS n_comuns,
       count(*) / (any_value(x.n) + any_value(y.n) - count(*)) AS share
FROM chosen a JOIN chosen b ON a.cpf = b.cpf AND a.ano = b.ano AND a.id_ies < b.id_ies
JOIN sizes x ON x.id_ies = a.id_ies JOIN sizes y ON y.id_ies = b.id_ies
GROUP BY a.id_ies, b.id_ies
"""

SCHOLAR_COURSE_FLOWS_SQL = f"""
WITH grants AS (SELECT DISTINCT {digits('cpf')} AS cpf, {fold('curso')} AS curso, ano FROM prouni_raw
                WHERE {digits('cpf')} <> '' AND curso IS NOT NULL),
     apps AS (SELECT DISTINCT {digits('cpf')} AS cpf, {fold('nome_curso')} AS curso, ano FROM sisu_raw
              WHERE {digits('cpf')} <> '' AND nome_curso IS NOT NULL),
     last AS (SELECT cpf, max(ano) AS de FROM grants GROUP BY cpf),
     years AS (SELECT cpf, de, min(ano) AS para FROM last JOIN apps USING (cpf) WHERE ano > de GROUP BY cpf, de),
     sources AS (SELECT y.*, g.curso FROM years y JOIN grants g ON g.cpf = y.cpf AND g.ano = y.de),
     holders AS (SELECT curso, count(*) AS n FROM sources GROUP BY curso)
SELECT s.curso AS curso_prouni, a.curso AS curso_sisu, count(*) AS n_pessoas, count(*) / any_value(h.n) AS share
FROM sources s JOIN apps a ON a.cpf = s.cpf AND a.ano = s.para JOIN holders h ON h.curso = s.curso
GROUP BY s.curso, a.curso
"""

REAPPLICANT_COHORTS_SQL = f"""
WITH rows AS (SELECT DISTINCT {digits('cpf')} AS cpf, ano, {fold('nome_curso')} AS curso, id_ies
              FROM (SELECT cpf, ano, nome_curso, id_ies FROM sisu_raw
                    UNION ALL SELECT cpf, ano, nome_curso, id_ies FROM sisu_2023)
              WHERE {digits('cpf')} <> ''),
     firsts AS (SELECT cpf, min(ano) AS coorte FROM rows GROUP BY cpf),
     start AS (SELECT r.* FROM rows r JOIN firsts f ON f.cpf = r.cpf AND f.coorte = r.ano),
     moved AS (SELECT coorte, cpf, ano,
                 count(curso) > 0 AND cpf IN (SELECT cpf FROM start WHERE curso IS NOT NULL)
                   AND NOT bool_or((cpf, coalesce(curso, '?')) IN (SELECT (cpf, curso) FROM start WHERE curso IS NOT NULL)) AS curso,
                 NOT bool_or((cpf, id_ies) IN (SELECT (cpf, id_ies) FROM start)) AS ies
               FROM rows JOIN firsts USING (cpf) GROUP BY coorte, cpf, ano)
SELECT coorte, ano, count(*) AS n_pessoas, count(*) / (SELECT count(*) FROM firsts f WHERE f.coorte = m.coorte) AS share,
       count(*) FILTER (WHERE curso) AS n_outro_curso, count(*) FILTER (WHERE ies) AS n_outra_ies
FROM moved m GROUP BY coorte, ano
"""
