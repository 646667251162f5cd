"""Analyses of the scholarship records and of the later application batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulae.functions.text import fold_text
from tabulae.operators import summaries
from tabulae.plans.sql_forms import fold


def scholarships_by_state_year(prouni: DataFrame) -> DataFrame:
    """Rows per state, year and scholarship type, with the share of disability holders.

    The share's denominator counts rows whose flag is known; NULL when none is.
    """
    flag = F.col("beneficiario_deficiente")
    counts = prouni.groupBy("sigla_uf", "ano", "tipo_bolsa").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(flag, F.lit(False))).alias("deficientes"),
        F.count(flag).alias("_known"),
    )
    share = F.when(F.col("_known") > 0, F.col("deficientes") / F.col("_known"))
    return counts.select("sigla_uf", "ano", "tipo_bolsa", "total", "deficientes", share.alias("share_deficientes"))


def scholarships_by_race_year(prouni: DataFrame) -> DataFrame:
    """Rows per year and race code, and their share of the year."""
    return summaries.share_within(prouni, ["ano"], ["raca_cor"], "total", "share")


def score_by_course(batch: DataFrame, selected: str = "Selecionado") -> DataFrame:
    """Per folded course of the later batch: rows, mean score and selection rate."""
    rows = batch.select(fold_text("nome_curso").alias("curso"), "nota_candidato", "situacao")
    return rows.groupBy("curso").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("nota_candidato").alias("media_nota"),
        (F.count_if(F.coalesce(F.col("situacao") == selected, F.lit(False))) / F.count(F.lit(1))).alias(
            "taxa_selecao"
        ),
    )


# What `situacao` says of applicants who got a place, and of those who were ranked but did not.
SELECTED = "Selecionado"
PASSED_OVER = ("Não selecionado", "Lista de espera")


def cutoff_scores(batch: DataFrame) -> DataFrame:
    """Per institution, course and quota with a selected applicant: the lowest selected score and who lies above it.

    Rows equal in every column count once.  ``n_preteridos`` counts applicants who were
    passed over although their score is above the cutoff (``nota_corte``).  NULL and NaN
    scores are no scores.

    Applicants are counted by score first.  The cutoff is then found over the different
    scores of a group, not over its rows, in the same pass that counts those above it.
    """
    score = F.when(~F.isnan("nota_candidato"), F.col("nota_candidato"))
    rows = batch.distinct().select(
        "id_ies",
        fold_text("nome_curso").alias("curso"),
        fold_text("modalidade_concorrencia").alias("modalidade"),
        score.alias("nota"),
        F.coalesce(F.col("situacao") == SELECTED, F.lit(False)).alias("_in"),
        F.coalesce(F.col("situacao").isin(*PASSED_OVER), F.lit(False)).alias("_over"),
    )
    group = ["id_ies", "curso", "modalidade"]
    scores = rows.groupBy(*group, "nota").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_in").alias("_in"), F.count_if("_over").alias("_over")
    )
    cutoff = F.min(F.when(F.col("_in") > 0, F.col("nota"))).over(Window.partitionBy(*group))
    above = F.when(F.col("nota") > F.col("nota_corte"), F.col("_over")).otherwise(0)
    counts = scores.withColumn("nota_corte", cutoff).groupBy(*group).agg(
        F.sum("_n").alias("n_inscricoes"),
        F.sum("_in").alias("n_selecionados"),
        F.first("nota_corte").alias("nota_corte"),
        F.sum(above).alias("n_preteridos"),
    )
    return counts.filter("n_selecionados > 0")


# --- What these analyses return, as DuckDB SQL over the raw tables ----------------------------

SCHOLARSHIPS_BY_STATE_YEAR_SQL = """
SELECT sigla_uf, ano, tipo_bolsa, count(*) AS total,
       count(*) FILTER (WHERE beneficiario_deficiente) AS deficientes,
       CASE WHEN count(beneficiario_deficiente) > 0
            THEN count(*) FILTER (WHERE beneficiario_deficiente) / count(beneficiario_deficiente) END
         AS share_deficientes
FROM prouni_raw GROUP BY ALL
"""

SCHOLARSHIPS_BY_RACE_YEAR_SQL = """
SELECT ano, raca_cor, count(*) AS total, count(*) / sum(count(*)) OVER (PARTITION BY ano) AS share
FROM prouni_raw GROUP BY ano, raca_cor
"""

SCORE_BY_COURSE_SQL = f"""
SELECT {fold('nome_curso')} AS curso, count(*) AS n, avg(nota_candidato) AS media_nota,
       count(*) FILTER (WHERE situacao = 'Selecionado') / count(*) AS taxa_selecao
FROM sisu_2023 GROUP BY 1
"""

CUTOFF_SCORES_SQL = f"""
WITH rows AS (SELECT id_ies, {fold('nome_curso')} AS curso, {fold('modalidade_concorrencia')} AS modalidade, situacao,
                     CASE WHEN NOT isnan(nota_candidato) THEN nota_candidato END AS nota
              FROM (SELECT DISTINCT * FROM sisu_2023)),
     cuts AS (SELECT id_ies, curso, modalidade, count(*) AS n, min(nota) AS corte FROM rows
              WHERE situacao = 'Selecionado' GROUP BY ALL)
SELECT r.id_ies, r.curso, r.modalidade, count(*) AS n_inscricoes, any_value(c.n) AS n_selecionados, any_value(corte) AS nota_corte,
       count(*) FILTER (WHERE situacao IN ('Não selecionado', 'Lista de espera') AND nota > corte) AS n_preteridos
FROM rows r JOIN cuts c ON c.id_ies = r.id_ies AND c.curso IS NOT DISTINCT FROM r.curso
  AND c.modalidade IS NOT DISTINCT FROM r.modalidade
GROUP BY r.id_ies, r.curso, r.modalidade
"""
