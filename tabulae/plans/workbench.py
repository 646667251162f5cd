"""The two-source analysis as one session that leaves every result under a fixed name.

An analyst runs it once and then goes on in SQL: the cleaned sources and the two findings
are tables that stay in the catalog, the latest years per person are views that end
with the session.  Each step reads what the one before it has named.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.operators import summaries
from tabulae.plans import ages, cleaning
from tabulae.plans.people import COHORT_TERM
from tabulae.session import fresh_dir
from tabulae.sources.snapshots import materialize, stage

APPLICATIONS, SCHOLARSHIPS = "sisu_norm", "prouni_norm"
LAST_APPLICATION, LAST_SCHOLARSHIP = "sisu_ano", "prouni_ano"
LATER_APPLICANTS, AGE_STATISTICS = "delta_comparativo_cpf", "delta_media_idade_curso"
NAMES = (SCHOLARSHIPS, APPLICATIONS, LAST_SCHOLARSHIP, LAST_APPLICATION, LATER_APPLICANTS, AGE_STATISTICS)


def _keep(df: DataFrame, name: str) -> None:
    materialize(df, name, fresh_dir(df.sparkSession, name))


def _last_years(cleaned: DataFrame, year: str) -> DataFrame:
    """The latest year of each id in the linkage study's courses; ids without a digit are one, and so are missing ones."""
    cohort = cleaned.filter(F.col("curso_norm").contains(COHORT_TERM))
    return cohort.groupBy(F.col("cpf_norm").alias("cpf")).agg(F.max("ano").alias(year))


def run(sisu: DataFrame, prouni: DataFrame, as_of) -> None:
    """Make the six named results of `NAMES`, in place of those of an earlier run; ages are measured at ``as_of``."""
    spark = sisu.sparkSession
    _keep(cleaning.applications_with_clean_columns(sisu), APPLICATIONS)
    _keep(cleaning.scholarships_with_clean_columns(prouni), SCHOLARSHIPS)
    stage(_last_years(spark.table(APPLICATIONS), "ano_sisu"), LAST_APPLICATION)
    stage(_last_years(spark.table(SCHOLARSHIPS), "ano_prouni"), LAST_SCHOLARSHIP)
    later = spark.table(LAST_SCHOLARSHIP).join(spark.table(LAST_APPLICATION), "cpf").filter("ano_sisu > ano_prouni")
    _keep(later, LATER_APPLICANTS)
    cleaned = [spark.table(name).drop("curso").withColumnRenamed("curso_norm", "curso") for name in (APPLICATIONS, SCHOLARSHIPS)]
    stacked = ages.stacked_sources(*cleaned, as_of, folded=True)
    _keep(summaries.summarize(stacked, ["curso", "id_ies"], "idade", "total_pessoas", "media_idade"), AGE_STATISTICS)


def contents(spark: SparkSession) -> DataFrame:
    """What can be read by each name: whether it ends with the session, its rows and its columns."""

    def entry(name: str) -> DataFrame:
        table = spark.table(name)
        return table.agg(F.count(F.lit(1)).alias("n_linhas")).select(
            F.lit(name).alias("nome"),
            F.lit(spark.catalog.getTable(name).isTemporary).alias("temporaria"),
            "n_linhas",
            F.array(*map(F.lit, table.columns)).alias("colunas"),
        )

    return reduce(DataFrame.union, map(entry, NAMES))
