"""The statistical yearbook: both programmes by year, state and sex, with every subtotal."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulae.functions.text import digits_only
from tabulae.plans.sql_forms import digits

DIMENSIONS = ["programa", "ano", "uf", "sexo"]
_FLAGS = [f"todos_{name}" for name in DIMENSIONS]


def state_of_institutions(prouni: DataFrame) -> DataFrame:
    """The state that most scholarship records of an institution name, ties to the first in code-point order."""
    counts = prouni.filter("id_ies IS NOT NULL AND sigla_uf IS NOT NULL").groupBy("id_ies", "sigla_uf").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("id_ies").agg(F.min(F.struct(-F.col("n"), "sigla_uf"))["sigla_uf"].alias("uf"))


def _with_subtotals(cell: Column) -> Column:
    """A cell of the table and the subtotals it is part of: each dimension by its value or as a whole."""

    def entry(whole: tuple[bool, ...]) -> Column:
        flags = [F.lit(w).alias(flag) for w, flag in zip(whole, _FLAGS, strict=True)]
        values = [F.when(F.lit(not w), cell[name]).alias(name) for w, name in zip(whole, DIMENSIONS, strict=True)]
        return F.struct(*(part for pair in zip(flags, values, strict=True) for part in pair))

    return F.array(*map(entry, product([False, True], repeat=len(DIMENSIONS))))


def admissions_yearbook(sisu: DataFrame, prouni: DataFrame) -> DataFrame:
    """Records and people of every combination of programme, year, state and sex, with all subtotals.

    Where a ``todos_`` flag is true, its column stands for all values and is NULL;
    elsewhere NULL is a value.  Applications lie in the state of their institution.

    People are counted without passing each of them to all sixteen kinds of subtotal:
    a person's records become the set of cells they lie in, which is no larger than the
    table itself, and the set's subtotals are listed once each and summed where they are.
    Subtotals are numbered for that, since numbers are compared much faster than cells.
    """
    states = state_of_institutions(prouni)
    apps = sisu.select("id_ies", "ano", "sexo", "cpf").join(states, "id_ies", "left").withColumn("programa", F.lit("sisu"))
    grants = prouni.select(F.lit("prouni").alias("programa"), "ano", F.col("sigla_uf").alias("uf"), "sexo", "cpf")
    columns = ["programa", "ano", "uf", F.upper("sexo").alias("sexo"), "cpf"]
    rows = apps.select(*columns).unionByName(grants.select(*columns))

    sizes = rows.groupBy(*DIMENSIONS).agg(F.count(F.lit(1)).alias("registros")).select(F.struct(*DIMENSIONS).alias("cell"), "registros")
    listed = sizes.select("cell", "registros", F.explode(_with_subtotals(F.col("cell"))).alias("to"))
    # One task numbers them: there are as many as lines in the yearbook, however many records.
    listed = listed.withColumn("_no", F.dense_rank().over(Window.orderBy("to")))
    numbers = listed.groupBy("cell").agg(F.collect_list("_no").alias("_numbers"))

    lives = rows.select(F.struct(*DIMENSIONS).alias("cell"), digits_only("cpf").alias("cpf")).filter("cpf <> ''").distinct()
    sets = lives.join(F.broadcast(numbers), "cell").groupBy("cpf").agg(F.collect_list("_numbers").alias("_sets"))
    people = sets.select(F.explode(F.array_distinct(F.flatten("_sets"))).alias("_no")).groupBy("_no").agg(F.count(F.lit(1)).alias("pessoas"))
    keys = [name for pair in zip(_FLAGS, DIMENSIONS, strict=True) for name in pair]
    records = listed.groupBy("_no", "to").agg(F.sum("registros").alias("registros"))
    both = records.join(people, "_no", "left")
    return both.select(*(F.col(f"to.{key}") for key in keys), "registros", F.coalesce("pessoas", F.lit(0).cast("bigint")).alias("pessoas"))


# --- What the yearbook holds, as DuckDB SQL over the raw tables ------------------------------

ADMISSIONS_YEARBOOK_SQL = f"""
WITH states AS (SELECT id_ies, sigla_uf AS uf FROM prouni_raw WHERE id_ies IS NOT NULL GROUP BY id_ies, sigla_uf
                QUALIFY row_number() OVER (PARTITION BY id_ies ORDER BY count(*) DESC, sigla_uf) = 1),
     records AS (SELECT 'sisu' AS programa, ano, uf, upper(sexo) AS sexo, {digits('cpf')} AS cpf
                 FROM sisu_raw LEFT JOIN states USING (id_ies)
                 UNION ALL SELECT 'prouni', ano, sigla_uf, upper(sexo), {digits('cpf')} FROM prouni_raw)
SELECT grouping(programa) = 1 AS todos_programa, programa, grouping(ano) = 1 AS todos_ano, ano,
       grouping(uf) = 1 AS todos_uf, uf, grouping(sexo) = 1 AS todos_sexo, sexo,
       count(*) AS registros, count(DISTINCT cpf) FILTER (WHERE cpf <> '') AS pessoas
FROM records GROUP BY CUBE (programa, ano, uf, sexo)
"""
