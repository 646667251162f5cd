"""Hand-worked rows for shared applicants, course flows, cohorts and cutoffs; all made up for the test."""

import pytest
from pyspark.sql import functions as F

from tabulae.plans import movements, scholarships, yearbook


def apps(spark, rows):
    return spark.createDataFrame(rows, "cpf string, ano smallint, id_ies int, nome_curso string")


def test_shared_applicants(spark):
    rows = [("1", 2020, i, "A") for i in (1, 2, 3)] + [("1.", 2020, 1, "B"), ("1", 2021, 1, "A"), ("2", 2020, 2, "A"), ("2", 2020, 3, "A")]
    rows += [("XXX", 2020, 1, "A"), ("XXX", 2020, 2, "A"), (None, 2020, 1, "A"), (None, 2020, 3, "A")]
    got = sorted(tuple(r) for r in movements.shared_applicants(apps(spark, rows)).collect())
    assert got == [(1, 2, 1, 1 / 3), (1, 3, 1, 1 / 3), (2, 3, 2, 1.0)]


def test_an_id_at_every_institution(spark):
    rows = spark.range(1200).select(F.lit("7").alias("cpf"), F.lit(2020).alias("ano"), F.col("id").cast("int").alias("id_ies"))
    assert movements.shared_applicants(rows).agg(F.count("*"), F.sum("share")).first()[:] == (1200 * 1199 // 2, 1200 * 1199 / 2)


def test_scholar_course_flows(spark):
    grants = [("1", 2015, 1, "Direito"), ("1", 2016, 1, "Física"), ("1", 2016, 1, "DIREITO"), ("2", 2016, 1, "FISICA"), ("3", 2018, 1, "Direito")]
    later = [("1", 2016, 1, "Letras"), ("1", 2018, 1, "Química"), ("1", 2018, 1, "Direito"), ("1", 2020, 1, "Letras"), ("2", 2017, 1, "Química")]
    later += [("2", 2017, 1, None), ("3", 2018, 1, "Letras"), ("", 2020, 1, "Letras")]
    flows = movements.scholar_course_flows(apps(spark, later * 2), apps(spark, grants).withColumnRenamed("nome_curso", "curso"))
    assert sorted(tuple(r) for r in flows.collect()) == [
        ("direito", "direito", 1, 1.0),
        ("direito", "quimica", 1, 1.0),
        ("fisica", "direito", 1, 0.5),
        ("fisica", "quimica", 2, 1.0),
    ]


def test_reapplicant_cohorts(spark):
    sisu = [("1", 2018, 1, "A"), ("1", 2020, 1, "Á"), ("2", 2018, 1, "A"), ("2", 2018, 2, "B"), ("2", 2020, 3, "C"), ("3", 2018, 1, None), ("4", 2020, 1, "A")]
    batch = [("3", 2023, 2, "A"), ("2", 2023, 2, "Z"), ("2", 2023, 2, "b"), ("-", 2023, 2, "b")]
    got = sorted(tuple(r) for r in movements.reapplicant_cohorts(apps(spark, sisu * 2), apps(spark, batch)).collect())
    assert got == [(2018, 2018, 3, 1.0, 0, 0), (2018, 2020, 2, 2 / 3, 1, 1), (2018, 2023, 2, 2 / 3, 0, 1), (2020, 2020, 1, 1.0, 0, 0)]


def test_cohorts_with_unknown_courses_and_institutions(spark):
    sisu = [("1", 2018, None, "A"), ("1", 2019, None, None), ("1", 2020, 1, "A"), ("2", 2018, 1, None), ("2", 2019, 1, "B"), ("2", 2019, None, "B"), (None, 2018, 1, "A")]
    got = sorted(tuple(r) for r in movements.reapplicant_cohorts(apps(spark, sisu), apps(spark, sisu[:2])).collect())
    assert got == [(2018, 2018, 2, 1.0, 0, 1), (2018, 2019, 2, 1.0, 0, 1), (2018, 2020, 1, 0.5, 0, 1)]


def test_cohorts_shuffle_applications_once(spark):
    rows = apps(spark, [("1", 2018, 1, "A")])
    plan = movements.reapplicant_cohorts(rows, rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(cpf") == 1


def test_cutoff_scores(spark):
    nan, chosen, waits, missed = float("nan"), "Selecionado", "Lista de espera", "Não selecionado"
    scores = {
        "A": [(500.0, chosen), (500.0, chosen), (nan, chosen), (None, chosen), (600.0, waits), (500.0, missed), (nan, missed), (700.0, "Outra"), (550.0, missed)],
        "B": [(900.0, missed)],
        "C": [(None, chosen), (900.0, missed)],
    }
    rows = [(1, course, "Ampla", score, said) for course, given in scores.items() for score, said in given]
    batch = spark.createDataFrame(rows, "id_ies int, nome_curso string, modalidade_concorrencia string, nota_candidato double, situacao string")
    got = {r.curso: tuple(r)[3:] for r in scholarships.cutoff_scores(batch).collect()}
    assert got == {"a": (8, 3, 500.0, 2), "c": (2, 1, None, 0)}


def test_state_of_institutions(spark):
    rows = [(1, "SP"), (1, "RJ"), (1, "SP"), (2, "SP"), (2, "RJ"), (None, "SP")]
    found = yearbook.state_of_institutions(spark.createDataFrame(rows, "id_ies int, sigla_uf string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, "SP"), (2, "RJ")]
