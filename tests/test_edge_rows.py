"""A handful of hand-made rows whose results were worked out by hand.

All rows are made up for the test: ids with leading zeros, a masked id, NULL
keys, a leap-day birth, spelling variants of one course.
"""

import datetime as dt

import pytest

from tabulae.plans import admissions, ages, people
from tabulae.sources.tables import PROUNI_FIELDS, SISU_FIELDS, ddl

UPPER = "ANÁLISE E DESENVOLVIMENTO DE SISTEMAS"
MIXED = "Análise e Desenvolvimento de Sistemas"
PLAIN = "ANALISE E DESENVOLVIMENTO DE SISTEMAS"
CS = "CIÊNCIA DA COMPUTAÇÃO"
ADS = "analise e desenvolvimento de sistemas"
AS_OF = dt.date(2025, 2, 28)
D = dt.date


@pytest.fixture(scope="module")
def sisu(spark):
    rows = [
        (2019, 1, "UA", UPPER, "Ampla", "00000000100", "F", D(2000, 2, 29)),
        (2021, 1, "UA", UPPER, "Ampla", "00000000100", "F", D(2000, 2, 29)),
        (2018, 1, "UA", MIXED, "Ampla", "00000000200", "M", D(1995, 3, 1)),
        (2019, 2, "UB", PLAIN, "Ampla", "00000000300", "f", D(1990, 2, 28)),
        (2022, 2, "UB", UPPER, "Ampla", "XXX", "M", None),
        (2020, 3, None, CS, "Ampla", "00000000400", "F", None),
        (2020, 3, None, None, "Ampla", "00000000500", "M", D(2002, 12, 31)),
    ]
    return spark.createDataFrame(rows, ddl(SISU_FIELDS))


@pytest.fixture(scope="module")
def prouni(spark):
    def row(ano, id_ies, curso, cpf, birth):
        return (ano, "SP", 1, cpf, "F", 1, birth, False, id_ies, "Campus A", "São Paulo", curso, 1, 1, 1)

    rows = [
        row(2017, 1, MIXED, "000.000.001-00", D(2000, 2, 29)),
        row(2018, 1, MIXED, "000.000.002-00", D(1995, 3, 1)),
        row(2015, 2, MIXED, "000.000.003-00", D(1990, 2, 28)),
        row(2020, 2, MIXED, "000.000.003-00", D(1990, 2, 28)),
        row(2010, 2, MIXED, "***", D(1988, 7, 15)),
        row(2016, 3, CS, "000.000.004-00", None),
    ]
    return spark.createDataFrame(rows, ddl(PROUNI_FIELDS))


def test_applications_by_sex(sisu):
    assert sorted(r.ano for r in admissions.applications_by_sex(sisu).collect()) == [2019, 2020, 2021]


def test_search_case_sensitive_and_not(sisu):
    exact = {r.sigla_ies: r.cursos_analise for r in admissions.search_courses(sisu).collect()}
    assert exact == {"UA": [UPPER], "UB": [UPPER]}
    loose = {r.sigla_ies: r.cursos_analise for r in admissions.search_courses(sisu, case_sensitive=False).collect()}
    assert loose == {"UA": [UPPER, MIXED], "UB": [UPPER]}


def test_counts_and_mean_course_size(sisu):
    counts = {(r.sigla_ies, r.nome_curso): r.total_pessoas for r in admissions.applications_per_course(sisu).collect()}
    assert counts[("UA", UPPER)] == 2 and len(counts) == 6 and counts[(None, None)] == 1
    rows = admissions.mean_course_size(sisu).collect()
    assert [(r.sigla_ies, r.media_pessoas_por_curso) for r in rows][0] == ("UA", 1.5)
    assert {r.sigla_ies: r.media_pessoas_por_curso for r in rows} == {"UA": 1.5, "UB": 1.0, None: 1.0}


def test_later_applicants(sisu, prouni):
    rows = sorted(tuple(r) for r in people.later_applicants(sisu, prouni).collect())
    assert rows == [("", 2010, 2022), ("00000000100", 2017, 2021)]
    rows = [tuple(r) for r in people.later_applicants(sisu, prouni, drop_empty_keys=True).collect()]
    assert rows == [("00000000100", 2017, 2021)]


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_shares_and_people_per_course(sisu):
    assert _rows(admissions.female_share_by_institution(sisu)) == {("UA", 3, 2, 2 / 3), ("UB", 2, 0, 0.0), (None, 2, 1, 0.5)}
    by_sex = {(2018, "M", 1), (2019, "F", 2), (2020, "F", 1), (2020, "M", 1), (2021, "F", 1), (2022, "M", 1)}
    assert _rows(admissions.applications_by_sex_year(sisu)) == by_sex
    people_per_course = {(1, ADS, 3, 2), (2, ADS, 2, 1), (3, "ciencia da computacao", 1, 1), (3, None, 1, 1)}
    assert _rows(admissions.distinct_people_per_course(sisu)) == people_per_course
    per_person = _rows(admissions.applications_per_person(sisu))
    assert len(per_person) == 5 and ("00000000100", 2, 2, 1, 2019, 2021) in per_person


def test_people_and_spellings_across_sources(sisu, prouni):
    assert _rows(people.people_in_both_programs(sisu, prouni)) == {(ADS, 3, 2), ("ciencia da computacao", 1, 1)}
    # Every masked id is the one empty id: granted in 2010, applied in 2022.
    assert _rows(people.later_applicants_per_course(sisu, prouni)) == {(ADS, 2, 8.0), ("ciencia da computacao", 1, 4.0)}
    variants = {r.curso: (r.variantes, r.n_linhas) for r in people.course_name_variants(sisu, prouni).collect()}
    assert variants == {ADS: ([PLAIN, UPPER, MIXED], 10), "ciencia da computacao": ([CS], 2)}


@pytest.mark.parametrize("method,ads_1", [("months", 26.6), ("calendar", 26.0)])
def test_age_by_course(sisu, prouni, method, ads_1):
    result = ages.age_by_course(ages.stacked_sources(sisu, prouni, AS_OF, method))
    rows = [tuple(r) for r in result.collect()]
    assert rows == [
        (ADS, 2, 4, 35.25),
        (ADS, 1, 5, ads_1),
        (None, 3, 1, 22.0),
        ("ciencia da computacao", 3, 0, None),
    ]
