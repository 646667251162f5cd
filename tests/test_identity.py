"""Hand-worked rows for masked ids and settled people; ids and dates are made up for the test."""

import datetime as dt

from tabulae.operators.summaries import clear_mode
from tabulae.plans import identity
from tabulae.sources.tables import PROUNI_FIELDS, SISU_FIELDS, ddl

D = dt.date
BORN, OTHER = D(2000, 1, 2), D(1999, 9, 9)


def apps(spark, rows):
    """Applications given as (year, id, sex, birth date)."""
    return spark.createDataFrame([(ano, 1, "UA", "Direito", "Ampla", cpf, sexo, born) for ano, cpf, sexo, born in rows], ddl(SISU_FIELDS))


def grants(spark, rows):
    full = [(ano, "SP", 1, cpf, sexo, 1, born, False, 1, "A", "B", "Direito", 1, 1, 1) for ano, cpf, sexo, born in rows]
    return spark.createDataFrame(full, ddl(PROUNI_FIELDS))


def test_masked_ids_are_resolved_if_one_person_fits(spark):
    rows = [
        (2020, "111.222.333-44", "F", BORN),
        (2020, "11122299944", "f", BORN),
        (2020, "55522233344", "F", OTHER),
        (2020, "***.222.333-**", "f", BORN),
        (2021, "***222333**      ", "F", BORN),
        (2020, "111.222.***-44", "F", BORN),  # two people fit
        (2020, "***.222.333-**", "M", BORN),  # nobody of that sex
        (2020, "***********", "F", BORN),  # shows nothing
        (2020, "***.222.333-**", "F", None),
        (2020, None, "F", BORN),
    ]
    got = sorted(tuple(r) for r in identity.resolve_masked_ids(apps(spark, rows)).collect())
    assert [(m, s, n, c, cpf) for m, s, _, n, c, cpf in got] == [
        ("***222333**", "F", 2, 1, "11122233344"),
        ("***222333**", "M", 1, 0, None),
        ("111222***44", "F", 1, 2, None),
    ]


def test_registry_settles_people_and_sets_the_rest_aside(spark):
    sisu = apps(spark, [
        (2020, "11122233344", "F", BORN),
        (2020, "11122233344", "F", BORN),  # a repeated row
        (2021, "111.222.333-44", "F", OTHER),
        (2022, "111.222.333-44", "M", BORN),
        (2020, "99922233344", "F", BORN),
        (2021, "99922233344", "M", None),  # no sex has most records
        (2020, "XXX", "F", BORN),
        (2020, "***.222.333-**", "F", D(1980, 1, 1)),
    ])
    prouni = grants(spark, [(2015, "111.***.***-44", "f", BORN)])
    attributed = identity.attribute_records(sisu, prouni).persist()
    people = {r.cpf: tuple(r)[1:] for r in identity.person_registry(attributed).collect()}
    assert people == {
        "11122233344": ("F", BORN, 2, 4, 1, [2020, 2021, 2022], [2015]),
        "99922233344": (None, BORN, 1, 2, 0, [2020, 2021], []),
    }
    assert attributed.count() == 8 and attributed.filter("pessoa IS NULL").count() == 2
    attributed.unpersist()


def test_votes_are_counted_only_where_records_disagree(spark, monkeypatch):
    counted = []
    clear = identity.summaries.clear_mode
    monkeypatch.setattr(identity.summaries, "clear_mode", lambda df, *rest: counted.append(df) or clear(df, *rest))
    sisu = apps(spark, [
        (2020, "11122233344", "F", BORN),
        (2021, "111.222.333-44", "f", BORN),
        (2020, "55522233344", "F", None),
        (2020, "99922233344", "F", BORN),
        (2021, "99922233344", "F", OTHER),
        (2022, " 999 222 333/44", None, OTHER),
    ])
    found = identity.person_registry(identity.attribute_records(sisu, grants(spark, [])))
    assert sorted((r.cpf, r.sexo, r.data_nascimento, r.n_nascimentos, r.n_registros) for r in found.collect()) == [
        ("11122233344", "F", BORN, 1, 2),
        ("55522233344", "F", None, 0, 1),
        ("99922233344", "F", OTHER, 2, 3),
    ]
    assert [{r.cpf for r in df.collect()} for df in counted] == [{"99922233344"}] * 2


def test_clear_mode(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("a", None), ("b", 1), ("b", 2), ("b", None), ("c", None)], "k string, v int")
    assert sorted(tuple(r) for r in clear_mode(df, ["k"], "v", "n").collect()) == [("a", 1, 2), ("b", None, 2)]
