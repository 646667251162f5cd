"""Laws the results must obey, checked on the table copy with odd rows."""

from pyspark.sql import functions as F

from tabulae.plans import admissions, cleaning, people
from tabulae.sources import tables


def test_sex_filter_is_a_partition_of_the_input(spark, odd):
    apps = tables.applications(spark, odd)
    kept = admissions.applications_by_sex(apps).count()
    other = apps.filter((F.col("sexo") != "F") | F.col("sexo").isNull()).count()
    assert kept + other == apps.count()


def test_counts_sum_to_input(spark, odd):
    apps = tables.applications(spark, odd)
    n = apps.count()
    for df, col in [
        (admissions.applications_per_course(apps), "total_pessoas"),
        (admissions.applications_per_course_normalized(apps), "total_pessoas"),
        (admissions.applications_per_institution_year(apps), "total_pessoas"),
    ]:
        assert df.agg(F.sum(col)).collect()[0][0] == n
        assert df.agg(F.min(col)).collect()[0][0] >= 1


def test_exact_search_is_within_case_insensitive_search(spark, odd):
    apps = tables.applications(spark, odd)
    exact = {r.sigla_ies: set(r.cursos_analise) for r in admissions.search_courses(apps).collect()}
    loose = {r.sigla_ies: set(r.cursos_analise) for r in admissions.search_courses(apps, case_sensitive=False).collect()}
    assert all(names <= loose[sigla] for sigla, names in exact.items())


def test_cleaning_is_idempotent(spark, odd):
    once = cleaning.clean_scholarships(tables.scholarships(spark, odd))
    twice = cleaning.clean_scholarships(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_nonempty_linkage_drops_only_the_empty_id(spark, odd):
    apps, grants = tables.applications(spark, odd), tables.scholarships(spark, odd)
    full = {tuple(r) for r in people.later_applicants(apps, grants).collect()}
    nonempty = {tuple(r) for r in people.later_applicants(apps, grants, drop_empty_keys=True).collect()}
    assert nonempty == {r for r in full if r[0] != ""}
