"""Edits and comparisons shuffle the rows they concern, not the whole table; all rows are made up for the test."""

from collections import Counter

from pyspark.sql import functions as F

from tabulae.operators import changes
from tabulae.plans.admissions import applications_per_person
from tabulae.plans.history import application_history
from tabulae.plans.identity import attribute_records
from tabulae.plans.yearbook import admissions_yearbook
from tabulae.sources.tables import PROUNI_FIELDS, SISU_FIELDS, ddl

FEED = "change_id bigint, changed_at timestamp, op string, " + ddl(SISU_FIELDS)


def shuffled_rows(spark, df, holding=""):
    """The most rows that any shuffle of a query passed on, or any with the column ``holding``."""
    df.collect()
    found, todo = [0], [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
        elif "QueryStage" in node.nodeName():
            todo.append(node.plan())
        if node.nodeName() == "Exchange" and holding in node.output().mkString(" "):
            found.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = node.children()
        todo.extend(children.apply(i) for i in range(children.size()))
    return max(found)


def applications(spark, n):
    return spark.range(n).selectExpr(
        "CAST(2020 AS smallint) AS ano", "CAST(id % 9 AS int) AS id_ies", "'UA' AS sigla_ies", "'Direito' AS nome_curso",
        "'Ampla' AS modalidade_concorrencia", "IF(id % 100 = 7, NULL, CAST(id AS string)) AS cpf", "'F' AS sexo", "DATE'2000-01-01' AS data_nascimento",
    )


def feed(spark, n):
    return spark.range(n).selectExpr(
        "id AS change_id", "TIMESTAMP'2023-01-01' AS changed_at", "IF(id % 2 = 0, 'upsert', 'delete') AS op", "CAST(2020 AS smallint) AS ano",
        "CAST(id % 9 AS int) AS id_ies", "'UA' AS sigla_ies", "'Direito' AS nome_curso", "'Cota' AS modalidade_concorrencia",
        "CAST(id AS string) AS cpf", "'F' AS sexo", "DATE'2000-01-01' AS data_nascimento",
    )


def test_keys_of_other_types_are_found(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    decided = spark.createDataFrame([(1, "x", "upsert"), (1 << 40, "y", "delete")], "k bigint, v string, op string")
    assert Counter(map(tuple, changes.upsert(target, decided, ["k"]).collect())) == Counter([(1, "x"), (2, "b"), (None, "c")])


def test_repeats_are_found_without_shuffling_whole_rows(spark):
    rows = applications(spark, 3000)
    twice = rows.union(rows.filter("id_ies = 3 OR cpf IS NULL"))
    want = Counter({r: n for r, n in Counter(map(tuple, twice.collect())).items() if n > 1})
    assert Counter({tuple(r)[:-1]: r.n for r in changes.repeated_rows(twice).collect()}) == want
    assert Counter(map(tuple, changes.distinct_rows(twice).collect())) == Counter(set(map(tuple, twice.collect())))


def test_records_are_told_apart_without_shuffling_whole_rows(spark):
    once = applications(spark, 3000)
    masked = once.filter("cpf LIKE '%5'").withColumn("cpf", F.concat(F.lit("*"), "cpf"))
    rows = once.union(masked).union(once.filter("cpf = '12' OR cpf IS NULL")).union(masked.filter("cpf = '*15'"))
    result = attribute_records(rows, spark.createDataFrame([], ddl(PROUNI_FIELDS)))
    assert shuffled_rows(spark, result, "modalidade_concorrencia") < 100
    columns = ["ano", "id_ies", "cpf", "sexo", "data_nascimento"]
    assert Counter(map(tuple, result.select(columns).collect())) == Counter(map(tuple, rows.distinct().select(columns).collect()))


def test_history_shuffles_only_what_may_change(spark):
    held = application_history(applications(spark, 20000).filter("cpf IS NOT NULL"), feed(spark, 7))
    hashes_aside = held.filter("desde IS NOT NULL OR ate IS NOT NULL")
    assert shuffled_rows(spark, hashes_aside) < 100
    assert Counter((r.desde is None, r.ate is None) for r in held.collect()) == {(True, True): 19793, (True, False): 7, (False, True): 4}


def test_a_person_is_counted_without_repeating_rows(spark):
    result = applications_per_person(applications(spark, 1000).withColumn("cpf", F.expr("CAST(id_ies % 2 AS string)")))
    assert shuffled_rows(spark, result) < 1000
    assert {tuple(r) for r in result.collect()} == {("0", 556, 1, 5, 2020, 2020), ("1", 444, 1, 4, 2020, 2020)}


def test_someone_with_very_many_cells_counts_once_in_each_subtotal(spark):
    years = spark.range(3000).selectExpr("CAST(id AS smallint) AS ano", "1 AS id_ies", "IF(id % 2 = 0, 'f', NULL) AS sexo", "'1' AS cpf")
    grants = spark.createDataFrame([(2020, "SP", 1, "F", "1")], "ano smallint, sigla_uf string, id_ies int, sexo string, cpf string")
    book = admissions_yearbook(years, grants)
    assert book.agg(F.min("pessoas"), F.max("pessoas"), F.max("registros")).first()[:] == (1, 1, 3001)
    whole = book.filter("todos_programa AND todos_ano AND todos_uf AND NOT todos_sexo")
    assert {(r.sexo, r.registros, r.pessoas) for r in whole.collect()} == {("F", 1501, 1), (None, 1500, 1)}
