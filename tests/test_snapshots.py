"""Versioned Parquet tables: old versions stay, schema changes need asking."""

import pytest

from tabulae.session import fresh_dir
from tabulae.sources.snapshots import SchemaMismatchError, VersionedTable


def test_versions_and_schema_guard(spark):
    table = VersionedTable(spark, fresh_dir(spark, "versions"))
    first = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    assert table.write(first) == 0
    assert table.write(first) == 1
    wider = first.withColumn("w", first.k + 1)
    with pytest.raises(SchemaMismatchError):
        table.write(wider)
    assert table.versions() == [0, 1]
    assert table.write(wider, replace_schema=True) == 2
    assert table.read(0).columns == ["k", "v"] and table.read(0).count() == 2
    assert table.read().columns == ["k", "v", "w"]
    history = [tuple(r) for r in table.history().collect()]
    assert history == [(0, 2, ["k", "v"]), (1, 2, ["k", "v"]), (2, 2, ["k", "v", "w"])]


def test_interrupted_write_is_not_listed(spark):
    path = fresh_dir(spark, "versions")
    table = VersionedTable(spark, path)
    df = spark.createDataFrame([(1,)], "k int")
    table.write(df)
    # A version folder without its commit file, as a stopped write leaves it.
    df.write.parquet(f"{path}/v=00000001")
    assert table.versions() == [0]
    assert table.write(df) == 2
    assert table.versions() == [0, 2]


def test_materialize_and_stage(spark):
    from tabulae.sources.snapshots import materialize, stage

    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    name = "t_" + fresh_dir(spark, "x").rsplit("-", 1)[1]
    saved = materialize(df, name, fresh_dir(spark, "catalog_table"))
    assert sorted(r.k for r in saved.collect()) == [1, 2]
    stage(df.filter("k > 1"), "staged_rows", keep=True)
    assert spark.sql("SELECT count(*) AS n FROM staged_rows").collect()[0].n == 1


def test_partitioned_version_keeps_schema_and_prunes(spark):
    table = VersionedTable(spark, fresh_dir(spark, "versions"))
    df = spark.createDataFrame([(2019, "007", 1.5), (2020, "008", None), (None, "009", 2.0)],
                               "ano smallint, cpf string, nota double")
    table.write(df, partition_by=["ano", "cpf"], compact=True)
    back = table.read()
    assert back.dtypes == df.dtypes
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    plan = back.filter("ano = 2019")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano" in plan


def test_a_changed_row_rewrites_one_part(spark):
    path = fresh_dir(spark, "parts")
    table = VersionedTable(spark, path)
    rows = spark.range(500).selectExpr("id AS k", "CAST(id % 7 AS string) AS v", "IF(id % 50 = 0, NULL, id) AS n")
    table.write(rows, keys=["k", "n"], parts=16)
    one = spark.createDataFrame([(3, 3)], "k int, n int")
    (part,) = table.parts_with(one)
    held = table.read(parts=[part])
    assert held.filter("k = 3").count() == 1 and held.count() < 100
    table.rewrite(held.selectExpr("k", "IF(k = 3, 'new', v) AS v", "n"), [part])
    files = spark.read.option("recursiveFileLookup", True).parquet(f"{path}/v=00000001")
    assert files.count() == held.count()  # nothing else was written
    assert sorted(map(tuple, table.read(0).collect())) == sorted(map(tuple, rows.collect()))
    assert table.read().filter("v = 'new'").count() == 1 and table.read().count() == 500
    assert table.changed_parts(0, 1) == [part]
    assert [r.n_rows for r in table.history().collect()] == [500, 500]


def test_parts_can_empty_and_strays_are_refused(spark):
    table = VersionedTable(spark, fresh_dir(spark, "parts"))
    rows = spark.range(40).selectExpr("id AS k")
    table.write(rows, keys=["k"], parts=4)
    first = table.read(parts=[0])
    with pytest.raises(ValueError, match="not to be rewritten"):
        table.rewrite(first, [1])
    assert table.versions() == [0]
    table.rewrite(first.filter("false"), [0])
    assert table.read().count() == 40 - first.count() and table.read(parts=[0]).count() == 0
    table.rewrite(table.read(0, parts=[0]), [0])
    assert table.read().count() == 40
    table.rewrite(table.read().filter("false"), range(4))
    assert table.read().count() == 0 and table.read().columns == ["k"]
    with pytest.raises(SchemaMismatchError):
        table.rewrite(rows.selectExpr("k", "1 AS x"), [0])
