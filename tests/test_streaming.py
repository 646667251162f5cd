"""Streaming jobs stopped and restarted give the batch result, nothing twice."""

import os
from pyspark.sql import functions as F

from tabulae.plans import ingest
from tabulae.session import fresh_dir
from tabulae.streaming import jobs

HEADER = "ano,id_ies,sigla_ies,nome_curso,modalidade_concorrencia,cpf,sexo,data_nascimento"


def test_ingestion_resumes_without_repeats(spark):
    landing, table = fresh_dir(spark, "landing"), fresh_dir(spark, "table")
    quarantine, checkpoint = fresh_dir(spark, "quarantine"), fresh_dir(spark, "ckpt")
    schema = "file_name string, line_no bigint, line string"

    def deliver(name, data_lines):
        rows = [(name, 1, HEADER)] + [(name, i + 2, line) for i, line in enumerate(data_lines)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        jobs.ingest_lines(stream, "sisu", table, quarantine, checkpoint)

    # Made-up application lines; one has too few fields.
    deliver("sisu_1.csv", ["2019,1,UA,Direito,Ampla,001,F,2000-01-01", "2019,1,UA,Direito"])
    run()
    deliver("sisu_2.csv", ["2020,2,UB,Letras,Ampla,002,M,2001-01-01"])
    run()
    run()
    got = jobs.ingested(spark, "sisu", table, checkpoint)
    assert sorted((r.file_name, r.line_no) for r in got.collect()) == [("sisu_1.csv", 2), ("sisu_2.csv", 2)]


def test_running_counts_equal_batch(spark):
    landing = fresh_dir(spark, "landing")
    out, checkpoint = fresh_dir(spark, "counts"), fresh_dir(spark, "ckpt")
    schema = "ano smallint, id_ies int"
    batches = [[(2019, 1), (2019, 1), (2020, 2)], [(2019, 1), (2021, None)], [(2020, 2)]]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        jobs.count_applications(stream, out, checkpoint)
    got = {(r.ano, r.id_ies): r.total for r in jobs.current_counts(spark, out, checkpoint).collect()}
    assert got == {(2019, 1): 3, (2020, 2): 2, (2021, None): 1}


def test_processed_files_are_recorded(spark):
    from tabulae.streaming.batches import processed_files

    landing, table = fresh_dir(spark, "landing"), fresh_dir(spark, "table")
    quarantine, checkpoint = fresh_dir(spark, "quarantine"), fresh_dir(spark, "ckpt")
    schema = "file_name string, line_no bigint, line string"
    for name in ("sisu_1.csv", "sisu_2.csv"):
        # Made-up header-only file: it adds no rows but still counts as processed.
        spark.createDataFrame([(name, 1, HEADER)], schema).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        jobs.ingest_lines(stream, "sisu", table, quarantine, checkpoint)
    files = processed_files(spark, checkpoint).collect()
    assert len(files) == 2 and len({r.path for r in files}) == 2
    assert jobs.ingested(spark, "sisu", table, checkpoint).count() == 0


def test_batches_stay_after_their_commit_files_are_gone(spark):
    landing, out, checkpoint = (fresh_dir(spark, name) for name in ("landing", "counts", "ckpt"))
    schema = "ano smallint, id_ies int"
    for k in range(10):
        spark.createDataFrame([(2019, k)], schema).coalesce(1).write.mode("append").parquet(landing)
    spark.conf.set("spark.sql.streaming.minBatchesToRetain", 3)
    try:
        jobs.count_applications(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing), out, checkpoint)
    finally:
        spark.conf.unset("spark.sql.streaming.minBatchesToRetain")
    assert sorted(r.id_ies for r in jobs.current_counts(spark, out, checkpoint).collect()) == list(range(10))


def test_finished_batches_are_folded_into_a_base(spark):
    from tabulae.streaming.batches import BATCH_COLUMN, _base, last_committed, read_current, update_writer

    landing, out, checkpoint = (fresh_dir(spark, name) for name in ("landing", "counts", "ckpt"))
    want = {}
    for k in range(12):
        spark.createDataFrame([(k % 3,), (None,)], "g int").coalesce(1).write.mode("append").parquet(landing)
        want[k % 3] = want.get(k % 3, 0) + 1
    want[None] = 12
    write = update_writer(out, ["g"], beside=3)
    stream = spark.readStream.schema("g int").option("maxFilesPerTrigger", 1).parquet(landing)
    query = stream.groupBy("g").count().writeStream.outputMode("update").foreachBatch(write)
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()

    current = read_current(spark, out, checkpoint, ["g"], "g int, count bigint")
    assert {r.g: r["count"] for r in current.collect()} == want
    base, covered = _base(spark, out)
    last = last_committed(spark, checkpoint)
    assert last - 4 <= covered < last and base.read().count() <= 4
    batches = [f for f in current.inputFiles() if f"{BATCH_COLUMN}=" in f]
    assert all(f"{BATCH_COLUMN}={b}/" not in f for f in batches for b in range(covered + 1))
    # A batch that is written again finds the base done and changes nothing.
    versions = base.versions()
    again = spark.read.parquet(f"{out}/{BATCH_COLUMN}={covered + 1}")
    write(spark.createDataFrame(again.collect(), again.schema), covered + 1)
    assert base.versions() == versions
    assert {r.g: r["count"] for r in read_current(spark, out, checkpoint, ["g"], "g int, count bigint").collect()} == want


def test_many_small_files_share_a_batch(spark):
    from tabulae.sources import tables
    from tabulae.streaming.batches import last_committed

    folder, out, checkpoint = (fresh_dir(spark, name) for name in ("tables", "counts", "ckpt"))
    schema = "ano smallint, id_ies int"
    for k in range(5):
        spark.createDataFrame([(2019, k)], schema).coalesce(1).write.mode("append").parquet(f"{folder}/sisu_raw.parquet")
    jobs.count_applications(tables.read_table_stream(spark, folder, "sisu_raw"), out, checkpoint)
    assert last_committed(spark, checkpoint) == 0
    # A stream that may hold less at once gives the same counts in more batches.
    small, small_checkpoint = fresh_dir(spark, "counts"), fresh_dir(spark, "ckpt")
    jobs.count_applications(tables.read_table_stream(spark, folder, "sisu_raw", 1), small, small_checkpoint)
    assert last_committed(spark, small_checkpoint) == 4
    results = [jobs.current_counts(spark, *where).collect() for where in ((out, checkpoint), (small, small_checkpoint))]
    assert sorted(results[0]) == sorted(results[1]) and len(results[0]) == 5


def test_running_counts_keep_their_state_in_few_parts(spark):
    landing, out, checkpoint = (fresh_dir(spark, name) for name in ("landing", "counts", "ckpt"))
    schema = "ano smallint, id_ies int"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        for _ in range(2):
            spark.createDataFrame([(2019, k) for k in range(50)], schema).coalesce(1).write.mode("append").parquet(landing)
            jobs.count_applications(spark.readStream.schema(schema).parquet(landing), out, checkpoint)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [name for name in os.listdir(f"{checkpoint}/state/0") if name.isdigit()]
    assert len(parts) == jobs.FEW_STATE_PARTS
    assert {r.total for r in jobs.current_counts(spark, out, checkpoint).collect()} == {2}
