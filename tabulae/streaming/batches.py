"""Exactly-once micro-batch outputs for Structured Streaming jobs.

Every streaming job here writes each micro-batch with ``foreachBatch`` into
its own folder ``<out>/batch=<id>``, replacing that folder if it exists.  If
the job stops in the middle of a batch, Spark replays the same batch id with
the same input on restart (its offset log is written first), and the replay
replaces whatever the interrupted attempt left.

Readers take the batches up to the last one in the checkpoint's commit log: a
batch counts once Spark has recorded it as done, so an interrupted batch is never
read, and no batch is read twice.

Running results are written as updates: each batch holds the groups that it changed.
From time to time the finished batches are folded into a base, a versioned table
tagged with the last batch it covers.  Readers take the latest base and the few
batches after it, so reading costs what the result is large, not its history.  The
base switches when its commit file appears; a batch replayed after that finds it done.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabulae.sources.snapshots import VersionedTable

BATCH_COLUMN = "batch"
# Finished batches that may lie beside the base before they are folded into it.
BATCHES_BESIDE_BASE = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def last_committed(spark: SparkSession, checkpoint: str) -> int | None:
    """The highest batch id the streaming query recorded as done; all lower ones are done too.

    Spark keeps only the latest commit files, so they are no list of all batches.
    """
    fs, commits = _fs(spark, f"{checkpoint.rstrip('/')}/commits")
    if not fs.exists(commits):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(commits)]
    return max((int(name) for name in names if name.isdigit()), default=None)


def batch_writer(outputs: Callable[[DataFrame], dict[str, DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each named output to ``<path>/batch=<id>``.

    ``outputs`` maps one micro-batch to ``{folder: DataFrame}``.  The batch is
    cached while it feeds several outputs, so its input is read once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        frames = outputs(batch)
        if len(frames) > 1:
            batch.persist()
        try:
            for path, frame in frames.items():
                frame.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
        finally:
            if len(frames) > 1:
                batch.unpersist()

    return write


def read_committed(spark: SparkSession, path: str, checkpoint: str, schema: str) -> DataFrame:
    """Rows of the committed batches of one output, with their ``batch`` id."""
    last = last_committed(spark, checkpoint)
    fs, root = _fs(spark, path)
    if last is None or not fs.exists(root):
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} int")
    return spark.read.schema(f"{schema}, {BATCH_COLUMN} int").parquet(path).filter(F.col(BATCH_COLUMN) <= last)


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For update-mode outputs: the row of the latest batch per key (NULL keys included)."""
    values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    last = F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(c) for c in values])).alias("_last")
    return rows.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])


def _base(spark: SparkSession, path: str) -> tuple[VersionedTable, int]:
    """The base of an update-mode output and the last batch it covers, -1 if there is none yet."""
    base = VersionedTable(spark, f"{path.rstrip('/')}-base")
    version = base.latest_version()
    return base, -1 if version is None else int(base.commit_info(version)["tag"])


def _result_upto(spark: SparkSession, path: str, last: int, keys: Sequence[str], schema: str) -> DataFrame:
    """The current row of each key after batch ``last``."""
    base, covered = _base(spark, path)
    fs, _ = _fs(spark, path)
    folders = [f"{path.rstrip('/')}/{BATCH_COLUMN}={batch}" for batch in range(covered + 1, last + 1)]
    folders = [folder for folder in folders if fs.exists(_fs(spark, folder)[1])]
    rows = spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} int")
    if folders:
        rows = spark.read.schema(rows.schema).option("basePath", path).parquet(*folders)
    if covered >= 0:
        rows = rows.unionByName(base.read().withColumn(BATCH_COLUMN, F.lit(covered)))
    return latest_per_key(rows, keys)


def update_writer(path: str, keys: Sequence[str], beside: int = BATCHES_BESIDE_BASE) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for update-mode results with one row per ``keys``.

    Once more than ``beside`` finished batches lie beside the base, they become part of it.
    All batches before the one being written are finished.
    """
    write = batch_writer(lambda batch: {path: batch})

    def write_and_fold(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        spark = batch.sparkSession
        base, covered = _base(spark, path)
        if batch_id - 1 - covered > beside:
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema.fields)
            base.write(_result_upto(spark, path, batch_id - 1, keys, schema).select(*batch.columns), tag=str(batch_id - 1))

    return write_and_fold


def read_current(spark: SparkSession, path: str, checkpoint: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current row of each key of an update-mode output, from its committed batches."""
    last = last_committed(spark, checkpoint)
    return _result_upto(spark, path, -1 if last is None else last, keys, schema)


def run(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an available-now query to finish and raise its error, if any."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def processed_files(spark: SparkSession, checkpoint: str, source: int = 0) -> DataFrame:
    """Files a file-stream query has finished: those of its committed batches.

    The query's source log (``<checkpoint>/sources/<n>``) records every file
    with the batch that took it; a file counts as done once that batch is in
    the commit log.  Returns ``path`` and ``batch``.
    """
    last = last_committed(spark, checkpoint)
    if last is None:
        return spark.createDataFrame([], "path string, batch bigint")
    log = spark.read.text(f"{checkpoint.rstrip('/')}/sources/{source}/*")
    entries = log.filter(F.col("value").startswith("{")).select(
        F.from_json("value", "path string, batchId bigint").alias("e")
    )
    return (
        entries.select(F.col("e.path").alias("path"), F.col("e.batchId").alias("batch"))
        .filter(F.col("batch") <= last)
        .distinct()
    )
