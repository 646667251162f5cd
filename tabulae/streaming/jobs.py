"""Streaming versions of the batch jobs.

Each function takes streaming DataFrames (``spark.readStream...``), starts a
query that processes everything available (``availableNow``; a scheduled
trigger works the same way), and returns a reader for the current result.
State lives in the checkpoint folder, so the same call restarted with the
same folders resumes where the previous run stopped.

* Running aggregates (:func:`count_applications`, :func:`age_by_course`)
  keep per-group state in the state store and emit only groups that changed
  (update mode); the current result is the latest row per group, and finished
  batches are folded into a base as they pile up.
* The change feed (:func:`track_decisions`) keeps, per application key, the
  greatest ``(changed_at, change_id)`` message seen: a ``max`` is unaffected
  by arrival order and by resent copies, so a late older change never
  overrides a newer one.  Applying the decisions is a batch step
  (:func:`corrected_table`), the same upsert the batch job runs.
* Ingestion (:func:`ingest_lines`) parses each micro-batch of CSV lines and
  appends valid rows to the table and invalid ones to a quarantine.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.operators import changes
from tabulae.plans import ages, corrections, ingest
from tabulae.sources.tables import APPLICATION_KEY, SISU_COLUMNS
from tabulae.streaming.batches import batch_writer, read_committed, read_current, run, update_writer

_PARTITIONS = "spark.sql.shuffle.partitions"


# State is kept in as many parts as the session has shuffle partitions, and every batch opens and saves each
# part.  Running sums by course, institution or year have few groups, so they are kept in no more than this.
FEW_STATE_PARTS = 8


@contextmanager
def _shuffle_partitions(spark: SparkSession, most: int | None) -> Iterator[None]:
    """Lower the session's shuffle partitions to ``most`` for a while, if given."""
    before = spark.conf.get(_PARTITIONS)
    if most is not None and most < int(before):
        spark.conf.set(_PARTITIONS, most)
    try:
        yield
    finally:
        spark.conf.set(_PARTITIONS, before)


def _start(stream: DataFrame, mode: str, writer, checkpoint: str, state_parts: int | None = None):
    """Start a query; one that resumes keeps the number of state parts that its checkpoint has."""
    query = stream.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    with _shuffle_partitions(stream.sparkSession, state_parts):  # the query takes its settings as it starts
        return query.trigger(availableNow=True).start()


# --- running counts -------------------------------------------------------------------------


def count_applications(applications: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the number of applications per (year, institution) current."""
    counts = applications.groupBy("ano", "id_ies").agg(F.count(F.lit(1)).alias("total"))
    run(_start(counts, "update", update_writer(out, ["ano", "id_ies"]), checkpoint, FEW_STATE_PARTS))


def current_counts(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    return read_current(spark, out, checkpoint, ["ano", "id_ies"], "ano smallint, id_ies int, total bigint")


# --- age statistics ---------------------------------------------------------------------------


def age_by_course(
    applications: DataFrame, scholarships: DataFrame, as_of: dt.date, out: str, checkpoint: str
) -> None:
    """Keep the count and sum of ages per (course, institution) of both streams current."""
    stacked = ages.stacked_sources(applications, scholarships, as_of)
    sums = stacked.groupBy("curso", "id_ies").agg(
        F.count("idade").alias("total_pessoas"), F.sum("idade").alias("soma_idade")
    )
    run(_start(sums, "update", update_writer(out, ["curso", "id_ies"]), checkpoint, FEW_STATE_PARTS))


def current_age_by_course(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    schema = "curso string, id_ies int, total_pessoas bigint, soma_idade bigint"
    current = read_current(spark, out, checkpoint, ["curso", "id_ies"], schema)
    mean = F.when(F.col("total_pessoas") > 0, F.round(F.col("soma_idade") / F.col("total_pessoas"), 2))
    result = current.select("curso", "id_ies", "total_pessoas", mean.alias("media_idade"))
    return result.orderBy(F.col("media_idade").desc_nulls_last(), "curso", "id_ies")


# --- change feed ----------------------------------------------------------------------------


def track_decisions(feed: DataFrame, out: str, unkeyed_out: str, checkpoint: str) -> None:
    """Keep the deciding message per application key; collect upserts without a full key.

    Upserts whose key has a NULL part can never be matched; they are kept once
    per message id (state holds only those ids).
    """
    keyed = feed.filter(~changes.any_null(APPLICATION_KEY))
    payload = [c for c in feed.columns if c not in APPLICATION_KEY and c not in corrections.CHANGE_ORDER]
    winner = F.max(F.struct(*[F.col(c) for c in [*corrections.CHANGE_ORDER, *payload]])).alias("_win")
    decided = keyed.groupBy(*APPLICATION_KEY).agg(winner)
    run(_start(decided, "update", update_writer(out, APPLICATION_KEY), f"{checkpoint}/decisions"))

    unkeyed = (
        feed.filter(changes.any_null(APPLICATION_KEY) & (F.col("op") == "upsert"))
        .dropDuplicates(["change_id"])
    )
    run(_start(unkeyed, "append", batch_writer(lambda b: {unkeyed_out: b}), f"{checkpoint}/unkeyed"))


def corrected_table(spark: SparkSession, target: DataFrame, out: str, unkeyed_out: str, checkpoint: str,
                    feed_schema) -> DataFrame:
    """The target table with every committed decision applied."""
    win_fields = [f for f in feed_schema.fields if f.name not in APPLICATION_KEY]
    order = {c: i for i, c in enumerate(corrections.CHANGE_ORDER)}
    win_fields.sort(key=lambda f: order.get(f.name, len(order)))
    win_type = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in win_fields)
    key_ddl = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in feed_schema.fields if f.name in APPLICATION_KEY
    )
    current = read_current(spark, out, f"{checkpoint}/decisions", APPLICATION_KEY, f"{key_ddl}, _win struct<{win_type}>")
    decided = current.select(*APPLICATION_KEY, *[F.col(f"_win.{f.name}").alias(f.name) for f in win_fields])
    applied = changes.upsert(target.select(*SISU_COLUMNS), decided, APPLICATION_KEY)
    feed_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in feed_schema.fields)
    unkeyed = read_committed(spark, unkeyed_out, f"{checkpoint}/unkeyed", feed_ddl)
    return applied.unionByName(unkeyed.select(*SISU_COLUMNS))


# --- ingestion ------------------------------------------------------------------------------


def ingest_lines(lines: DataFrame, kind: str, table: str, quarantine: str, checkpoint: str) -> None:
    """Parse each micro-batch of CSV lines once; valid rows to ``table``, the rest to ``quarantine``."""
    _, columns = ingest.KINDS[kind]
    write = batch_writer(
        lambda parsed: {
            table: parsed.filter(F.col("valid")).select("file_name", "line_no", *columns),
            quarantine: ingest.invalid_lines(parsed),
        }
    )
    run(_start(lines, "append", lambda batch, batch_id: write(ingest.parse_kind(batch, kind), batch_id), checkpoint))


def ingested(spark: SparkSession, kind: str, table: str, checkpoint: str) -> DataFrame:
    """The rows ingested by committed batches, one per valid data line."""
    fields, columns = ingest.KINDS[kind]
    ddl = ", ".join(f"{f.name} {f.type}" for f in fields)
    rows = read_committed(spark, table, checkpoint, f"file_name string, line_no bigint, {ddl}")
    return rows.select("file_name", "line_no", *columns)
