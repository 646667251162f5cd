"""Runnable streaming jobs: each reads raw tables of one folder as streams.

Each job takes ``(spark, folder)``, runs its streaming query until every
available input is processed, and returns the current result.  Outputs and
checkpoints go to new folders below the session's shared folder; calling the
library functions of :mod:`tabulae.streaming.jobs` with the same folders
again resumes from the checkpoint.  A micro-batch takes up to
:data:`tabulae.sources.tables.BATCH_BYTES` of the new files, however many they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulae.plans.jobs import REPORT_DATE
from tabulae.plans.ingest import APPLICATION_FILES, lines_of_kind
from tabulae.session import fresh_dir
from tabulae.sources import tables
from tabulae.streaming import jobs


def stream_applications_per_year(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = fresh_dir(spark, "applications_per_year"), fresh_dir(spark, "applications_per_year_ckpt")
    jobs.count_applications(tables.read_table_stream(spark, folder, "sisu_raw"), out, checkpoint)
    return jobs.current_counts(spark, out, checkpoint)


def stream_age_by_course(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = fresh_dir(spark, "age_by_course"), fresh_dir(spark, "age_by_course_ckpt")
    jobs.age_by_course(
        tables.read_table_stream(spark, folder, "sisu_raw"),
        tables.read_table_stream(spark, folder, "prouni_raw"),
        REPORT_DATE,
        out,
        checkpoint,
    )
    return jobs.current_age_by_course(spark, out, checkpoint)


def stream_upsert_corrections(spark: SparkSession, folder: str) -> DataFrame:
    out, unkeyed = fresh_dir(spark, "decisions"), fresh_dir(spark, "unkeyed_upserts")
    checkpoint = fresh_dir(spark, "corrections_ckpt")
    feed = tables.read_table_stream(spark, folder, "sisu_corrections")
    jobs.track_decisions(feed, out, unkeyed, checkpoint)
    return jobs.corrected_table(spark, tables.applications(spark, folder), out, unkeyed, checkpoint, feed.schema)


def stream_ingest_lines(spark: SparkSession, folder: str) -> DataFrame:
    table, quarantine = fresh_dir(spark, "applications"), fresh_dir(spark, "applications_quarantine")
    checkpoint = fresh_dir(spark, "ingest_ckpt")
    lines = lines_of_kind(tables.read_table_stream(spark, folder, "source_lines"), APPLICATION_FILES)
    jobs.ingest_lines(lines, APPLICATION_FILES, table, quarantine, checkpoint)
    return jobs.ingested(spark, APPLICATION_FILES, table, checkpoint)
