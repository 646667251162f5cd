"""The history of the applications table; all rows and changes are made up for the test."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabulae.plans import history
from tabulae.sources.tables import SISU_FIELDS, ddl

FEED = "change_id bigint, changed_at timestamp, op string, " + ddl(SISU_FIELDS)


def day(n):
    return dt.datetime(2023, 1, n)


def row(cpf, sexo="F", ano=2020):
    return (ano, 1, "UA", "Direito", "Ampla", cpf, sexo, None)


def periods(spark, sisu, feed):
    result = history.application_history(spark.createDataFrame(sisu, ddl(SISU_FIELDS)), spark.createDataFrame(feed, FEED))
    return Counter((r.cpf, r.sexo, r.desde and r.desde.day, r.ate and r.ate.day) for r in result.collect())


def test_periods_worked_out_by_hand(spark):
    sisu = [row("1"), row("1"), row("2"), row("3"), row("3", "M"), row(None), row("6")]
    feed = [
        (1, day(5), "upsert", *row("2")),  # repeats what is there
        (2, day(7), "upsert", *row("2", "M")),
        (2, day(7), "upsert", *row("2", "M")),  # resent
        (3, day(9), "upsert", *row("2")),  # comes back
        (4, day(3), "delete", *row("3")),
        (6, day(4), "upsert", *row("4", "M")),
        (5, day(4), "upsert", *row("4", "F")),  # same moment, smaller id: never seen
        (7, day(6), "delete", *row("4")),
        (8, day(8), "upsert", *row(None)),  # no full key: there already
        (9, day(8), "upsert", *row(None, "M")),
        (10, day(2), "upsert", *row(None, "M")),
        (11, day(9), "delete", *row(None, "M")),
    ]
    assert periods(spark, sisu, feed) == Counter(
        {
            ("1", "F", None, None): 1,
            ("2", "F", None, 7): 1,
            ("2", "M", 7, 9): 1,
            ("2", "F", 9, None): 1,
            ("3", "F", None, 3): 1,
            ("3", "M", None, 3): 1,
            ("4", "M", 4, 6): 1,
            (None, "F", None, None): 1,
            (None, "M", 2, None): 1,
            ("6", "F", None, None): 1,
        }
    )


def test_empty_tables(spark):
    assert periods(spark, [], []) == Counter()
    assert periods(spark, [row("1")], []) == Counter({("1", "F", None, None): 1})
