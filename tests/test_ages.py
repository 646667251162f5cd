"""Age rules against a brute-force Python statement of each rule."""

import calendar
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabulae.functions.ages import age_at_year_start, age_calendar, age_months

AS_OF = dt.date(2025, 2, 28)


def is_month_end(d):
    return d.day == calendar.monthrange(d.year, d.month)[1]


def months_rule(b, a):
    day = 0 if (a.day == b.day or (is_month_end(a) and is_month_end(b))) else a.day - b.day
    return (31 * (12 * (a.year - b.year) + a.month - b.month) + day) // 372


def calendar_rule(b, a):
    return a.year - b.year - (1 if (a.month, a.day) < (b.month, b.day) else 0)


def ages(spark, births, as_of=AS_OF):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(births)], "i int, b date")
    rows = df.select("i", age_months("b", as_of).alias("m"), age_calendar("b", as_of).alias("c")).orderBy("i")
    return [(r.m, r.c) for r in rows.collect()]


def test_leap_day_and_edges(spark):
    births = [dt.date(2000, 2, 29), dt.date(1995, 3, 1), dt.date(1990, 2, 28), dt.date(2025, 6, 1), None]
    assert ages(spark, births) == [(25, 24), (29, 29), (35, 35), (-1, -1), (None, None)]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.dates(dt.date(1900, 1, 1), dt.date(2030, 12, 31)), min_size=1, max_size=30),
       st.dates(dt.date(2000, 1, 1), dt.date(2030, 12, 31)))
def test_rules_match_brute_force(spark, births, as_of):
    assert ages(spark, births, as_of) == [(months_rule(b, as_of), calendar_rule(b, as_of)) for b in births]


def test_age_at_year_start(spark):
    df = spark.createDataFrame([(dt.date(2000, 1, 1), 2010), (dt.date(2000, 1, 2), 2010)], "b date, y smallint")
    assert [r.a for r in df.select(age_at_year_start("b", "y").alias("a")).collect()] == [10, 9]
