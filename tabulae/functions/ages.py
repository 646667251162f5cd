"""Age of a person at a date, by the two rules the admission data uses.

* The month rule takes Spark's ``months_between`` (whole months plus the day
  difference over 31, zero when the days are equal or both are month ends)
  and keeps the whole twelve-month periods.
* The calendar rule counts completed birthdays: the year difference, minus
  one when the anniversary has not yet come.

Both give NULL for a NULL birth date and keep future births (negative ages).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(as_of: dt.date | str | Column) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def age_months(birth: Column | str, as_of: dt.date | str | Column) -> Column:
    """Whole twelve-month periods from ``birth`` to ``as_of`` (integer)."""
    months = F.months_between(_date(as_of), _col(birth), roundOff=False)
    return F.floor(months / 12).cast("int")


def age_calendar(birth: Column | str, as_of: dt.date | str | Column) -> Column:
    """Completed calendar years from ``birth`` to ``as_of`` (integer)."""
    b, d = _col(birth), _date(as_of)
    not_yet = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(not_yet, 1).otherwise(0)).cast("int")


def age_at_year_start(birth: Column | str, year: Column | str) -> Column:
    """Completed years at 1 January of ``year``: a birthday after 1 January has not come yet."""
    b, y = _col(birth), _col(year)
    after_jan_1 = (F.month(b) > 1) | (F.dayofmonth(b) > 1)
    return (y.cast("int") - F.year(b) - F.when(after_jan_1, 1).otherwise(0)).cast("int")
