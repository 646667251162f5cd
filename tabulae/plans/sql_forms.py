"""The library's column rules written as DuckDB SQL, for checking queries.

Each query module states what some of its results are in SQL built from these
fragments; tests run that SQL in DuckDB over the same raw tables (registered
as views under their names) and compare the results with Spark's.

DuckDB has no NFKD function.  ``strip_accents`` agrees with NFKD folding on
the Latin letters and combining marks of Portuguese text, but keeps the
non-breaking space, which NFKD turns into a plain space; :func:`fold` adds
that.  The checks use ASCII-digit ids, where ``[^0-9]`` is the digit rule.
"""

from __future__ import annotations

# The fixed date ages are measured at, as a SQL literal.
AS_OF = "DATE '2025-02-28'"


def fold(x: str) -> str:
    """Accent- and case-folded text."""
    return f"lower(replace(strip_accents({x}), chr(160), ' '))"


def digits(x: str) -> str:
    """The decimal digits of a text."""
    return f"regexp_replace({x}, '[^0-9]', '', 'g')"


def age_months(b: str, a: str = AS_OF) -> str:
    """Whole twelve-month periods of months_between(a, b), in exact integer arithmetic."""
    day_term = (
        f"CASE WHEN day({a}) = day({b}) OR ({b} = last_day({b}) AND {a} = last_day({a})) "
        f"THEN 0 ELSE day({a}) - day({b}) END"
    )
    months31 = f"(31 * (12 * (year({a}) - year({b})) + month({a}) - month({b})) + {day_term})"
    return f"CAST(floor({months31} / 372.0) AS INTEGER)"


def age_calendar(b: str, a: str = AS_OF) -> str:
    """Completed birthdays from b to a."""
    not_yet = f"(month({a}) < month({b}) OR (month({a}) = month({b}) AND day({a}) < day({b})))"
    return f"CAST(year({a}) - year({b}) - CASE WHEN {not_yet} THEN 1 ELSE 0 END AS INTEGER)"


def round2_mean(total: str, count: str) -> str:
    """Mean total/count rounded half away from zero to 2 places, exactly; NULL when count is 0."""
    magnitude = f"((200 * abs({total}) + {count}) // (2 * {count}))"
    return (
        f"CASE WHEN {count} > 0 THEN CAST(sign({total}) * {magnitude} AS DOUBLE) / 100 END"
    )
