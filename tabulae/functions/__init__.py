"""Column expressions that stay inside Spark's generated code where possible."""

from tabulae.functions.ages import age_at_year_start, age_calendar, age_months
from tabulae.functions.text import digits_only, fold_term, fold_text, has_no_digit, id_format, strip_accents

__all__ = [
    "age_at_year_start",
    "age_calendar",
    "age_months",
    "digits_only",
    "fold_term",
    "fold_text",
    "has_no_digit",
    "id_format",
    "strip_accents",
]
