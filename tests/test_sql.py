"""The SQL functions give what the column functions give."""

from pyspark.sql import functions as F

from tabulae import sql
from tabulae.functions.ages import age_calendar, age_months
from tabulae.functions.text import digits_only, fold_text
from tabulae.sources import tables


def test_sql_functions_equal_the_column_functions(spark, odd):
    day = "DATE'2025-02-28'"
    from_sql = sql.run(
        spark,
        odd,
        f"SELECT fold_text(nome_curso), digits_only(cpf), age_months(data_nascimento, {day}), age_calendar(data_nascimento, {day}) FROM sisu_raw",
    )
    day = F.lit("2025-02-28").cast("date")
    columns = fold_text("nome_curso"), digits_only("cpf"), age_months("data_nascimento", day), age_calendar("data_nascimento", day)
    rows = [sorted(map(repr, map(tuple, df.collect()))) for df in (from_sql, tables.applications(spark, odd).select(*columns))]
    assert rows[0] == rows[1]


def test_sql_functions_fold_like_the_library(spark):
    sql.register_functions(spark)
    # Made-up strings: a combining accent, a ligature, a non-breaking space, a dotted id.
    row = spark.sql(
        "SELECT fold_text('ÁNÁLISE ﬁm x') AS f, unaccent('Ção') AS u, digits_only('000.123-45') AS d, "
        "age_months(DATE'2000-02-29', DATE'2025-02-28') AS m, age_calendar(DATE'2000-02-29', DATE'2025-02-28') AS c"
    ).collect()[0]
    assert (row.f, row.u, row.d, row.m, row.c) == ("analise fim x", "Cao", "00012345", 25, 24)
