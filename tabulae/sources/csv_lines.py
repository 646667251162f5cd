"""Parse CSV files held as one text line per row into typed, validated rows.

Raw files arrive as ``(file_name, line_no, line)`` rows.  Line 1 of every file
is its header and empty lines carry nothing.  Parsing runs entirely in Spark
expressions, so each line is handled where it lies and no file has to be read
by a single task:

* fields are split on commas; a field that starts with a double quote runs to
  its closing quote and ``""`` inside it stands for one quote;
* empty and missing trailing fields are NULL, extra fields are ignored, text
  is kept exactly as written;
* every value is converted to its declared type with a strict pattern
  (integers as optional sign and digits, dates as ``yyyy-MM-dd``, booleans as
  ``true``/``false`` in any case or ``1``/``0``); a value that fails becomes
  NULL and the line is flagged;
* a line is valid when it has exactly as many fields as declared, every value
  fits its type, required values are present and texts fit their lengths.

Each parsed line carries ``reasons``, the sorted names of the rules it breaks,
so invalid lines can be quarantined with the reason attached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulae.sources.tables import Field

# One field per match: a comma (one is put before the line), then either a
# quoted field that ends at a comma or the end of the line, or plain text up to
# the next comma.  \G makes each match start where the previous one ended, and
# possessive repeats keep the stack flat however long a field is.
FIELD_PATTERN = r'\G,("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*)'

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def split_fields(line: Column) -> Column:
    """Array of the line's fields, unquoted, with empty fields as NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)

    def unquote(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inner).otherwise(x), F.lit(""))

    return F.transform(raw, unquote)


def typed_value(text: Column, type_name: str) -> Column:
    """Convert one text field to ``type_name``; NULL when it does not fit."""
    if type_name in ("smallint", "int", "bigint"):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))
    if type_name == "date":
        return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    if type_name == "boolean":
        folded = F.lower(text)
        return F.when(folded.isin("true", "1"), F.lit(True)).when(folded.isin("false", "0"), F.lit(False))
    if type_name == "double":
        return text.try_cast("double")
    return text


def parse_lines(lines: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """Typed rows of every data line, with ``valid`` and ``reasons``.

    ``lines`` holds ``file_name``, ``line_no`` and ``line``.  Header lines
    (``line_no`` 1) and empty lines are dropped; every other line gives one
    row with ``file_name``, ``line_no``, ``valid``, the declared columns,
    ``reasons`` and, if the line is not valid, the ``line`` itself.
    """
    return parse_data_lines(lines.filter(F.col("line_no") > 1), fields, ["file_name", "line_no"])


def parse_data_lines(lines: DataFrame, fields: tuple[Field, ...], place: list[str]) -> DataFrame:
    """As :func:`parse_lines`, for lines that are no headers; ``place`` names the columns that say where they stand."""
    parts = lines.filter(F.col("line") != "").select(*place, "line", split_fields(F.col("line")).alias("_f"))

    texts = {f.name: F.get(F.col("_f"), i) for i, f in enumerate(fields)}
    typed, reasons = typed_and_reasons(texts, fields, F.size("_f") != len(fields))
    # As the one element of an array, the reasons are found once a line: a filter on them is not
    # moved below this step, where it would split the line again for every rule.
    out = parts.select(*place, *typed, F.explode(F.array(reasons)).alias("reasons"), F.col("line").alias("_line"))
    valid = F.size("reasons") == 0
    return out.select(
        *place,
        valid.alias("valid"),
        *[f.name for f in fields],
        "reasons",
        F.when(~valid, F.col("_line")).alias("line"),
    )


def typed_and_reasons(
    texts: dict[str, Column], fields: tuple[Field, ...], bad_shape: Column
) -> tuple[list[Column], Column]:
    """The typed columns of a row of text fields and the sorted names of the rules it breaks.

    ``bad_shape`` flags a row whose field count is wrong (rule ``field_count``).
    """
    typed = {f.name: typed_value(texts[f.name], f.type) for f in fields}
    checks: list[Column] = [F.when(bad_shape, F.lit("field_count"))]
    for f in fields:
        if f.type != "string":
            checks.append(F.when(texts[f.name].isNotNull() & typed[f.name].isNull(), F.lit(f"{f.name}_type")))
        if f.required:
            checks.append(F.when(texts[f.name].isNull(), F.lit(f"{f.name}_null")))
        if f.max_len is not None:
            checks.append(F.when(F.length(texts[f.name]) > f.max_len, F.lit(f"{f.name}_len")))
    reasons = F.array_sort(F.array_compact(F.array(*checks)))
    return [typed[f.name].alias(f.name) for f in fields], reasons


def lines_of_kind(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of the files whose name starts with ``prefix``."""
    return lines.filter(F.col("file_name").startswith(prefix))
