"""Loading the raw CSV files of both sources.

Raw files arrive as rows of ``(file_name, line_no, line)``.  Parsing and
validation are Spark expressions over those rows
(:mod:`tabulae.sources.csv_lines`), so a file is parsed by many tasks and
nothing passes through the driver.  Valid rows become the table; invalid
lines go to a quarantine table with the names of the rules they break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.sources.csv_lines import lines_of_kind, parse_data_lines, parse_lines
from tabulae.sources.snapshots import VersionedTable
from tabulae.sources.tables import PROUNI_COLUMNS, PROUNI_FIELDS, SISU_COLUMNS, SISU_FIELDS, Field

APPLICATION_FILES = "sisu"
SCHOLARSHIP_FILES = "prouni"

KINDS: dict[str, tuple[tuple[Field, ...], list[str]]] = {
    APPLICATION_FILES: (SISU_FIELDS, SISU_COLUMNS),
    SCHOLARSHIP_FILES: (PROUNI_FIELDS, PROUNI_COLUMNS),
}


def parse_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Parsed lines of the files of one kind, with ``valid`` and ``reasons``."""
    fields, _ = KINDS[kind]
    return parse_lines(lines_of_kind(lines, kind), fields)


def valid_rows(parsed: DataFrame, kind: str) -> DataFrame:
    """The table rows of the valid lines, in declared column order."""
    _, columns = KINDS[kind]
    return parsed.filter(F.col("valid")).select(*columns)


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Quarantined lines as they came, with their place, the parsed values and the reasons."""
    return parsed.filter(~F.col("valid")).drop("valid")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header line, column types inferred by Spark's reader.

    Inference costs an extra pass over the files and reads an all-digit id as
    a number, losing its leading zeros; :func:`parse_kind` with the declared
    types avoids both.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("recursiveFileLookup", True)
        .csv(path)
    )


def read_csv_typed(spark: SparkSession, path: str, fields: tuple[Field, ...]) -> DataFrame:
    """CSV files with a header line, loaded into declared types with the same rules as the lines.

    Each row gets ``valid`` and ``reasons`` and keeps its source file name; invalid ones
    keep their ``line`` too.  A line that names all fields is a header.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    header = ",".join(f.name for f in fields)
    data = lines.filter(F.replace("value", F.lit('"'), F.lit("")) != header)
    return parse_data_lines(data.select(F.input_file_name().alias("file_name"), F.col("value").alias("line")), fields, ["file_name"])


def ingest(spark: SparkSession, path: str, table: str, fields: tuple[Field, ...] | None = None,
           replace_schema: bool = False) -> DataFrame:
    """Save CSV files as the next version of a table; return the saved version.

    With declared ``fields`` the files are typed and checked
    (:func:`read_csv_typed`): valid rows are saved and invalid ones go to
    ``<table>_quarantine``.  Without, the reader infers the types.
    """
    versioned = VersionedTable(spark, table)
    if fields is None:
        versioned.write(read_csv_inferred(spark, path), replace_schema=replace_schema)
        return versioned.read()
    parsed = read_csv_typed(spark, path, fields).persist()
    try:
        versioned.write(parsed.filter(F.col("valid")).select(*[f.name for f in fields]), replace_schema=replace_schema)
        parsed.filter(~F.col("valid")).drop("valid").write.mode("append").parquet(f"{table.rstrip('/')}_quarantine")
    finally:
        parsed.unpersist()
    return versioned.read()


def save_inferred(spark: SparkSession, files: str, table: str) -> DataFrame:
    """Load CSV files with inferred types and save them as version 0 of a table."""
    versioned = VersionedTable(spark, table)
    versioned.write(read_csv_inferred(spark, files))
    return versioned.read()


# --- What parsing returns, as DuckDB SQL over the raw lines ------------------------------------


def _typed_sql(text: str, type_name: str) -> str:
    if type_name in ("smallint", "int", "bigint"):
        sql_type = {"smallint": "SMALLINT", "int": "INTEGER", "bigint": "BIGINT"}[type_name]
        return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {sql_type}) END"
    if type_name == "date":
        return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN CAST(TRY_STRPTIME({text}, '%Y-%m-%d') AS DATE) END")
    if type_name == "boolean":
        return f"CASE WHEN lower({text}) IN ('true', '1') THEN true WHEN lower({text}) IN ('false', '0') THEN false END"
    return text


# The fields of a line, quoted or not, as a list ``f``; data lines only.
_SPLIT_LINES_SQL = """
SELECT file_name, line_no, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS f
FROM source_lines WHERE starts_with(file_name, '{kind}') AND line_no > 1 AND line <> ''
"""


def _field_texts_sql(fields: tuple[Field, ...]) -> dict[str, str]:
    """Per field, its text with quotes removed; NULL when empty or missing."""
    return {
        f.name: (f"nullif(CASE WHEN starts_with(f[{i + 1}], '\"') AND ends_with(f[{i + 1}], '\"') "
                 f"AND length(f[{i + 1}]) >= 2 THEN replace(f[{i + 1}][2:-2], '\"\"', '\"') "
                 f"ELSE f[{i + 1}] END, '')")
        for i, f in enumerate(fields)
    }


def quarantine_report_sql(kind: str) -> str:
    """Invalid lines per file and broken rule for one kind of file."""
    fields, _ = KINDS[kind]
    text = _field_texts_sql(fields)
    rules = [f"CASE WHEN len(f) <> {len(fields)} THEN 'field_count' END"]
    for f in fields:
        if f.type != "string":
            rules.append(f"CASE WHEN {text[f.name]} IS NOT NULL AND {_typed_sql(text[f.name], f.type)} IS NULL "
                         f"THEN '{f.name}_type' END")
        if f.required:
            rules.append(f"CASE WHEN {text[f.name]} IS NULL THEN '{f.name}_null' END")
        if f.max_len is not None:
            rules.append(f"CASE WHEN length({text[f.name]}) > {f.max_len} THEN '{f.name}_len' END")
    return f"""
    SELECT file_name, regra, count(*) AS n_linhas
    FROM (SELECT file_name, unnest(list_filter([{', '.join(rules)}], lambda r: r IS NOT NULL)) AS regra
          FROM ({_SPLIT_LINES_SQL.format(kind=kind)}))
    GROUP BY file_name, regra
    """


def parsed_lines_sql(kind: str) -> str:
    """Parsed lines of one kind of file: ``file_name, line_no, valid`` and the typed columns."""
    fields, _ = KINDS[kind]
    text = _field_texts_sql(fields)
    checks = [f"len(f) = {len(fields)}"]
    for f in fields:
        if f.type != "string":
            checks.append(f"NOT ({text[f.name]} IS NOT NULL AND {_typed_sql(text[f.name], f.type)} IS NULL)")
        if f.required:
            checks.append(f"{text[f.name]} IS NOT NULL")
        if f.max_len is not None:
            checks.append(f"coalesce(length({text[f.name]}) <= {f.max_len}, true)")
    columns = ", ".join(f"{_typed_sql(text[f.name], f.type)} AS {f.name}" for f in fields)
    return f"""
    SELECT file_name, line_no, ({' AND '.join(checks)}) AS valid, {columns}
    FROM ({_SPLIT_LINES_SQL.format(kind=kind)})
    """


PARSED_APPLICATIONS_SQL = parsed_lines_sql(APPLICATION_FILES)
PARSED_SCHOLARSHIPS_SQL = parsed_lines_sql(SCHOLARSHIP_FILES)
INGESTED_APPLICATIONS_SQL = f"SELECT * EXCLUDE (valid) FROM ({PARSED_APPLICATIONS_SQL}) WHERE valid"
QUARANTINE_REPORT_SQL = (
    f"{quarantine_report_sql(APPLICATION_FILES)} UNION ALL {quarantine_report_sql(SCHOLARSHIP_FILES)}"
)


def quarantine_report(parsed: DataFrame) -> DataFrame:
    """Invalid lines per file and broken rule, to report back to the publisher."""
    invalid = parsed.filter(~F.col("valid")).select("file_name", F.explode("reasons").alias("regra"))
    return invalid.groupBy("file_name", "regra").agg(F.count(F.lit(1)).alias("n_linhas"))
