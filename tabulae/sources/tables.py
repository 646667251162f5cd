"""Raw input tables and their declared schemas.

The two record sources are admission applications (``sisu``) and scholarship
grants (``prouni``).  Each column is declared with its Spark type, whether the
source promises a value, and the longest text it may hold; ingestion and
validation check data against these declarations because Spark's readers do
not enforce them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    required: bool = False
    max_len: int | None = None


# Applications: one admission application per row.
SISU_FIELDS: tuple[Field, ...] = (
    Field("ano", "smallint", required=True),
    Field("id_ies", "int", required=True),
    Field("sigla_ies", "string", max_len=20),
    Field("nome_curso", "string", max_len=150),
    Field("modalidade_concorrencia", "string"),
    Field("cpf", "string", required=True, max_len=20),
    Field("sexo", "string", required=True, max_len=1),
    Field("data_nascimento", "date"),
)

# Scholarships: one scholarship record per row.
PROUNI_FIELDS: tuple[Field, ...] = (
    Field("ano", "smallint", required=True),
    Field("sigla_uf", "string", required=True, max_len=2),
    Field("id_municipio", "int"),
    Field("cpf", "string", required=True, max_len=20),
    Field("sexo", "string", required=True, max_len=1),
    Field("raca_cor", "smallint"),
    Field("data_nascimento", "date"),
    Field("beneficiario_deficiente", "boolean"),
    Field("id_ies", "int"),
    Field("campus", "string", max_len=100),
    Field("nome_municipio_ies", "string", max_len=100),
    Field("curso", "string", max_len=150),
    Field("turno_curso", "smallint"),
    Field("tipo_bolsa", "smallint"),
    Field("modalidade_ensino", "smallint"),
)

SISU_COLUMNS = [f.name for f in SISU_FIELDS]
PROUNI_COLUMNS = [f.name for f in PROUNI_FIELDS]

# The application key of the change feed, compared exactly as written.
APPLICATION_KEY = ["ano", "id_ies", "nome_curso", "cpf"]


def ddl(fields: tuple[Field, ...]) -> str:
    """Spark DDL string of a declared schema."""
    return ", ".join(f"{f.name} {f.type}" for f in fields)


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that scans as fewer partitions than the session has cores.

    A Parquet file is split by row group, so a small table in one file is
    read by one task and every per-row step after it (folding text, parsing,
    writing) would run on one core.  Such a table is redistributed
    round-robin over the session's default parallelism; a table that already
    scans as at least that many partitions (any large input) is left as it
    is, with no shuffle.  Jobs use it only before per-row work: a plain
    aggregation is better served by aggregating partially before any shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def applications(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sisu_raw")


def scholarships(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prouni_raw")


def corrections(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sisu_corrections")


def arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "correction_arrivals")


def later_batch(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sisu_2023")


def source_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_lines")


# How much of its files a stream takes at once.  A batch has a fixed price, for its plan, its logs and its
# state, so batches follow the size of the input and not the number of files it comes in.
BATCH_BYTES = 1 << 30


def read_table_stream(spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read one raw table as a stream of its files, as many per micro-batch as ``batch_bytes`` hold, at least one.

    The schema is taken from the table's Parquet footers; files added to the
    table's folder later are picked up by the next micro-batch.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    # The stream source lists a folder or a glob; a one-character class makes
    # the table's own path a glob that matches only itself.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(pattern)
