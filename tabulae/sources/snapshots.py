"""Versioned tables on plain Parquet.

Each write of a table becomes a new folder ``<table>/v=<n>`` and earlier
folders are never touched, so any old version stays readable.  A version
counts only once its commit file exists; the commit file is written after
Spark's job commit, so an interrupted write is never listed or read.  Version
numbers are never reused, even for abandoned folders.

A write whose schema differs from the current version's fails before any data
is written unless ``replace_schema=True`` is given.

The commit file records the column names, types and an optional caller tag
(for example a micro-batch id) as JSON.  One writer per table is assumed.

A table written with ``keys`` is laid out in parts by a hash of those columns, and its
commit file lists which version holds the files of each part.  A later version can
then rewrite the parts that changed and point at the others where they are, and two
versions are compared by reading only the parts in which they differ.
"""

from __future__ import annotations

import json
import re

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_FILE = "_tabulae_commit.json"
_VERSION_DIR = re.compile(r"^v=(\d+)$")
PART = "_part"
_PART_DIR = re.compile(rf"^{PART}=(\d+)$")


class SchemaMismatchError(ValueError):
    """A write would change a table's schema without asking for it."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _schema_signature(df_schema) -> list[list[str]]:
    return [[f.name, f.dataType.simpleString()] for f in df_schema.fields]


def part_of(keys: Collection[str], parts: int) -> Column:
    """The part that a row lies in, by its key columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


class VersionedTable:
    """A table whose every write is kept as a numbered, immutable version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version:08d}"

    def _all_version_dirs(self) -> list[int]:
        fs, root = _fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            m = _VERSION_DIR.match(status.getPath().getName())
            if status.isDirectory() and m:
                out.append(int(m.group(1)))
        return sorted(out)

    def _commit(self, version: int) -> dict | None:
        fs, p = _fs(self.spark, f"{self._version_path(version)}/{COMMIT_FILE}")
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            text = []
            line = reader.readLine()
            while line is not None:
                text.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(text))

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        return [v for v in self._all_version_dirs() if self._commit(v) is not None]

    def latest_version(self) -> int | None:
        return next((v for v in reversed(self._all_version_dirs()) if self._commit(v) is not None), None)

    def commit_info(self, version: int) -> dict:
        info = self._commit(version)
        if info is None:
            raise FileNotFoundError(f"version {version} of {self.path} is not committed")
        return info

    def _commit_version(self, version: int, info: dict) -> int:
        fs, p = _fs(self.spark, f"{self._version_path(version)}/{COMMIT_FILE}")
        out = fs.create(p, False)
        try:
            out.write(bytearray(json.dumps(info | {"version": version}).encode("utf-8")))
        finally:
            out.close()
        return version

    def _next_version(self) -> int:
        existing = self._all_version_dirs()
        return existing[-1] + 1 if existing else 0

    def _check_schema(self, signature: list[list[str]]) -> None:
        latest = self.latest_version()
        current = signature if latest is None else self.commit_info(latest)["schema"]
        if current != signature:
            raise SchemaMismatchError(
                f"schema of {self.path} is {current}; the write has {signature}; pass replace_schema=True to replace it"
            )

    def write(
        self,
        df: DataFrame,
        replace_schema: bool = False,
        tag: str | None = None,
        partition_by: list[str] | None = None,
        compact: bool = False,
        keys: list[str] | None = None,
        parts: int = 64,
    ) -> int:
        """Save ``df`` as the next version and return its number.

        ``partition_by`` lays the version out in one folder per value of those
        columns, so reads that filter on them skip the other folders.
        ``compact`` asks adaptive execution to rebalance the rows into evenly
        sized files first, at the price of one more shuffle of the table.
        ``keys`` lays it out in ``parts`` by a hash of those columns instead, so that
        :meth:`rewrite` can replace some of them; about 1 GB a part is a good size.
        """
        if keys and (partition_by or compact):
            raise ValueError("a table with keys has a layout of its own")
        signature = _schema_signature(df.schema)
        if not replace_schema:
            self._check_schema(signature)
        version = self._next_version()
        info = {"schema": signature, "tag": tag, "partition_by": list(partition_by or [])}
        if keys:
            info |= {"keys": list(keys), "parts": parts}
            info["held_by"] = {part: version for part in self._write_parts(df, version, keys, parts)}
            return self._commit_version(version, info)
        if compact:
            df = df.hint("rebalance", *(partition_by or []))
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._version_path(version))
        return self._commit_version(version, info)

    def _write_parts(self, df: DataFrame, version: int, keys: list[str], parts: int) -> list[int]:
        """Save rows in one folder a part and return the parts that have any."""
        placed = df.withColumn(PART, part_of(keys, parts)).hint("rebalance", PART)
        placed.write.mode("errorifexists").partitionBy(PART).parquet(self._version_path(version))
        fs, root = _fs(self.spark, self._version_path(version))
        found = (_PART_DIR.match(status.getPath().getName()) for status in fs.listStatus(root))
        return sorted(int(m.group(1)) for m in found if m)

    def parts_with(self, rows: DataFrame) -> list[int]:
        """The parts of the latest version that rows with these keys lie in."""
        info = self.commit_info(self.latest_version())
        kinds = dict(info["schema"])  # equal values of other types have other hashes
        keys = rows.select(*(F.col(key).cast(kinds[key]) for key in info["keys"]))
        found = keys.select(part_of(info["keys"], info["parts"]).alias(PART)).distinct().collect()
        return sorted(row[0] for row in found)

    def rewrite(self, df: DataFrame, parts: Collection[int], tag: str | None = None) -> int:
        """Save a version in which ``df`` is all there is in ``parts`` and every other part is as it was.

        Only ``df`` is written.  Rows that belong to another part are an error, and no
        version is made.
        """
        latest = self.commit_info(self.latest_version())
        self._check_schema(_schema_signature(df.schema))
        version = self._next_version()
        written = self._write_parts(df, version, latest["keys"], latest["parts"])
        if strays := set(written) - set(parts):
            raise ValueError(f"rows in parts {sorted(strays)}, which are not to be rewritten")
        kept = {part: holder for part, holder in latest["held_by"].items() if int(part) not in set(parts)}
        held_by = kept | {str(part): version for part in written}
        return self._commit_version(version, latest | {"tag": tag, "held_by": held_by})

    def changed_parts(self, before: int, after: int) -> list[int]:
        """The parts that two versions don't share; only they can hold different rows."""
        old, new = self.commit_info(before), self.commit_info(after)
        if (old.get("keys"), old.get("parts")) != (new.get("keys"), new.get("parts")) or "keys" not in old:
            raise ValueError("only versions laid out by the same keys can be compared by part")
        every = old["held_by"].keys() | new["held_by"].keys()
        return sorted(int(part) for part in every if old["held_by"].get(part) != new["held_by"].get(part))

    def read(self, version: int | None = None, parts: Collection[int] | None = None) -> DataFrame:
        """Read one committed version, or some of its parts; the latest when ``version`` is None."""
        if version is None:
            version = self.latest_version()
            if version is None:
                raise FileNotFoundError(f"{self.path} has no committed version")
        info = self.commit_info(version)
        # Types are those that were saved, not inferred, so '007' in a folder name stays text.
        ddl = ", ".join(f"`{name}` {kind}" for name, kind in info["schema"])
        if "keys" in info:
            held = ((int(part), holder) for part, holder in info["held_by"].items())
            paths = [f"{self._version_path(holder)}/{PART}={part}" for part, holder in sorted(held) if parts is None or part in parts]
            if not paths:
                return self.spark.createDataFrame([], ddl)
            return self.spark.read.schema(ddl).option("recursiveFileLookup", True).parquet(*paths)
        if parts is not None:
            raise ValueError(f"version {version} of {self.path} has no parts")
        if not info.get("partition_by"):
            return self.spark.read.parquet(self._version_path(version))
        # The columns are put back in saved order.
        df = self.spark.read.schema(ddl).parquet(self._version_path(version))
        return df.select(*[name for name, _ in info["schema"]])

    def history(self) -> DataFrame:
        """One row per committed version: number, row count and column names.

        Row counts come from Parquet footers, so no data pages are read.
        """
        rows = []
        for v in self.versions():
            names = [name for name, _ in self.commit_info(v)["schema"]]
            rows.append((v, self.read(v).count(), names))
        return self.spark.createDataFrame(rows, "version int, n_rows bigint, columns array<string>")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Save a result once as a Parquet table at ``path`` and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str, path: str) -> DataFrame:
    """Save ``df`` at the new folder ``path`` and enter it in the catalog as the table ``name``.

    An earlier entry of that name is replaced once the new files are written, and its
    own files stay.  A table whose files the catalog owns is never replaced.
    """
    spark = df.sparkSession
    write_table(df, path)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a table of another kind; choose another name")
        spark.sql(f"DROP TABLE {name}")
    return spark.catalog.createTable(name, path=path, source="parquet")


def stage(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Name a result for the rest of the session; ``keep`` also caches it for reuse."""
    if keep:
        df = df.persist()
    df.createOrReplaceTempView(name)
    return df
