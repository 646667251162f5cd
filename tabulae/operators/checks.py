"""Checks of rows against declared constraints.

Spark's readers do not enforce ``NOT NULL`` or text lengths, so the
constraints of a declared schema are evaluated on the data: each row gets the
sorted list of rule names it breaks, computed as one projection with no
shuffle.  Accepted and rejected rows are then two filters of the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulae.sources.tables import Field


def violations(fields: tuple[Field, ...]) -> Column:
    """Sorted names of the broken rules: ``<col>_null`` and ``<col>_len``.

    Lengths count Unicode code points as written; NULL optional values break
    no rule.
    """
    rules: list[Column] = []
    for f in fields:
        if f.required:
            rules.append(F.when(F.col(f.name).isNull(), F.lit(f"{f.name}_null")))
        if f.max_len is not None:
            rules.append(F.when(F.length(f.name) > f.max_len, F.lit(f"{f.name}_len")))
    return F.array_sort(F.array_compact(F.array(*rules)))


def validate(df: DataFrame, fields: tuple[Field, ...], name: str = "violations") -> DataFrame:
    """The input rows with the list of rules each breaks."""
    return df.withColumn(name, violations(fields))


def accepted(checked: DataFrame, name: str = "violations") -> DataFrame:
    return checked.filter(F.size(name) == 0).drop(name)


def rejected(checked: DataFrame, name: str = "violations") -> DataFrame:
    return checked.filter(F.size(name) > 0)


def violations_sql(fields: tuple[Field, ...]) -> str:
    """The same rule list as a DuckDB SQL expression, for checking."""
    rules = []
    for f in fields:
        if f.required:
            rules.append(f"CASE WHEN {f.name} IS NULL THEN '{f.name}_null' END")
        if f.max_len is not None:
            rules.append(f"CASE WHEN length({f.name}) > {f.max_len} THEN '{f.name}_len' END")
    return f"list_sort(list_filter([{', '.join(rules)}], lambda x: x IS NOT NULL))"
