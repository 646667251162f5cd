"""Following the same person from one source to another.

Both sides are first reduced to one row per join key (a grouped ``max``), so
the join is one-to-one: a key that is very common in the raw data (every
masked id becomes the same empty key) still joins a single row to a single
row and cannot multiply rows.  The reductions aggregate partially before the
shuffle, and the join of two aggregates is left to Spark: a sort-merge join on
the key, or a broadcast when adaptive execution measures a side as small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Maximum of ``col`` per key, rows with a NULL key part left out."""
    kept = df
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(F.max(col).alias(name))


def later_on_right(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    col: str,
    left_name: str,
    right_name: str,
) -> DataFrame:
    """Keys whose latest ``col`` on the right is strictly after the latest on the left.

    Inner join of the two per-key maxima, then the strict comparison, which
    Catalyst keeps in the join condition.
    """
    lhs = latest_per_key(left, keys, col, left_name)
    rhs = latest_per_key(right, keys, col, right_name)
    return lhs.join(rhs, on=list(keys), how="inner").filter(F.col(right_name) > F.col(left_name))


def latest_on_each_side(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    col: str,
    left_name: str,
    right_name: str,
) -> DataFrame:
    """Per key present on either side, the latest ``col`` of each side (NULL if absent)."""
    lhs = latest_per_key(left, keys, col, left_name)
    rhs = latest_per_key(right, keys, col, right_name)
    return lhs.join(rhs, on=list(keys), how="full_outer")
