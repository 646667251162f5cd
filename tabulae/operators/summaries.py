"""Grouped summaries: counts, means, shares, distinct values, medians.

Every operator here is a ``groupBy().agg()`` (or two chained ones) over
built-in aggregate functions, so Spark aggregates partially inside each task
before the shuffle.  A hot group (one institution holding a third of all
rows) therefore costs one partial row per task, not one huge task.  Nothing
collects a group's rows: distinct-value lists are built from already
de-duplicated ``(group, value)`` pairs, and medians from a histogram of
``(group, value)`` counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "total") -> DataFrame:
    """Rows per group; NULL key values form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_group_size(df: DataFrame, outer: Sequence[str], inner: Sequence[str], name: str) -> DataFrame:
    """Mean number of rows per ``inner`` subgroup within each ``outer`` group.

    Only subgroups that have rows take part, so absent subgroups are not zeros.
    """
    sizes = count_by(df, [*outer, *inner], "_n")
    return sizes.groupBy(*outer).agg(F.avg("_n").alias(name))


def summarize(
    df: DataFrame, keys: Sequence[str], col: str, count_name: str, mean_name: str, weight: str | None = None
) -> DataFrame:
    """Count of non-NULL values and their mean rounded half away from zero to 2 places.

    Each row counts ``weight`` times, if given.
    """
    if weight is None:
        return df.groupBy(*keys).agg(F.count(col).alias(count_name), F.round(F.avg(col), 2).alias(mean_name))
    known = F.coalesce(F.sum(F.when(F.col(col).isNotNull(), F.col(weight))), F.lit(0))
    sums = df.groupBy(*keys).agg(known.alias(count_name), F.sum(F.col(col) * F.col(weight)).alias("_sum"))
    return sums.select(*keys, count_name, F.round(F.try_divide("_sum", count_name), 2).alias(mean_name))


def exact_rounded_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Exact rational mean ``total / count`` rounded half away from zero, as decimal(38, scale).

    Computed in integer arithmetic, so a mean of exactly x.xx5 always rounds up
    in magnitude (1.005 -> 1.01); NULL when ``count`` is 0.
    """
    unit = 10**scale
    above, below = F.abs(total) * (2 * unit) + count, count * 2
    magnitude = (above - above % below).cast("decimal(38,0)") / below.cast("decimal(38,0)")
    signed = F.when(total < 0, -magnitude).otherwise(magnitude)
    value = signed.cast("decimal(38,0)") / F.lit(unit).cast("decimal(38,0)")
    return F.when(count > 0, value.cast(f"decimal(38,{scale})"))


def distinct_values(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` per group, sorted by code point.

    The pairs are de-duplicated by a partial aggregation first, so each list is
    built from distinct values only, never from a group's raw rows.
    """
    pairs = df.filter(F.col(col).isNotNull()).select(*keys, col).distinct()
    return pairs.groupBy(*keys).agg(F.array_sort(F.collect_list(col)).alias(name))


def category_share(
    df: DataFrame, keys: Sequence[str], cond: Column, total_name: str, count_name: str, share_name: str
) -> DataFrame:
    """Rows per group, rows meeting ``cond`` and their share of the group."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(total_name), F.count_if(F.coalesce(cond, F.lit(False))).alias(count_name))
        .withColumn(share_name, F.col(count_name) / F.col(total_name))
    )


def share_within(
    df: DataFrame, outer: Sequence[str], inner: Sequence[str], total_name: str, share_name: str
) -> DataFrame:
    """Rows per ``outer + inner`` group and their share of the ``outer`` group.

    The window runs over the aggregated counts, whose size is bounded by the
    number of groups, not over the input rows.
    """
    counts = count_by(df, [*outer, *inner], total_name)
    whole = Window.partitionBy(*outer)
    return counts.withColumn(share_name, F.col(total_name) / F.sum(total_name).over(whole))


def value_histogram(df: DataFrame, keys: Sequence[str], col: str, weight: str | None = None) -> DataFrame:
    """Count of each non-NULL value of ``col`` per group: ``keys, col, _n``; rows count ``weight`` times, if given."""
    times = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.filter(F.col(col).isNotNull()).groupBy(*keys, col).agg(times.alias("_n"))


def exact_median(
    df: DataFrame, keys: Sequence[str], col: str, count_name: str, median_name: str, weight: str | None = None
) -> DataFrame:
    """Exact median of a low-cardinality value per group (mean of the two middle values).

    Works on the ``(group, value) -> count`` histogram, so its cost depends on
    the number of distinct values per group, not on the group's row count.
    The two middle ranks are found from running counts over the histogram.
    """
    hist = value_histogram(df, keys, col, weight)
    order = Window.partitionBy(*keys).orderBy(col)
    whole = Window.partitionBy(*keys)
    ranked = hist.select(
        *keys,
        F.col(col),
        (F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("_upto"),
        F.col("_n"),
        F.sum("_n").over(whole).alias("_total"),
    )
    # 1-based ranks of the two middle values; equal when the count is odd.
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1

    def covers(rank: Column) -> Column:
        return (F.col("_upto") - F.col("_n") < rank) & (rank <= F.col("_upto"))

    picked = ranked.select(
        *keys,
        F.col("_total"),
        F.when(covers(lo), F.col(col)).alias("_lo"),
        F.when(covers(hi), F.col(col)).alias("_hi"),
    )
    return picked.groupBy(*keys).agg(
        F.max("_total").alias(count_name),
        ((F.max("_lo") + F.max("_hi")) / 2).cast("double").alias(median_name),
    )


def clear_mode(df: DataFrame, keys: Sequence[str], col: str, distinct_name: str | None = None) -> DataFrame:
    """The non-NULL value that most rows of each group have, NULL if several tie; groups without one are left out.

    Counts per value and then per count are aggregated, so no group's values are
    ever gathered.  ``distinct_name``, if given, holds the number of different values.
    """
    level = value_histogram(df, keys, col).groupBy(*keys, "_n").agg(F.count(F.lit(1)).alias("_ties"), F.min(col).alias(col))
    top = F.max(F.struct("_n", "_ties", col))
    found = level.groupBy(*keys).agg(top.alias("_top"), F.sum("_ties").alias(distinct_name or "_values"))
    mode = F.when(F.col("_top._ties") == 1, F.col(f"_top.{col}")).alias(col)
    return found.select(*keys, mode, *([distinct_name] if distinct_name else []))


def desc_nulls_last(df: DataFrame, col: str, *tie_keys: str) -> DataFrame:
    """Global descending sort, NULL last, ties broken by the given keys."""
    return df.orderBy(F.col(col).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in tie_keys])
