"""Row-level changes to tables that have no declared key.

Parquet files cannot be updated in place, so every operator returns the new
contents of the table as a DataFrame; the caller saves it as a new version
(:class:`tabulae.sources.snapshots.VersionedTable`).

* :func:`latest_changes` picks the deciding message per key of a change feed.
* :func:`upsert` applies those decisions to a target table.
* :func:`delete_where`, :func:`update_where` and :func:`append_evolving`
  cover the other edits.
* :func:`diff_multisets` audits what changed between two versions.

A key that has a NULL part never matches anything (SQL equality): target rows
with such a key can neither be replaced nor deleted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(keys: Sequence[str]) -> Column:
    """True when any of the key columns is NULL."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


# Hashes are marked in this many bits, 64 a row: a million short rows at most, however many hashes there are.
_MARKS = 1 << 26


def _near(df: DataFrame, code: Column, codes: DataFrame) -> DataFrame:
    """``df`` with ``_near``: false for rows whose hash ``code`` is surely not in ``codes`` (a column ``_code``).

    Each hash sets one of a fixed number of bits, which every task gets.  So most rows that
    match nothing can be told without a shuffle, and only the others need an exact comparison.
    A NULL hash is in no table.
    """
    # Spark guards quotients against NULL with a filter; without it, a shuffle that ``codes`` shares with a join is reused.
    slots = codes.select(F.col("_code").bitwiseAND(_MARKS - 1).alias("_slot"))
    marks = slots.groupBy(F.shiftright("_slot", 6).alias("_word")).agg(F.expr("bit_or(shiftleft(1L, CAST(_slot % 64 AS INT)))").alias("_bits"))
    placed = df.withColumn("_slot", code.bitwiseAND(_MARKS - 1)).withColumn("_word", F.shiftright("_slot", 6))
    near = F.expr("coalesce(shiftright(_bits, CAST(_slot % 64 AS INT)) & 1L = 1L, false)")
    return placed.join(F.broadcast(marks), "_word", "left").select(*df.columns, near.alias("_near"))


def with_near_keys(target: DataFrame, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``target`` with ``_near``: false for rows whose key is surely not among the keys of ``changed``.

    Keys with a NULL part are among none.
    """
    kinds = dict(target.dtypes)  # equal values of other types have other hashes
    codes = changed.select(*(F.col(k).try_cast(kinds[k]).alias(k) for k in keys)).filter(~any_null(keys))
    code = F.when(~any_null(keys), F.xxhash64(*keys))
    return _near(target, code, codes.select(F.xxhash64(*keys).alias("_code")))


def latest_changes(
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    message_id: str,
    count_name: str | None = None,
) -> DataFrame:
    """The deciding message per key: greatest ``order`` tuple wins.

    ``order`` lists the columns compared in turn (for example the change time,
    then the message id); the message with the greatest tuple decides whatever
    the arrival order.  Resent copies of a message (equal ``message_id``) are
    the same message: they cannot change the winner, and ``count_name``, if
    given, counts distinct message ids per key.  Rows with a NULL key part are
    left out.  One partial aggregation: no window, no sort of the whole feed.
    """
    payload = [c for c in changes.columns if c not in keys and c not in order]
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]).alias("_win")
    aggs = [F.max(ranked).alias("_win")]
    if count_name is not None:
        aggs.append(F.count_distinct(message_id).alias(count_name))
    decided = changes.filter(~any_null(keys)).groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col(f"_win.{c}").alias(c) for c in [*order, *payload]]]
    if count_name is not None:
        cols.append(F.col(count_name))
    return decided.select(*cols)


def upsert(
    target: DataFrame,
    decisions: DataFrame,
    keys: Sequence[str],
    op: str = "op",
    delete_value: str = "delete",
) -> DataFrame:
    """Apply one deciding change per key to ``target``.

    ``decisions`` holds at most one row per non-NULL key, with the operation
    in ``op`` and the new values under the target's column names.  Target rows
    whose key has a decision are dropped; an upsert decision then contributes
    one row with its values, a delete none.  Target rows without a decision
    stay as they are, repeats included.

    Only target rows whose key may have a decision are shuffled to be compared;
    the others, those with a NULL key part among them, pass by the join.
    """
    columns = target.columns
    placed = with_near_keys(target, decisions, keys)
    apart = placed.filter("NOT _near").select(*columns)
    kept = placed.filter("_near").join(decisions.select(*keys), on=list(keys), how="left_anti").select(*columns)
    added = decisions.filter(F.col(op) != F.lit(delete_value)).select(*columns)
    return apart.unionByName(kept).unionByName(added)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Drop rows where ``cond`` is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def update_where(df: DataFrame, cond: Column, values: Mapping[str, Column]) -> DataFrame:
    """Rewrite columns of the rows where ``cond`` is true; other rows are untouched."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({name: F.when(hit, value).otherwise(F.col(name)) for name, value in values.items()})


def append_evolving(df: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of both, matched by name; columns only one side has are NULL on the other."""
    return df.unionByName(batch, allowMissingColumns=True)


def diff_multisets(before: DataFrame, after: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Row values whose count differs between two tables, NULL equal to NULL.

    Returns ``change`` ('added' when the value occurs more often in ``after``,
    'removed' when more often in ``before``), the columns and ``n``, the
    absolute difference.  Both sides are tagged +1 / -1, unioned and summed in
    one aggregation, so the comparison needs a single shuffle and no join.
    """
    cols = list(columns) if columns is not None else [c for c in before.columns if c in after.columns]
    signed = before.select(*cols, F.lit(-1).alias("_d")).unionByName(after.select(*cols, F.lit(1).alias("_d")))
    net = signed.groupBy(*cols).agg(F.sum("_d").alias("_net")).filter(F.col("_net") != 0)
    return net.select(
        F.when(F.col("_net") > 0, "added").otherwise("removed").alias("change"),
        *cols,
        F.abs("_net").cast("bigint").alias("n"),
    )


def _with_repeats(df: DataFrame) -> DataFrame:
    """``df`` with ``_near``: false for rows that surely occur once.

    Equal rows have equal hashes, so hashes are counted, which are much shorter than rows.
    """
    code = F.xxhash64(*df.columns)
    codes = df.select(code.alias("_code")).groupBy("_code").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return _near(df, code, codes)


def repeated_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """Row values that occur more than once, NULL equal to NULL, with their count.

    Only rows that may have an equal one are grouped.
    """
    maybe = _with_repeats(df).filter("_near")
    return maybe.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > 1)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Every row value once, NULL equal to NULL; rows that surely occur once are not shuffled."""
    placed = _with_repeats(df)
    return placed.filter("NOT _near").select(*df.columns).unionByName(placed.filter("_near").select(*df.columns).distinct())
