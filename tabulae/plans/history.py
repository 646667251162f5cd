"""The applications table as of any moment: every state of a row and the period it held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulae.operators import changes
from tabulae.sources.tables import APPLICATION_KEY, SISU_COLUMNS

# Stand for periods without a start or an end while periods are compared.
ALWAYS, NEVER = "0001-01-01 00:00:00", "9999-12-31 00:00:00"


def _moment(text: str) -> Column:
    return F.lit(text).cast("timestamp")


def join_periods(periods: DataFrame, values: list[str]) -> DataFrame:
    """Periods (``desde`` to ``ate``) of equal ``values`` that touch or overlap, made one.

    NULL values are equal.  Both ends must be given.
    """
    earlier = Window.partitionBy(*values).orderBy("desde", "ate").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*values).orderBy("desde", "ate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    apart = F.coalesce(F.col("desde") > F.max("ate").over(earlier), F.lit(True))
    numbered = periods.withColumn("_apart", apart.cast("int")).withColumn("_period", F.sum("_apart").over(upto))
    return numbered.groupBy(*values, "_period").agg(F.min("desde").alias("desde"), F.max("ate").alias("ate")).drop("_period")


def application_history(sisu: DataFrame, feed: DataFrame) -> DataFrame:
    """Each different row the applications table has held, and each unbroken period it held it.

    At any moment the table is what the changes up to then make of it: per application the
    latest one decides, and of several at one moment that with the greatest id.  ``desde``
    is NULL for rows held since before all changes, ``ate`` for those still held.

    Only applications that were changed are put in order.  All others, the bulk of the
    table, pass through as they are once repeated rows are gone, most of them without a
    shuffle.  Changes without a full key add their row for good.
    """
    keyed = ~changes.any_null(APPLICATION_KEY)
    placed = changes.with_near_keys(sisu.select(*SISU_COLUMNS), feed, APPLICATION_KEY)
    apart = changes.distinct_rows(placed.filter(keyed & ~F.col("_near")).select(*SISU_COLUMNS))
    near = placed.filter("_near").select(*SISU_COLUMNS).distinct()
    rest = [c for c in SISU_COLUMNS if c not in APPLICATION_KEY]
    decided = (
        feed.filter(keyed)
        .groupBy(*APPLICATION_KEY, F.col("changed_at").alias("desde"))
        .agg(F.max(F.struct("change_id", "op", *rest)).alias("_win"))
    )
    after = F.lead("desde").over(Window.partitionBy(*APPLICATION_KEY).orderBy("desde"))
    states = decided.withColumn("ate", F.coalesce(after, _moment(NEVER))).filter("_win.op <> 'delete'")
    states = states.select(*APPLICATION_KEY, *(F.col(f"_win.{c}").alias(c) for c in rest), "desde", "ate").select(*SISU_COLUMNS, "desde", "ate")
    changed = decided.groupBy(*APPLICATION_KEY).agg(F.min("desde").alias("ate"))
    first = near.join(changed, APPLICATION_KEY, "left").select(*SISU_COLUMNS, _moment(ALWAYS).alias("desde"), "ate")
    always = F.lit(None).cast("timestamp")
    untouched = first.filter("ate IS NULL").select(*SISU_COLUMNS).unionByName(apart).select("*", always.alias("desde"), always.alias("ate"))
    unkeyed = sisu.select(*SISU_COLUMNS).filter(~keyed).distinct().select("*", _moment(ALWAYS).alias("desde"), _moment(NEVER).alias("ate"))
    added = feed.filter(~keyed & (F.col("op") == "upsert")).groupBy(*SISU_COLUMNS).agg(F.min("changed_at").alias("desde"))
    added = added.withColumn("ate", _moment(NEVER))
    moving = first.filter("ate IS NOT NULL").unionByName(states).unionByName(unkeyed).unionByName(added)
    joined = join_periods(moving, SISU_COLUMNS).select(
        *SISU_COLUMNS,
        F.when(F.col("desde") > _moment(ALWAYS), F.col("desde")).alias("desde"),
        F.when(F.col("ate") < _moment(NEVER), F.col("ate")).alias("ate"),
    )
    return untouched.unionByName(joined)


def as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The different rows that the table held at ``moment``."""
    began = F.col("desde").isNull() | (F.col("desde") <= moment)
    return history.filter(began & (F.col("ate").isNull() | (F.col("ate") > moment))).drop("desde", "ate")
