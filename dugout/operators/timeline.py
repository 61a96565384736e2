"""States over time: what was known at a moment, and for how long each state held."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def as_of(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str, right_time: str, values: Sequence[str],
          split_days: int | None = None) -> DataFrame:
    """``left`` with ``values`` and ``right_time`` of the newest row of ``right`` that shares its
    ``by`` columns and is not later than it; NULL where there is none.

    Both sides are put in one order and each row of ``left`` takes the last row of ``right``
    before it, so no pairs are formed. Of rows at the same time the greatest counts. NULL
    keys match each other, and rows without a time know nothing and tell nothing.

    A key with very many rows is cut into spans of ``split_days`` days; each span starts with
    the newest row of ``right`` from all spans before it.
    """
    by = list(by)
    told = F.struct(right_time, *values)
    rows = left.select(*by, F.col(left_time).alias("_t"), F.lit(1).alias("_side"), F.struct("*").alias("_row")).unionByName(
        right.where(F.col(right_time).isNotNull()).select(*by, F.col(right_time).alias("_t"), F.lit(0).alias("_side"), told.alias("_told")),
        allowMissingColumns=True)
    if split_days:
        rows = rows.withColumn("_span", F.floor(F.col("_t").cast("timestamp").cast("long") / (split_days * DAY)))
        newest = rows.groupBy(*by, "_span").agg(F.max(F.when(F.col("_side") == 0, F.struct("_t", "_told"))).alias("_last"))
        before = Window.partitionBy(*by).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
        carried = newest.select(*by, "_span", F.last("_last._told", ignorenulls=True).over(before).alias("_told"), F.lit(-1).alias("_side"))
        rows, by = rows.unionByName(carried.where("_told is not null"), allowMissingColumns=True), [*by, "_span"]
    # A row carried over has no time and so comes first.
    order = Window.partitionBy(*by).orderBy("_t", "_side", "_told").rowsBetween(Window.unboundedPreceding, 0)
    known = F.when(F.col("_t").isNotNull(), F.last("_told", ignorenulls=True).over(order))
    return rows.withColumn("_known", known).where("_side = 1").select("_row.*", *[F.col(f"_known.{c}").alias(c) for c in (right_time, *values)])


def validity_periods(rows: DataFrame, keys: Sequence[str], time: str, state: Sequence[str]) -> DataFrame:
    """Turn observations into periods: neighbouring ones of a key with equal ``state`` (NULL
    equals NULL) form one.

    Returns ``keys``, ``period`` from 1, ``valid_from``, ``valid_to`` (the next period's start,
    NULL for the last), the state columns and ``observations``. Rows that share key and time
    are copies.
    """
    own = Window.partitionBy(*keys).orderBy(time)
    held = F.struct(*state)
    begins = ~held.eqNullSafe(F.lag(held).over(own))
    seen = rows.select(*keys, time, *state).dropDuplicates([*keys, time]).withColumn("_new", begins.cast("int"))
    seen = seen.withColumn("period", F.sum("_new").over(own.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    periods = seen.groupBy(*keys, "period").agg(
        F.min(time).alias("valid_from"), F.min_by(held, time).alias("_state"), F.count(F.lit(1)).alias("observations"))
    until = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("period"))
    return periods.select(*keys, "period", "valid_from", until.alias("valid_to"), "_state.*", "observations")
