"""Ordered windows over entity time series that stay balanced when one entity is huge.

A window partitioned by the entity alone puts all of an entity's rows in one task, so a
team that plays in every league, or a user with a third of all events, would serialise
the job. Here an entity that holds more than ``split_rows`` rows is cut into periods of its
ordering date (days) and each period also
receives copies of the ``back`` rows that precede it and the ``ahead`` rows that follow
it. A window partitioned by ``(entity, period)`` then sees the same neighbours as one
partitioned by the entity, for any frame reaching at most ``back`` rows behind and
``ahead`` rows ahead; the copies are dropped afterwards.

Only the first and last rows of each period are shuffled to build the copies (a
``row_number() <= k`` filter, which Spark limits per partition before the shuffle),
and the final window is one shuffle of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Rows of one entity above which its windows are split by day.
SPLIT_ROWS = 1_000_000
# Heavy entities listed by name in the plan; beyond this every entity is split by day,
# which is just as exact and only copies more neighbour rows.
MAX_SPLIT_KEYS = 10_000

PART = "_part"
OWN = "_own"


def _entity_key(entity: Sequence[str]) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in entity]))


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL, as a window partition treats it."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    return left.join(r, cond).drop(*[f"_r_{k}" for k in keys])


def period_of(df: DataFrame, entity: Sequence[str], date_col: str, split_rows: int = SPLIT_ROWS) -> Column | None:
    """Period of each row: one period for an ordinary entity, the day of ``date_col``
    for an entity holding more than ``split_rows`` rows. ``None`` when no entity is
    heavy, so windows can simply be partitioned by the entity.

    The heavy entities are found with one aggregate over the entity columns; their
    number is at most ``rows / split_rows`` and is checked before it enters the plan.
    """
    day = F.datediff(F.col(date_col).cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    heavy = (
        df.groupBy(*entity).count()
        .where(F.col("count") > split_rows)
        .select(_entity_key(entity).alias("k"))
        .limit(MAX_SPLIT_KEYS + 1)
        .collect()
    )
    if not heavy:
        return None
    if len(heavy) > MAX_SPLIT_KEYS:
        return day
    keys = [r["k"] for r in heavy]
    return F.when(_entity_key(entity).isin(keys), day).otherwise(F.lit(-1).cast("bigint"))


@dataclass
class EntityFrame:
    """Rows of ``df`` plus neighbour copies, ready for windows over ``window``."""

    data: DataFrame
    entity: list[str]
    order: list[str]

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.entity, PART).orderBy(*self.order)

    def rows(self, start: int, end: int) -> WindowSpec:
        return self.window.rowsBetween(start, end)

    def same(self, *cols: str) -> WindowSpec:
        """Whole-group frame over rows of one period that share ``cols`` (for example a
        date), ordered like the entity; needs no further shuffle or sort."""
        rest = [c for c in self.order if c not in cols]
        return (Window.partitionBy(*self.entity, PART, *cols).orderBy(*rest)
                .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))

    def own(self, df: DataFrame) -> DataFrame:
        """Drop the neighbour copies and the helper columns."""
        return df.where(F.col(OWN)).drop(OWN, PART)


def entity_frame(
    df: DataFrame,
    entity: Sequence[str],
    order: Sequence[str],
    *,
    back: int,
    ahead: int = 0,
    date_col: str | None = None,
    period: Column | None = None,
    split_rows: int = SPLIT_ROWS,
) -> EntityFrame:
    """Prepare ``df`` for windows partitioned by ``entity`` and ordered by ``order``.

    ``period`` must not decrease along ``order`` within an entity; by default it is
    derived from ``date_col`` (the first ordering column) by :func:`period_of`.
    """
    entity, order = list(entity), list(order)
    if period is None:
        period = period_of(df, entity, date_col or order[0], split_rows)
    split = period is not None
    base = df.withColumn(PART, period if split else F.lit(0).cast("bigint"))
    cols = base.columns
    pieces = [base.withColumn(OWN, F.lit(True))]
    if split and (back or ahead):
        parts = base.select(*entity, PART).distinct()
        parts = parts.withColumn("_pidx", F.row_number().over(Window.partitionBy(*entity).orderBy(PART)))
        for k, descending in ((back, True), (ahead, False)):
            if not k:
                continue
            ordering = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
            edge = base.withColumn("_rk", F.row_number().over(Window.partitionBy(*entity, PART).orderBy(*ordering)))
            edge = edge.where(F.col("_rk") <= k).drop("_rk")
            step = F.explode(F.sequence(F.lit(1), F.lit(k)))
            shifted = (
                join_on(edge, parts, [*entity, PART])
                .withColumn("_step", step)
                .withColumn("_pidx", F.col("_pidx") + (F.col("_step") if descending else -F.col("_step")))
                .drop(PART, "_step")
            )
            shifted = join_on(shifted, parts, [*entity, "_pidx"])
            near = Window.partitionBy(*entity, PART).orderBy(*ordering)
            shifted = shifted.withColumn("_rk", F.row_number().over(near)).where(F.col("_rk") <= k)
            pieces.append(shifted.select(*cols).withColumn(OWN, F.lit(False)))
    data = pieces[0]
    for p in pieces[1:]:
        data = data.unionByName(p)
    return EntityFrame(data, entity, order)


def complete_mean(c: str, frame: WindowSpec, n: int) -> Column:
    """Mean of ``c`` over ``frame``; NULL unless the frame holds ``n`` non-null values."""
    return F.when(F.count(F.col(c)).over(frame) == n, F.avg(F.col(c)).over(frame))


def rolling_mean(
    df: DataFrame,
    entity: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    n: int = 5,
    *,
    date_col: str | None = None,
    period: Column | None = None,
    split_rows: int = SPLIT_ROWS,
) -> DataFrame:
    """Trailing mean of each of ``cols`` over a row and the ``n - 1`` rows before it in
    the entity's order, under the column's own name.

    The mean is NULL unless all ``n`` values exist: fewer rows, or one NULL, blanks it
    (Spark's ``avg`` would skip NULLs, hence the count guard).
    """
    ef = entity_frame(df, entity, order, back=n - 1, date_col=date_col, period=period, split_rows=split_rows)
    frame = ef.rows(1 - n, 0)
    out = ef.data.select(
        *[F.col(c) for c in ef.data.columns if c not in cols],
        *[complete_mean(c, frame, n).alias(c) for c in cols],
    )
    return ef.own(out).select(*df.columns)


def next_value(
    df: DataFrame,
    entity: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    *,
    date_col: str | None = None,
    split_rows: int = SPLIT_ROWS,
) -> DataFrame:
    """Re-key each row to ``value`` of the entity's following row; NULL for the last."""
    ef = entity_frame(df, entity, order, back=0, ahead=1, date_col=date_col, split_rows=split_rows)
    res = ef.data.withColumn(out, F.lead(F.col(value), 1).over(ef.window))
    return ef.own(res)


def positions(
    df: DataFrame,
    entity: Sequence[str],
    order: Sequence[str],
    out: str = "position",
    split_rows: int = SPLIT_ROWS,
) -> DataFrame:
    """1-based position of each row in its entity's order.

    Exact and balanced for a huge entity: rows are numbered within ordered periods of
    ``order[0]`` and shifted by the sizes of the entity's earlier periods (a small
    per-period count table), instead of one window over the whole entity.
    """
    entity, order = list(entity), list(order)
    period = period_of(df, entity, order[0], split_rows)
    base = df.withColumn(PART, period if period is not None else F.lit(0).cast("bigint"))
    sizes = base.groupBy(*entity, PART).count()
    before = F.sum("count").over(Window.partitionBy(*entity).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.withColumn("_before", F.coalesce(before, F.lit(0))).drop("count")
    local = F.row_number().over(Window.partitionBy(*entity, PART).orderBy(*order))
    return (
        join_on(base.withColumn("_local", local), offsets, [*entity, PART])
        .withColumn(out, (F.col("_before") + F.col("_local")).cast("bigint"))
        .drop("_local", "_before", PART)
    )

