"""Min-max scaling over a whole table or within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions import minmax
from dugout.session import shared_dir


def column_ranges(df: DataFrame, cols: Sequence[str]) -> tuple[list[float | None], list[float | None]]:
    """Min and max of each column over the table: one aggregate, two numbers per column."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"mn{i}") for i, c in enumerate(cols)],
                 *[F.max(F.col(c).cast("double")).alias(f"mx{i}") for i, c in enumerate(cols)]).first()
    return [row[f"mn{i}"] for i in range(len(cols))], [row[f"mx{i}"] for i in range(len(cols))]


def scale_with(df: DataFrame, cols: Sequence[str], mins, maxs, constant=None) -> DataFrame:
    """Scale each column with given ranges; ``constant`` where a range is empty."""
    exprs = {c: minmax(F.col(c).cast("double"), F.lit(lo).cast("double"), F.lit(hi).cast("double"), constant)
             for c, lo, hi in zip(cols, mins, maxs)}
    return df.withColumns(exprs)


def minmax_scale(df: DataFrame, cols: Sequence[str], constant=None) -> DataFrame:
    """``(x - min) / (max - min)`` with the ranges of the whole table (NULL, or
    ``constant``, for a constant column). The ranges are fetched once as literals."""
    mins, maxs = column_ranges(df, cols)
    return scale_with(df, cols, mins, maxs, constant)


def minmax_scale_by(df: DataFrame, cols: Sequence[str], by: Sequence[str], constant=None) -> DataFrame:
    """The same scaling refitted within each group of ``by``.

    Ranges come from a grouped aggregate joined back on ``by`` (not a window), so a
    very large group is aggregated map-side. They are written before the join, so that
    adaptive execution can split the rows of such a group.
    """
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(F.col(c).cast("double")).alias(f"_mn{i}"), F.max(F.col(c).cast("double")).alias(f"_mx{i}")]
    shared_dir(df.sparkSession)
    ranges = df.groupBy(*by).agg(*aggs).checkpoint()
    joined = df.join(ranges, list(by), "left")
    exprs = {c: minmax(F.col(c).cast("double"), F.col(f"_mn{i}"), F.col(f"_mx{i}"), constant) for i, c in enumerate(cols)}
    return joined.withColumns(exprs).drop(*[f"_mn{i}" for i in range(len(cols))], *[f"_mx{i}" for i in range(len(cols))])
