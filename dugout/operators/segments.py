"""Change points: where the level of a series shifts for good."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT = "column string, segment int, from_month date, to_month date, rows long, mean double, shift double"


def best_cuts(n: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """The first places of the segments that cost least: squared distances from each segment's
    mean plus ``penalty`` for every cut. ``n``, ``total`` and ``squares`` sum up the values of
    each place, their squares included. Ties go to fewer cuts."""
    sums = [np.append(0, np.cumsum(x)) for x in (n, total, squares)]
    slack = 1e-9 * max(sums[2][-1], penalty)
    best, cuts, start = [0.0], [-1], [0]
    for end in range(1, len(n) + 1):
        count, whole, square = (s[end] - s[:end] for s in sums)
        cost = np.array(best) + np.maximum(square - whole ** 2 / count, 0) + penalty * (np.arange(end) > 0)
        near = np.flatnonzero(cost <= cost.min() + slack)
        pick = int(near[np.argmin(np.array(cuts)[near])])
        best.append(float(cost[pick]))
        cuts.append(cuts[pick] + 1)
        start.append(pick)
    found, end = [], len(n)
    while end:
        found.append(start[end])
        end = start[end]
    return found[::-1]


def _segments(months: pd.DataFrame) -> pd.DataFrame:
    """The segments of one column; ``months`` has as many rows as calendar months."""
    months = months.sort_values("month")
    n, total, squares = (months[c].to_numpy(float) for c in ("n", "total", "squares"))
    rows = n.sum()
    variance = max(squares.sum() - total.sum() ** 2 / rows, 0) / (rows - 1) if rows > 1 else 0.0
    first = np.array(best_cuts(n, total, squares, 3 * variance * np.log(rows)))
    last = np.append(first[1:], len(n)) - 1
    count = np.add.reduceat(n, first)
    mean = np.add.reduceat(total, first) / count + months["centre"].iloc[0]
    day = months["month"].to_numpy()
    return pd.DataFrame({"column": months["column"].iloc[0], "segment": np.arange(1, len(first) + 1), "from_month": day[first], "to_month": day[last],
                         "rows": count.astype(np.int64), "mean": mean, "shift": np.append(np.nan, np.diff(mean))}).replace({np.nan: None})


def change_points(df: DataFrame, ranges: dict[str, tuple[float, float]], date_col: str) -> DataFrame:
    """Cut the months of each column of ``ranges`` into segments of about the same level.

    Values outside the column's range (low, high) are left out, and so are months without
    any. One pass sums up each month; the search then runs over months only.
    """
    kept = {c: F.when(F.col(c).between(lo, hi), F.col(c).cast("double") - (lo + hi) / 2) for c, (lo, hi) in ranges.items() if lo is not None}
    if not kept:
        return df.sparkSession.createDataFrame([], SEGMENT)
    aggs = [f(x).alias(f"_{c}_{n}") for c, x in kept.items() for n, f in (("n", F.count), ("total", F.sum), ("squares", lambda v: F.sum(v * v)))]
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(sum(ranges[c]) / 2).alias("centre"), *[F.col(f"_{c}_{n}").alias(n) for n in ("n", "total", "squares")])
                     for c in kept])
    months = df.groupBy(F.trunc(date_col, "month").alias("month")).agg(*aggs).select("month", F.inline(rows)).where("n > 0")
    return months.groupBy("column").applyInPandas(_segments, SEGMENT)
