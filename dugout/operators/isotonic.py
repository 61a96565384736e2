"""A curve that never falls: the chance of an outcome as a function of a score."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURVE = "value double, hits long, rows long"


def _pool(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Over blocks in order of value: join neighbours until each block's share of hits is above
    that of the one before. Whole numbers are compared, so ties are exact."""
    values, hits, rows = [], [], []
    for frame in frames:
        for v, h, n in zip(frame["value"].tolist(), frame["hits"].tolist(), frame["rows"].tolist()):
            while rows and hits[-1] * n >= h * rows[-1]:
                v, h, n = values.pop(), h + hits.pop(), n + rows.pop()
            values.append(v)
            hits.append(h)
            rows.append(n)
    yield pd.DataFrame({"value": np.array(values, float), "hits": np.array(hits, np.int64), "rows": np.array(rows, np.int64)})


def isotonic_curve(df: DataFrame, value: str, hit: str) -> DataFrame:
    """The least-squares fit of the boolean ``hit`` among all curves that never fall as
    ``value`` grows: the first ``value`` of each step, with its ``hits`` and ``rows``.

    Ranges of values are pooled on their own first. What is left of them goes through one
    task: steps have different, rising shares of hits, so ``n`` rows make at most about
    ``n ** (2 / 3)`` of them.
    """
    points = df.groupBy(F.col(value).cast("double").alias("value")).agg(F.count_if(hit).alias("hits"), F.count(F.lit(1)).alias("rows"))
    parts = points.repartitionByRange("value").sortWithinPartitions("value").mapInPandas(_pool, CURVE)
    return parts.repartition(1).sortWithinPartitions("value").mapInPandas(_pool, CURVE)


def apply_curve(df: DataFrame, curve: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: the share of hits of the step that holds at ``value``, or of the first step
    below all of them; NULL for an empty curve."""
    steps = curve.orderBy("value").toPandas()
    if steps.empty:
        return df.withColumn(out, F.lit(None).cast("double"))
    shared = df.sparkSession.sparkContext.broadcast((steps["value"].to_numpy(), (steps["hits"] / steps["rows"]).to_numpy()))

    @F.pandas_udf("double")
    def chance(x: pd.Series) -> pd.Series:
        values, shares = shared.value
        found = shares[np.maximum(np.searchsorted(values, x.to_numpy(float, na_value=np.nan), "right") - 1, 0)]
        return pd.Series(found).where(x.notna().to_numpy())

    return df.withColumn(out, chance(F.col(value).cast("double")))
