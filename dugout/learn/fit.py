"""Data-parallel fitting and batch scoring of the network on Spark.

Fitting follows parallel SGD with periodic model averaging (Zinkevich et al. 2010;
McMahan et al. 2017). Training rows are numbered into batches in the order of a hash of
their key, and consecutive whole batches make a shard. The number of shards depends on the
rows only, so the fitted model does not depend on the cluster. Each epoch is one Spark job:
every shard starts from the broadcast weights and Adam state, shuffles its rows with a
generator seeded by (seed, epoch, shard) and returns its weights; these are averaged by row
count.
The same job scores the held-out rows with the starting weights, so the validation loss of
epoch ``e`` comes from job ``e + 1``.

Larger tables make longer shards, not more of them, so the weights that an epoch moves do
not grow with the rows. A task reads its shard in windows and shuffles within each, so its
memory does not grow either. A lost executor reruns its shard from the checkpoint with the
same seed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.learn import network
from dugout.session import shared_dir

try:
    from pyspark import cloudpickle

    # Ship the NumPy network and the task-side helpers by value, so executors need no
    # installed copy of this package.
    cloudpickle.register_pickle_by_value(network)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

# Batches of a shard at least, shards at most (and so tasks that fit at once), and batches
# that a task holds and shuffles together.
SHARD_BATCHES = 64
MAX_SHARDS = 48
WINDOW_BATCHES = 2_048
# Rows that pass through the network together when scoring.
SCORED_ROWS = 1_024

ROUND_SCHEMA = "n long, sse double, steps long, vn long, vsse double, w binary, m binary, v binary"
ROUND = pa.schema([("n", pa.int64()), ("sse", pa.float64()), ("steps", pa.int64()), ("vn", pa.int64()), ("vsse", pa.float64()),
                   ("w", pa.binary()), ("m", pa.binary()), ("v", pa.binary())])


@dataclass
class FitResult:
    weights: np.ndarray
    history: list[tuple[int, float, float]] = field(default_factory=list)
    train_rows: int = 0
    test_rows: int = 0
    test_mse: float | None = None
    steps: int = 0


def number_batches(df: DataFrame, order: str, size: int, ties: Sequence[str] = ()) -> DataFrame:
    """Add ``batch``: rows of each ``split`` in ``order`` (a 64-bit hash), ``size`` to a batch.
    Training rows beyond the last full batch are left out.

    Rows are counted within 1,024 ranges of the hash and shifted by the sizes of the
    ranges before, a small table, so the numbering is global without one big task.
    """
    ranged = df.withColumn("_range", F.shiftright(order, 54))
    sizes = ranged.groupBy("split", "_range").agg(F.count(F.lit(1)).alias("_c"))
    whole = Window.partitionBy("split")
    before = F.sum("_c").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    shifts = sizes.select("split", "_range", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_c").over(whole).alias("_n"))
    place = F.row_number().over(Window.partitionBy("split", "_range").orderBy(order, *ties)) - 1
    numbered = ranged.withColumn("_place", place).join(shifts, ["split", "_range"]).withColumn(
        "batch", F.floor((F.col("_before") + F.col("_place")) / size).cast("bigint"))
    full = (F.col("split") != "train") | (F.col("batch") < F.floor(F.col("_n") / size))
    return numbered.where(full).drop("_range", "_place", "_before", "_n")


def _rows(batch: pa.RecordBatch, split: str, n_in: int) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and labels of the rows of one split."""
    chosen = np.asarray(batch.column("split").to_pylist(), dtype=object) == split
    x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, n_in)
    return x[chosen], batch.column("label").to_numpy(zero_copy_only=False)[chosen]


def _windows(parts: Iterable[tuple[np.ndarray, np.ndarray]], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same rows in pieces of ``size``, the last one shorter."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part[1])
        while n >= size:
            x, y = (np.concatenate(c) for c in zip(*held))
            yield x[:size], y[:size]
            held, n = [(x[size:], y[size:])], n - size
    if n:
        yield tuple(np.concatenate(c) for c in zip(*held))


def fit(
    spark: SparkSession,
    rows: DataFrame,
    n_in: int,
    layers: Sequence[int],
    start: np.ndarray,
    *,
    epochs: int = 50,
    batch: int = 32,
    lr: float = 1e-4,
    dropout: float = 0.2,
    seed: int = 123456,
    shard_batches: int = SHARD_BATCHES,
) -> FitResult:
    """Fit on ``rows`` (``features array<double>``, ``label double``, ``split`` in
    'train'/'test', ``key bigint`` a hash of the row's key) from ``start`` weights."""
    layers = list(layers)
    counts = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    n_train, n_test = int(counts.get("train", 0)), int(counts.get("test", 0))
    shard_batches = max(shard_batches, math.ceil(n_train // batch / MAX_SHARDS))
    shards = max(1, math.ceil(n_train // batch / shard_batches))
    shared_dir(spark)
    shard = F.when(F.col("split") == "train", F.floor(F.col("batch") / shard_batches)).otherwise(F.col("batch") % shards)
    prepared = (
        number_batches(rows.select("features", F.col("label").cast("double").alias("label"), "split", "key"), "key", batch)
        .withColumn("shard", shard.cast("int"))
        .repartitionById(shards, "shard")
        .sortWithinPartitions("split", "key")
        .checkpoint(eager=True)
    )
    weights = np.array(start, dtype=np.float64)
    result = FitResult(weights, train_rows=n_train, test_rows=n_test)
    m, v, t = np.zeros_like(weights), np.zeros_like(weights), 0
    train_losses: list[float] = []
    sc = spark.sparkContext
    for e in range(1, epochs + 2):
        train_now = e <= epochs
        f32 = network.TRAIN_DTYPE
        bc = sc.broadcast((weights.astype(f32), m.astype(f32), v.astype(f32), t))

        def run(batches, bc=bc, e=e, train_now=train_now):
            # A partition is a shard.
            shard = TaskContext.get().partitionId()
            w0, m0, v0, t0 = bc.value
            w, opt = w0.copy(), network.Adam(len(w0), lr=lr, m=m0, v=v0, t=t0, dtype=network.TRAIN_DTYPE)
            rng = np.random.default_rng([seed, e, shard])
            seen = dict.fromkeys(("n", "sse", "steps", "vn", "vsse"), 0)

            def training_parts():
                for part in batches:
                    x, y = _rows(part, "test", n_in)
                    seen["vn"] += len(y)
                    seen["vsse"] += _sse(w0, x, y, n_in, layers)
                    if train_now:
                        yield _rows(part, "train", n_in)

            for x, y in _windows(training_parts(), batch * WINDOW_BATCHES):
                sse, _, steps = network.train_epoch(w, opt, x, y, n_in, layers, batch, dropout, rng)
                seen["n"] += len(y)
                seen["sse"] += sse
                seen["steps"] += steps
            vectors = [x.tobytes() for x in (w, opt.m, opt.v)] if seen["steps"] else [None] * 3
            yield pa.RecordBatch.from_pylist([seen | dict(zip("wmv", vectors))], schema=ROUND)

        total = prepared.mapInArrow(run, ROUND_SCHEMA).rdd.treeAggregate(None, _add_shard, _merge_totals)
        bc.unpersist()
        vn, vsse = (total["vn"], total["vsse"]) if total else (0, 0.0)
        if e > 1:
            result.history.append((e - 1, train_losses[-1], vsse / vn if vn else float("nan")))
        if not train_now:
            result.test_mse = vsse / vn if vn else None
            break
        if total and total["trained_rows"]:
            weights = total["w"] / total["trained_rows"]
            m = total["m"] / total["trained_rows"]
            v = total["v"] / total["trained_rows"]
            t += int(round(total["steps"] / total["trained_shards"]))
            result.steps += total["steps"]
        rows_seen = total["steps"] * batch if total else 0
        train_losses.append(total["sse"] / rows_seen if rows_seen else float("nan"))
    result.weights = np.asarray(weights)
    return result


def _add_shard(acc: dict | None, r) -> dict:
    """Fold one shard's round result into running sums (weights weighted by its rows)."""
    part = {"vn": r["vn"], "vsse": r["vsse"], "sse": r["sse"], "steps": r["steps"],
            "trained_rows": 0, "trained_shards": 0, "w": 0.0, "m": 0.0, "v": 0.0}
    if r["steps"]:
        part.update(trained_rows=r["n"], trained_shards=1)
        for f in ("w", "m", "v"):
            part[f] = np.frombuffer(r[f], dtype=network.TRAIN_DTYPE).astype(np.float64) * r["n"]
    return part if acc is None else _merge_totals(acc, part)


def _merge_totals(a: dict | None, b: dict | None) -> dict | None:
    if a is None or b is None:
        return a if b is None else b
    return {k: a[k] + b[k] for k in a}


def _sse(w: np.ndarray, x: np.ndarray, y: np.ndarray, n_in: int, layers) -> float:
    w, total = w.astype(np.float64, copy=False), 0.0
    for at in range(0, len(y), SCORED_ROWS):
        err = network.forward(w, x[at:at + SCORED_ROWS], n_in, layers) - y[at:at + SCORED_ROWS]
        total += float(err @ err)
    return total


def score(df: DataFrame, feature_cols: Sequence[str], weights: np.ndarray, n_in: int, layers: Sequence[int],
          out: str = "pred") -> DataFrame:
    """Add ``out``: the network's prediction per row; NULL when any input is NULL.

    A scalar pandas UDF scores Arrow batches with the broadcast weights.
    """
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast((np.asarray(weights, dtype=np.float64), list(layers)))

    @F.pandas_udf(T.DoubleType())
    def predict(*cols: pd.Series) -> pd.Series:
        w, lay = bc.value
        x = np.column_stack([c.to_numpy(dtype=np.float64, na_value=np.nan) for c in cols])
        bad = np.isnan(x).any(axis=1)
        x = np.nan_to_num(x)
        y = np.concatenate([network.forward(w, x[at:at + SCORED_ROWS], n_in, lay) for at in range(0, len(x), SCORED_ROWS)] or [np.zeros(0)])
        y[bad] = np.nan
        return pd.Series(y).where(~bad, None)

    pred = predict(*[F.col(c).cast("double") for c in feature_cols])
    return df.withColumn(out, pred)
