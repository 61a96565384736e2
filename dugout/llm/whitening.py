"""Whitening of vectors: turned to their main directions, each with variance one.

The directions are eigenvectors of the covariance matrix, which is never built. A
Jacobi-Davidson search keeps a small orthonormal basis and takes the best approximations in
it (Rayleigh-Ritz). For each one that is not exact yet, an inner MINRES run solves the
projected correction equation, and the correction widens the basis. Exact ones are locked
and taken out of the search. All of this needs only products of the covariance with a few
vectors at a time: one pass of the cluster over the centred rows each.

Entries are put on a grid of integers first, so counts and sums are exact in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.session import fresh_path

GRID, OFFSET = 1024, 100_000
# Entries this large have no place on the grid.
LIMIT = float(1 << 40)
BLOCK_BYTES = 4 << 20
EPS = float(np.finfo(np.float64).eps)


def minres(apply: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, steps: int) -> np.ndarray:
    """``steps`` of the minimal residual method for ``apply(x) = wanted``, for all columns at
    once; ``apply`` is symmetric for each column."""
    solution, older, old = (np.zeros_like(wanted) for _ in range(3))
    size = np.linalg.norm(wanted, axis=0)
    last, this = np.zeros_like(wanted), wanted / np.where(size > 0, size, 1)
    left, beta = size.copy(), np.zeros_like(size)
    cos, cos_old, sin, sin_old = np.ones_like(size), np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    for _ in range(steps):
        new = apply(this)
        alpha = (this * new).sum(0)
        new = new - alpha * this - beta * last
        after = np.linalg.norm(new, axis=0)
        diagonal = cos * alpha - cos_old * sin * beta
        length = np.hypot(diagonal, after)
        going = length > EPS * size
        length = np.where(going, length, 1)
        step = (this - (sin * alpha + cos_old * cos * beta) * old - sin_old * beta * older) / length
        cos_old, cos, sin_old, sin = cos, np.where(going, diagonal / length, 1), sin, np.where(going, after / length, 0)
        solution += np.where(going, cos * left, 0) * step
        left = -sin * left
        older, old, last, beta = old, step, this, after
        this = new / np.where(after > 0, after, 1)
    return solution


def _orthonormal(new: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal columns of ``others``."""
    known = np.hstack(others)
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(np.float64).tiny)
    for _ in range(2):
        new = new - known @ (known.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-10]
    return new


def leading_components(product: Callable[[np.ndarray], np.ndarray], dimensions: int, wanted: int, *, steps: int = 3,
                       rounds: int = 200, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix without negative ones, in
    falling order, and their unit eigenvectors as columns. ``product`` multiplies the matrix
    with the columns of an array. A search that is not exact after ``rounds`` is an error.

    ``wanted`` more directions than are missing get corrected as well, in the same products:
    the wider basis saves more passes than longer inner runs would."""
    draw = np.random.default_rng(seed)
    widest = 12 * wanted
    locked, values = np.zeros((dimensions, 0)), np.zeros(0)
    basis = np.linalg.qr(draw.standard_normal((dimensions, min(dimensions, 2 * wanted))))[0]
    image = product(basis)
    largest = 0.0
    for _ in range(rounds):
        found, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        basis, image, found = basis @ turn[:, ::-1], image @ turn[:, ::-1], found[::-1]
        largest = max(largest, found[0])
        missing = wanted - len(values)
        tried = min(basis.shape[1], missing + wanted)
        off = image[:, :tried] - basis[:, :tried] * found[:tried]
        off -= locked @ (locked.T @ off)
        exact = np.linalg.norm(off[:, :missing], axis=0) <= 8 * np.sqrt(dimensions) * EPS * largest
        # Only a leading group is locked, so that no larger value is found after a smaller one.
        done = int(np.argmin(np.append(exact, False)))
        if done:
            locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, found[:done])
            basis, image, off, found = basis[:, done:], image[:, done:], off[:, done:], found[done:]
            missing, tried = missing - done, tried - done
        if not missing:
            order = np.argsort(-values, kind="stable")
            return np.maximum(values[order], 0), locked[:, order]
        if basis.shape[1] > widest - tried:
            basis, image = basis[:, : 2 * tried], image[:, : 2 * tried]
        near = np.hstack([locked, basis[:, :tried]])

        def aside(x: np.ndarray) -> np.ndarray:
            return x - near @ (near.T @ x)

        shift = found[:tried]
        more = minres(lambda x: aside(product(x) - shift * x), -aside(off), steps)
        new = _orthonormal(more, locked, basis)
        if not new.shape[1]:
            new = _orthonormal(draw.standard_normal((dimensions, 1)), locked, basis)
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"{wanted - len(values)} components are not exact after {rounds} rounds")


@dataclass
class Whitening:
    """``sums`` has the exact sum of each dimension over ``n`` vectors on the grid, ``trace``
    the sum of their variances. ``variances`` belong to the columns of ``components``."""

    n: int
    sums: np.ndarray
    trace: float
    variances: np.ndarray
    components: np.ndarray
    identity_error: float

    def __call__(self, grid: np.ndarray) -> np.ndarray:
        """The whitened coordinates of grid vectors; NaN where a direction has no variance."""
        flat = self.variances <= EPS * len(self.sums) * self.trace
        return centred(grid, self.n, self.sums) @ self.components / np.where(flat, np.nan, np.sqrt(self.variances))


def centred(grid: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    whole = np.floor_divide(sums, n)
    return (grid - whole) - (sums - whole * n) / n


def usable(table: DataFrame, vector_col: str) -> DataFrame:
    """The rows with a vector whose entries are all finite and below ``LIMIT``. Of vectors of
    several lengths only the commonest one counts (the longest of equally common ones)."""
    vector = F.col(vector_col)
    rows = table.where(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT)) & (F.size(vector) > 0))
    usual = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size(vector) == (usual["n"] if usual else 0))


def to_grid(vectors: pa.Array) -> np.ndarray:
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(GRID * entries).astype(np.int64).reshape(len(vectors), -1) + OFFSET


def _blocks(rows: DataFrame, vector_col: str) -> DataFrame:
    """The grid vectors, many to a row, as a written table that every pass reads."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                grid = to_grid(batch.column(0))
                step = max(1, BLOCK_BYTES // (8 * grid.shape[1]))
                parts = [grid[a: a + step].tobytes() for a in range(0, len(grid), step)]
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], names=["block"])

    path = fresh_path(rows.sparkSession, "vector_blocks")
    # Many small files would make every pass a crowd of tiny tasks.
    rows.select(vector_col).hint("rebalance").mapInArrow(run, "block binary").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _total(blocks: DataFrame, dimensions: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks, added up in a tree of tasks."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                own = part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, dimensions))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str])], names=["total", "kind"])

    def added(a, b):
        return b if a is None else a if b is None else a + b

    parts = blocks.mapInArrow(run, "total binary, kind string").rdd
    return parts.treeAggregate(None, lambda total, row: added(total, np.frombuffer(row["total"], row["kind"])), added)


def fit_whitening(table: DataFrame, vector_col: str = "embedding", components: int = 8) -> Whitening | None:
    """Learn the ``components`` directions of largest variance (all, if there are fewer) from
    every usable vector of ``table``; None if there is no such vector."""
    rows = usable(table, vector_col)
    first = rows.select(F.size(vector_col)).first()
    if first is None:
        return None
    size = first[0]
    blocks = _blocks(rows, vector_col)
    sums = _total(blocks, size, lambda x: np.append(x.sum(0), len(x)))
    n, sums = int(sums[-1]), sums[:-1]
    trace = float(_total(blocks, size, lambda x: np.array([(centred(x, n, sums) ** 2).sum()]))[0]) / n

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            own = centred(x, n, sums)
            return (own.T @ (own @ columns)).ravel()

        return _total(blocks, size, part).reshape(columns.shape) / n

    variances, directions = leading_components(product, size, min(components, size))
    model = Whitening(n, sums, trace, variances, directions, 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        own = model(x)
        return (own.T @ own).ravel()

    off = _total(blocks, size, products).reshape(len(variances), -1) / n - np.eye(len(variances))
    model.identity_error = float(np.nanmax(np.abs(off))) if np.isfinite(off).any() else 0.0
    return model


def whiten(table: DataFrame, model: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col``, ``whitened`` (an array with one coordinate for each component) and
    ``deviation`` for every usable row of ``table``.

    ``deviation`` is the squared distance from the mean times the squared number of fitted
    vectors, exact on the grid, or null where a long cannot hold it. A coordinate is null if
    its component has no variance. An empty model gives no rows.
    """
    rows = usable(table, vector_col) if model else table.limit(0)
    shared = table.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                model, grid = shared.value, to_grid(batch.column(1))
                off = centred(grid, model.n, model.sums) * model.n
                large = (off ** 2).sum(1) >= 2.0 ** 63 * (1 - 1e-9)
                off = np.where(large[:, None], 0, grid * model.n - model.sums)
                found = model(grid)
                cuts = pa.array(np.arange(len(grid) + 1, dtype=np.int32) * found.shape[1])
                lists = pa.ListArray.from_arrays(cuts, pa.array(found.ravel(), from_pandas=True))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array((off ** 2).sum(1), mask=large)],
                                                 names=[id_col, "whitened", "deviation"])

    made = f"`{id_col}` {table.schema[id_col].dataType.simpleString()}, whitened array<double>, deviation long"
    return rows.select(id_col, vector_col).mapInArrow(run, made)


def whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings: a row for each vector and component, with the share of the
    variance that the component explains."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    model = fit_whitening(table)
    shares = [float(v / model.trace) if model.trace else 0.0 for v in model.variances] if model else []
    explained = F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("component") - 1)
    rows = whiten(table, model).select("vec_id", "deviation", F.posexplode("whitened").alias("component", "whitened"))
    return rows.withColumn("component", F.col("component") + 1).select(
        "vec_id", "component", F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))
