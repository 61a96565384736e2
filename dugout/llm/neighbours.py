"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives every vector a long string of bits, one for the side of each of 63 random
planes. Rows that share a prefix are cut by a plane through their own middle, learned from
a sample, so that the strings also tell the vectors of a tight cluster apart. Vectors close to each other share long prefixes, so in a tree's sorted strings the
neighbours of a query's place are the rows with the longest common prefix, and going
outwards from there ascends to shorter ones. All trees ascend until they have met the same
number of rows, then the exact distance decides.

Each tree's sorted strings are cut into blocks of similar size, several times as long as a
query looks to either side. A query is also sent to the two blocks beside its own, so it
misses nothing beyond an edge, and the result does not depend on the number of partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BITS = 63
# Vectors that the planes are learned from, and the fewest of them that are cut in two.
SAMPLE, LEAF = 1 << 14, 16


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``_id`` and ``_vector`` of the rows that can be compared: not null or zero, every
    component finite, and as long as most others (of equally common lengths, the longest)."""
    rows = table.select(F.col(id_col).alias("_id"), F.col(vector_col).alias("_vector")).where(
        F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("_vector", lambda x: x != 0) & F.col("_id").isNotNull())
    size = F.size("_vector")
    usual = rows.groupBy(size.alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(size == (usual["n"] if usual else 0))


def _matrix(lists: pa.Array, rows: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(np.float64)


@dataclass
class Forest:
    """For each tree and bit, ``middle`` has where the plane cuts each group of rows with a
    common prefix, and ``after`` the groups on its two sides; groups too small to be cut
    further keep their number."""

    planes: np.ndarray
    middle: list[list[np.ndarray]]
    after: list[list[np.ndarray]]

    @classmethod
    def learn(cls, sample: np.ndarray, trees: int, seed: int) -> Forest:
        planes = np.random.default_rng(seed).standard_normal((sample.shape[1], trees * BITS))
        forest = cls(planes, [], [])
        for tree in range(trees):
            places = sample @ planes[:, tree * BITS: (tree + 1) * BITS]
            group, middle, after = np.zeros(len(sample), np.int64), [], []
            for place in places.T:
                size = np.bincount(group)
                ordered = place[np.lexsort((place, group))]
                first = np.cumsum(size) - size
                middle.append((ordered[first + (size - 1) // 2] + ordered[first + size // 2]) / 2)
                side = place > middle[-1][group]
                # A side without sampled rows is no group.
                full = np.bincount(group[side], minlength=len(size))
                cut = (size >= 2 * LEAF) & (full > 0) & (full < size)
                start = np.cumsum(1 + cut) - 1 - cut
                after.append(np.stack([start, start + cut], axis=1))
                group = after[-1][group, side.astype(np.int64)]
            forest.middle.append(middle)
            forest.after.append(after)
        return forest

    def strings(self, rows: np.ndarray) -> np.ndarray:
        """For each row and tree, the bit string as a number that sorts like it."""
        found = np.zeros((len(rows), len(self.middle)), np.int64)
        for tree, (middle, after) in enumerate(zip(self.middle, self.after)):
            group = np.zeros(len(rows), np.int64)
            for place, cut, sides in zip((rows @ self.planes[:, tree * BITS: (tree + 1) * BITS]).T, middle, after):
                side = (place > cut[group]).astype(np.int64)
                found[:, tree] = found[:, tree] * 2 + side
                group = sides[group, side]
        return found


def _hash(vectors: DataFrame, forest: Forest, edges: list[np.ndarray]) -> DataFrame:
    """Adds ``_places``: for each tree, the bit string and the number of its block, which
    ``edges`` (the first string of every block but the first) decide."""
    shared = vectors.sparkSession.sparkContext.broadcast((forest, edges))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            forest, edges = shared.value
            strings = forest.strings(_matrix(batch.column(batch.schema.get_field_index("_vector")), batch.num_rows))
            blocks = np.stack([np.searchsorted(e, own, "right") for e, own in zip(edges, strings.T)], axis=1)
            cuts = pa.array(np.arange(len(strings) + 1, dtype=np.int32) * strings.shape[1])
            places = pa.StructArray.from_arrays([pa.array(strings.reshape(-1)), pa.array(blocks.reshape(-1))], names=["string", "block"])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(cuts, places)],
                                             names=[*batch.schema.names, "_places"])

    from pyspark.sql.types import ArrayType, LongType, StructField, StructType

    place = StructType([StructField("string", LongType()), StructField("block", LongType())])
    return vectors.mapInArrow(run, StructType([*vectors.schema.fields, StructField("_places", ArrayType(place))]))


def _search(reach: int, k: int):
    """Over rows sorted by block and string: for each query, the ``k`` nearest of the
    ``reach`` rows on either side."""

    def block(rows: dict[str, np.ndarray], ids: pa.Array, first: int, stop: int) -> Iterator[tuple]:
        own, query, vector = rows["block"], rows["query"], rows["vector"]
        for at in np.flatnonzero(query[first:stop] >= 0) + first:
            low, high = max(0, at - reach), at + reach + 1
            near = np.flatnonzero((own[low:high] == own[at]) & (query[low:high] < 0)) + low
            if len(near):
                distance = np.sqrt(((vector[near] - vector[at]) ** 2).sum(1))
                order = np.lexsort((rows["least"][near], distance))[:k]
                for n, d in zip(near[order].tolist(), distance[order].tolist()):
                    yield int(query[at]), ids[n].as_py(), d

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        done, size = 0, 0

        def found(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, done, size
            table = pa.Table.from_batches(held).combine_chunks()
            rows = {c: table.column(f"_{c}").to_numpy() for c in ("block", "query", "least")}
            rows["vector"] = table.column("_vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1).astype(np.float64)
            stop = len(table) if last else len(table) - reach
            near = list(block(rows, table.column("_ids").combine_chunks(), done, stop))
            if near:
                query, ids, distance = zip(*near)
                yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(ids, pa.list_(pa.int64())),
                                                  pa.array(distance, pa.float64())], names=["_query", "_ids", "score"])
            keep = max(0, stop - reach)
            held, done, size = table.slice(keep).to_batches(), stop - keep, len(table) - keep

        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= 4 * reach + 20_000:
                yield from found(False)
        if size:
            yield from found(True)

    return run


def nearest(table: DataFrame, wanted, *, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
            trees: int = 16, reach: int | None = None, seed: int = 5) -> DataFrame:
    """The ``k`` nearest rows of each row for which ``wanted`` (a condition on ``id_col``)
    holds: ``query_id``, ``rank`` from 1, the neighbour's ``id_col`` and ``score``, its
    Euclidean distance. Ties go to the smaller id. Ids are integers.

    ``reach`` is how many places each tree looks to either side. By default it grows with
    the number of rows to the power 0.65, which finds nine in ten neighbours even of vectors
    without any clusters; clustered ones need far less. Rows that repeat a vector share one
    place in the index, with the ``k + 1`` smallest of their ids, which are all that can be
    among the nearest. Null ids and unusable vectors take no part.
    """
    rows = usable_vectors(table, id_col, vector_col).withColumn("_id", F.col("_id").cast("long"))
    first = Window.partitionBy("_vector").orderBy("_id")
    index = (rows.distinct().withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1)
             .groupBy("_vector").agg(F.array_sort(F.collect_list("_id")).alias("_ids")))
    asked = rows.where(wanted(F.col("_id"))).distinct()
    queries = asked.groupBy("_vector").agg(F.min("_id").alias("_query"))
    count = rows.count()
    if reach is None:
        reach = max(200, int(1.6 * count ** 0.65))
    # Drawn by a hash of the vector, so that repeated ones count once.
    draw = F.pmod(F.xxhash64("_vector", F.lit(seed)), F.lit(1 << 30)) < int(min(1.0, SAMPLE / max(1, count)) * (1 << 30))
    drawn = rows.where(draw).select("_vector").distinct().toArrow()
    sample = _matrix(drawn.column(0).combine_chunks(), len(drawn)) if len(drawn) else np.zeros((0, 0))
    forest = Forest.learn(sample, trees, seed)
    step = max(4 * LEAF, int(4 * reach * min(1.0, SAMPLE / max(1, count))))
    edges = [np.sort(own)[step: max(step, len(own) - step // 2): step] for own in forest.strings(sample).T]
    empty = F.array().cast("array<bigint>")
    both = index.select("_vector", "_ids", F.lit(-1).cast("long").alias("_query")).unionByName(
        queries.select("_vector", empty.alias("_ids"), F.lit(0).cast("long").alias("_query"), F.col("_query").alias("_own")),
        allowMissingColumns=True)
    both = both.select("_vector", "_ids", F.coalesce("_own", "_query").alias("_query"),
                       F.coalesce(F.try_element_at("_ids", F.lit(1)), F.lit(0)).alias("_least"))
    block = F.col("_place.block")
    visited = F.when(F.col("_query") >= 0, F.array(block - 1, block, block + 1)).otherwise(F.array(block))
    places = (_hash(both, forest, edges).select("_vector", "_ids", "_query", "_least", F.posexplode("_places").alias("_tree", "_place"))
              .select("_vector", "_ids", "_query", "_least", "_tree", F.col("_place.string").alias("_string"), F.explode(visited).alias("_block"))
              .withColumn("_block", F.col("_tree").cast("long") * (1 << 32) + F.col("_block"))
              .repartition("_block").sortWithinPartitions("_block", "_string", "_least"))
    near = (places.mapInArrow(_search(reach, k + 1), "_query long, _ids array<long>, score double")
            .select("_query", F.explode("_ids").alias("_near"), "score").groupBy("_query", "_near").agg(F.min("score").alias("score")))
    best = Window.partitionBy("_query").orderBy("score", "_near")
    near = near.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1).drop("_n")
    members = asked.join(queries, "_vector").select(F.col("_id").alias("query_id"), "_query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "_near"))
    return (members.join(near, "_query").where("query_id != _near").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("_near").alias(id_col), "score"))


def neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all of them."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), lambda i: i % 100 == 0)
