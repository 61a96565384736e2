"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.session import shared_dir


SALTS = 64


def with_least(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``rows`` with ``least``, the smallest ``value`` of all rows with the same ``key``, and
    ``size``, their number.

    The rows of each key are dealt over salts by their value. Every salt in use gets its own
    copy of the key's totals, so no task meets all rows of a very common key, and a rare
    one has no more copies than rows.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(value, F.lit(5)), F.lit(SALTS)).cast("int"))
    parts = salted.groupBy(key, "_salt").agg(F.min(value).alias("least"), F.count("*").alias("size"))
    # One bit of a long for each salt in use.
    totals = (parts.groupBy(key).agg(F.min("least").alias("least"), F.sum("size").alias("size"), F.expr("bit_or(shiftleft(1L, _salt))").alias("_used")))
    used = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda s: F.getbit("_used", s) == 1)
    return salted.join(totals.withColumn("_salt", F.explode(used)).drop("_used"), [key, "_salt"]).drop("_salt")


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them and itself."""
    return with_least(edges, "a", "b").select("a", "b", F.least("least", "a").alias("least"))


def _done(edges: DataFrame) -> bool:
    """Whether every node hangs on one other, which hangs on none itself."""
    ends = edges.select("a", F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionByName(
        edges.select(F.col("b").alias("a"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))
    roles = ends.groupBy("a").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return roles.where("hangs > 1 or (hangs > 0 and holds > 0)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node
    of ``edges`` (integer columns ``a`` and ``b``; nulls and loops are left out).

    Two steps alternate until every component is a star: each node hangs its larger neighbours on
    its smallest one, then its smaller neighbours and itself. Both keep components as
    they are and lead to stars in a few rounds; edges that are stars already take none. The
    edges of a node with very many neighbours are dealt over many tasks.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _done(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        small = _to_smallest(large)
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = small.where("a != b").distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
