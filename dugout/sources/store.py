"""Keyed Parquet stores where the first write wins.

A store never updates a stored row: a batch adds only rows whose key is absent, and
within the batch the earliest row of each key. Reapplying a batch, or restarting a job
after a failure, therefore adds nothing. Spark's file commit protocol makes each
append all-or-nothing; a store expects one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dugout.sources.tables import earliest_per_key


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_store(spark: SparkSession, path: str, schema) -> DataFrame:
    """The store's rows, or an empty table when nothing was written yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def absent_rows(new: DataFrame, stored: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``new`` whose key is not in ``stored``; the earliest in ``order`` per key."""
    keys = list(keys)
    batch = earliest_per_key(new, keys, order) if order else new.dropDuplicates(keys)
    return batch.join(stored.select(*keys), keys, "left_anti")


def insert_if_absent(
    spark: SparkSession,
    new: DataFrame,
    store_path: str,
    keys: Sequence[str],
    order: Sequence[str] | None = None,
    partition_by: Sequence[str] | None = None,
    filtered: bool = False,
) -> DataFrame:
    """Append to the store at ``store_path`` the rows of ``new`` whose key it lacks and
    return the store afterwards. Columns are those of ``new``.

    With ``filtered``, only files that may hold a key of ``new`` are read (see
    :mod:`dugout.sources.key_filters`): for small batches and large stores.
    """
    cols = new.columns
    stored = read_store(spark, store_path, new.schema)
    if filtered and path_exists(spark, store_path):
        from dugout.sources.key_filters import files_with_keys

        files = files_with_keys(new, store_path, keys)
        if files is not None:
            reader = spark.read.option("basePath", store_path).schema(new.schema)
            stored = reader.parquet(*files) if files else spark.createDataFrame([], new.schema)
    fresh = absent_rows(new, stored, keys, order).select(*cols)
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(store_path)
    return spark.read.schema(new.schema).parquet(store_path).select(*cols)


def seed_store(spark: SparkSession, rows: DataFrame, store_path: str) -> DataFrame:
    """Write ``rows`` as the initial content of a new store."""
    rows.write.mode("errorifexists").parquet(store_path)
    return spark.read.schema(rows.schema).parquet(store_path)
