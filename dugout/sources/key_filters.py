"""Which files of a keyed store may hold a key, so that an append need not read the rest.

For each file of a store the table ``<store>_filters`` keeps the range of its keys, if one of
them is an integer, and a Bloom filter of them all. Files without an entry, such as those of
an append that was cut off before its entries were written, get theirs on the next use.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.sources.store import path_exists

BITS_PER_KEY, PROBES = 12, 6
# A larger batch is compared with the whole store.
MAX_BATCH_KEYS = 1_000_000
ENTRY = "file string, keys long, low long, high long, bits binary"


def _places(hashes: np.ndarray, size: int) -> np.ndarray:
    """The ``PROBES`` bits of each hash in a filter of ``size`` bits, a power of two."""
    wide = hashes.astype(np.uint64)[:, None]
    step = (wide >> np.uint64(32)) | np.uint64(1)
    return ((wide + step * np.arange(PROBES, dtype=np.uint64)) & np.uint64(size - 1)).astype(np.int64)


def _entry(table: pa.Table) -> pa.Table:
    hashes, number = table.column("hash").to_numpy(), table.column("number").to_numpy()
    size = 1 << max(6, int(np.ceil(np.log2(len(hashes) * BITS_PER_KEY))))
    bits = np.zeros(size, bool)
    bits[_places(hashes, size)] = True
    return pa.table({"file": table.column("file")[:1], "keys": [len(hashes)], "low": [int(number.min())], "high": [int(number.max())],
                     "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def _hashed(rows: DataFrame, keys: Sequence[str]) -> list:
    """A key's hash, and its first integer column (0 if it has none) for the range."""
    whole = [k for k in keys if rows.schema[k].dataType.simpleString() in ("bigint", "int", "smallint", "tinyint")]
    return [F.xxhash64(*keys).alias("hash"), F.coalesce(F.col(whole[0]) if whole else F.lit(0), F.lit(0)).cast("long").alias("number")]


def store_filters(spark: SparkSession, store_path: str, keys: Sequence[str]) -> DataFrame:
    """One entry for each file of the store; missing ones are made and appended first."""
    path, stored = f"{store_path}_filters", spark.read.parquet(store_path)
    known = spark.read.schema(ENTRY).parquet(path) if path_exists(spark, path) else None
    listed = {r["file"] for r in known.select("file").collect()} if known else set()
    new = [unquote(f) for f in stored.inputFiles() if f not in listed]
    if new:
        rows = spark.read.option("basePath", store_path).schema(stored.schema).parquet(*new)
        rows.select(F.input_file_name().alias("file"), *_hashed(rows, keys)).groupBy("file").applyInArrow(_entry, ENTRY).write.mode("append").parquet(path)
    return spark.read.schema(ENTRY).parquet(path) if new or known else spark.createDataFrame([], ENTRY)


def files_with_keys(batch: DataFrame, store_path: str, keys: Sequence[str], max_keys: int = MAX_BATCH_KEYS) -> list[str] | None:
    """The files of the store that may hold a key of ``batch``; None, meaning all of them, for
    a batch of more than ``max_keys`` keys. Few other files are among them, and none is missing."""
    spark = batch.sparkSession
    wanted = batch.select(*_hashed(batch, keys)).distinct().limit(max_keys + 1).toArrow()
    if wanted.num_rows > max_keys:
        return None
    shared = spark.sparkContext.broadcast((wanted.column("hash").to_numpy(), wanted.column("number").to_numpy()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, numbers = shared.value
        for entries in batches:
            hit = []
            for entry in entries.to_pylist():
                near = hashes[(numbers >= entry["low"]) & (numbers <= entry["high"])]
                bits = np.unpackbits(np.frombuffer(entry["bits"], np.uint8))
                if len(near) and bits[_places(near, len(bits))].all(1).any():
                    hit.append(entry["file"])
            yield pa.RecordBatch.from_arrays([pa.array(hit, pa.string())], names=["file"])

    found = store_filters(spark, store_path, keys).mapInArrow(run, "file string").distinct().collect()
    return sorted(unquote(r["file"]) for r in found)
