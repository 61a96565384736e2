"""The model table: one row per stored version, weights as ``array<double>``.

Weights are laid out layer by layer: the kernel (inputs x outputs, row-major, element
``i * outputs + j`` links input ``i`` to output ``j``) followed by the layer's biases.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout import schemas
from dugout.sources.store import read_store


def _newest() -> list:
    """Newest first: latest save time, then greatest id."""
    return [F.col("inserted_time").desc(), F.col("file_id").desc()]


def latest_model(models: DataFrame, name: str | None = None) -> DataFrame:
    """The newest version of each model name (latest ``inserted_time``, then greatest
    ``file_id``), or of ``name`` only."""
    if name is not None:
        models = models.where(F.col("model_name") == name)
    rank = F.row_number().over(Window.partitionBy("model_name").orderBy(*_newest()))
    return models.withColumn("_rn", rank).where("_rn = 1").drop("_rn")


def model_version_count(models: DataFrame) -> DataFrame:
    """Stored versions per model name, with the first and last save time."""
    return models.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("inserted_time").alias("first_time"),
        F.max("inserted_time").alias("last_time"),
    )


def model_load(models: DataFrame, file_id: str | None = None, name: str | None = None) -> DataFrame:
    """A stored version by id, or the newest of a name, with its input and weight counts."""
    if file_id is not None:
        chosen = models.where(F.col("file_id") == file_id)
    elif name is not None:
        chosen = latest_model(models, name)
    else:
        raise ValueError("give a file_id or a name")
    return chosen.withColumn("n_inputs", F.size("features")).withColumn("n_weights", F.size("weights"))


def new_file_id(saved_at: float | None = None) -> str:
    """24 lowercase hex digits: the save time in seconds, then 16 random digits."""
    seconds = int(saved_at if saved_at is not None else time.time())
    return f"{seconds & 0xFFFFFFFF:08x}{os.urandom(8).hex()}"


def unused_file_id(stored: DataFrame, saved_at: float | None = None) -> str:
    """A new id that no row of ``stored`` has."""
    fid = new_file_id(saved_at)
    while stored.where(F.col("file_id") == fid).limit(1).count():
        fid = new_file_id(saved_at)
    return fid


def fetch_weights(version: DataFrame) -> dict:
    """Bring one chosen version to the driver (its size is fixed by the layer widths,
    not by the data) to broadcast it for training or scoring."""
    table = version.select("model_name", "file_id", "features", "layers", "weights", "mins", "maxs").limit(1).toArrow()
    if table.num_rows == 0:
        return None
    return {name: table.column(name)[0].as_py() for name in table.column_names}


def model_save(spark: SparkSession, models_path: str, version: DataFrame) -> DataFrame:
    """Append versions to the model table at ``models_path``; earlier rows are untouched.

    A version without ``file_id`` gets a fresh one that no stored row has.
    """
    stored = read_store(spark, models_path, schemas.MODELS)
    if "file_id" not in version.columns or version.where(F.col("file_id").isNull()).limit(1).count():
        version = version.withColumn("file_id", F.lit(unused_file_id(stored)))
    out = version.select(*[F.col(f.name).cast(f.dataType) for f in schemas.MODELS.fields])
    out.write.mode("append").parquet(models_path)
    return spark.read.schema(schemas.MODELS).parquet(models_path)
