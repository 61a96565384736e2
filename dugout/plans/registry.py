"""Jobs over the model table: versions, loading and saving."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout import schemas
from dugout.session import fresh_path
from dugout.sources import models as registry
from dugout.sources.tables import read_table


def latest_model(spark, data_dir: str) -> DataFrame:
    return registry.latest_model(read_table(spark, data_dir, "models")).select("model_name", "file_id", "inserted_time")


def model_version_count(spark, data_dir: str) -> DataFrame:
    return registry.model_version_count(read_table(spark, data_dir, "models"))


def model_load(spark, data_dir: str) -> DataFrame:
    """The oldest 'def' version by id, and the newest 'att' version by name."""
    models = read_table(spark, data_dir, "models")
    oldest_def = (models.where(F.col("model_name") == "def")
                  .orderBy("inserted_time", "file_id").select("file_id").first())
    parts = [registry.model_load(models, name="att")]
    if oldest_def is not None:
        parts.append(registry.model_load(models, file_id=oldest_def["file_id"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["file_id"])


def model_save(spark, data_dir: str, saved_at: str = "2023-01-29 04:00:00", factor: float = 0.5) -> DataFrame:
    """Save a new 'att' version (the newest one with its weights scaled by ``factor``)
    into a copy of the model table, and return the table afterwards."""
    path = fresh_path(spark, "models")
    models = read_table(spark, data_dir, "models")
    models.write.parquet(path)
    when = dt.datetime.fromisoformat(saved_at)
    version = (registry.latest_model(models, "att")
               .withColumn("weights", F.transform("weights", lambda w: w * F.lit(factor)))
               .withColumn("inserted_time", F.lit(when).cast("timestamp_ntz"))
               .withColumn("mins", F.lit(None).cast("array<double>"))
               .withColumn("maxs", F.lit(None).cast("array<double>"))
               .drop("file_id"))
    fid = registry.unused_file_id(models, when.replace(tzinfo=dt.timezone.utc).timestamp())
    return registry.model_save(spark, path, version.withColumn("file_id", F.lit(fid))).select(
        *[f.name for f in schemas.MODELS.fields])
