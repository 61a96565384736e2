"""Stored column profiles by month that merge into a profile of any span of months.

A profile holds counts, moments and a quantile sketch. The table only grows: a month whose
rows have changed gets a new version of its profile, and the newest version counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.sources.store import read_store
from dugout.sources.tables import latest_per_key

# The sketches' rank error is about 0.4 % at this size.
SKETCH_SIZE = 800
PROFILE = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("version", T.LongType()), T.StructField("log_rows", T.LongType()),
    T.StructField("mark", T.DecimalType(38, 0)), T.StructField("column", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("mean", T.DoubleType()), T.StructField("spread", T.DoubleType()), T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()), T.StructField("sketch", T.BinaryType()),
])


def _profile(c: str) -> list[Column]:
    x = F.col(c).cast("double")
    return [F.count(x), F.avg(x), F.var_pop(x) * F.count(x), F.min(x), F.max(x), F.kll_sketch_agg_double(x, F.lit(SKETCH_SIZE))]


def refresh_profiles(log: DataFrame, cols: Sequence[str], path: str, identity: Sequence[str], date_col: str = "game_date") -> DataFrame:
    """Bring the profiles at ``path`` up to date with ``log`` and return them, one for each
    month and column. Only months whose rows differ in number or ``identity`` are read again."""
    spark = log.sparkSession
    month = F.trunc(date_col, "month")
    stored = latest_per_key(read_store(spark, path, PROFILE), ["month", "column"], ["version"])
    mark = F.coalesce(F.sum(F.xxhash64(*identity).cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)")
    now = log.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("log_rows"), mark.alias("mark"))
    before = stored.groupBy("month").agg(F.max("version").alias("version"), F.max("log_rows").alias("_rows"), F.max("mark").alias("_mark"))
    changed = now.join(before, "month", "full").na.fill(0, ["log_rows", "version"]).withColumn("mark", F.coalesce("mark", F.lit(0).cast("decimal(38,0)")))
    changed = changed.where(~F.struct("log_rows", "mark").eqNullSafe(F.struct(F.col("_rows").alias("log_rows"), F.col("_mark").alias("mark"))))
    changed = changed.select("month", (F.col("version") + 1).alias("version"), "log_rows", "mark").checkpoint()
    # A month that lost all its rows gets empty profiles.
    rows = changed.join(log.select(month.alias("month"), *cols), "month", "left")
    aggs = [e.alias(f"_{c}_{i}") for c in cols for i, e in enumerate(_profile(c))]
    names = ["count", "mean", "spread", "min", "max", "sketch"]
    each = F.array(*[F.struct(F.lit(c).alias("column"), *[F.col(f"_{c}_{i}").alias(n) for i, n in enumerate(names)]) for c in cols])
    new = rows.groupBy("month", "version", "log_rows", "mark").agg(*aggs).select("month", "version", "log_rows", "mark", F.inline(each))
    new.select(*[F.col(f.name).cast(f.dataType) for f in PROFILE.fields]).write.mode("append").parquet(path)
    return latest_per_key(spark.read.schema(PROFILE).parquet(path), ["month", "column"], ["version"])


def merge_profiles(profiles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, extremes and approximate quartiles of each
    ``column`` over all given months, for each group of ``by``."""
    keys = ["column", *by]
    all_of = Window.partitionBy(*keys)
    mean = F.sum(F.col("mean") * F.col("count")).over(all_of) / F.nullif(F.sum("count").over(all_of), F.lit(0))
    merged = profiles.where("log_rows > 0").withColumn("_mean", mean).groupBy(*keys).agg(
        F.sum("count").alias("count"), F.max("_mean").alias("mean"),
        F.sum(F.col("spread") + F.col("count") * (F.col("mean") - F.col("_mean")) ** 2).alias("_spread"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.kll_merge_agg_double(F.when(F.col("count") > 0, F.col("sketch"))).alias("_sketch"))
    quartiles = [F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("_sketch", F.lit(p))).alias(n) for n, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))]
    std = F.when(F.col("count") > 1, F.sqrt(F.col("_spread") / (F.col("count") - 1)))
    return merged.select(*keys, "count", "mean", std.alias("std"), "min", *quartiles, "max")
