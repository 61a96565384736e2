"""Profiles and preparation steps of the feature tables, as jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout import schemas
from dugout.operators import aggregates, filters, profiles, segments
from dugout.operators.scaling import minmax_scale
from dugout.session import fresh_path
from dugout.sources.tables import game_log, read_table, table_path

LOG_STATS = ["runs", "runs_p", *schemas.BATTING, *schemas.PITCHING]
ATTACK_COLUMNS = ["runs_x", "runs_y", *schemas.BATTING]
OUTLIER_ORDER = ["runs_x", *schemas.BATTING, "runs_y"]


def describe(spark, data_dir: str) -> DataFrame:
    return aggregates.describe(read_table(spark, data_dir, "attack_store"), ATTACK_COLUMNS)


def approx_describe(spark, data_dir: str) -> DataFrame:
    return aggregates.describe(read_table(spark, data_dir, "box_score"), LOG_STATS, approx=True)


def label_correlation(spark, data_dir: str) -> DataFrame:
    return aggregates.label_correlation(read_table(spark, data_dir, "attack_store"), ATTACK_COLUMNS, "runs_y")


def quantile_bounds(spark, data_dir: str) -> DataFrame:
    return aggregates.quantile_bounds(read_table(spark, data_dir, "box_score"), LOG_STATS)


def approx_quantile_bounds(spark, data_dir: str) -> DataFrame:
    return aggregates.quantile_bounds(read_table(spark, data_dir, "box_score"), LOG_STATS, approx=True)


def column_extrema(spark, data_dir: str) -> DataFrame:
    return aggregates.column_extrema(read_table(spark, data_dir, "attack_store"), schemas.ATTACK_FEATURES, ["game_date"])


def evaluate_mse(spark, data_dir: str) -> DataFrame:
    """Error of the five-game mean ``runs_x`` as a predictor of ``runs_y``, per season."""
    store = read_table(spark, data_dir, "attack_store")
    return aggregates.evaluate_mse(store, "runs_x", "runs_y", F.year("game_date"), "season")


def outlier_filter(spark, data_dir: str) -> DataFrame:
    return filters.outlier_filter(read_table(spark, data_dir, "attack_store"), OUTLIER_ORDER)


def cutoff_filter(spark, data_dir: str, cutoff: str = "2023-01-01") -> DataFrame:
    return filters.cutoff_filter(read_table(spark, data_dir, "box_score"), "game_date", cutoff)


def drop_incomplete(spark, data_dir: str) -> DataFrame:
    return filters.drop_incomplete(read_table(spark, data_dir, "box_score"))


def split_by_name(spark, data_dir: str) -> DataFrame:
    """Kind of each statistic column that the game log's files hold, from its name."""
    log = spark.read.parquet(table_path(data_dir, "box_score"))
    kept = [c for c in log.columns if c not in ("team", "game_id", "game_date", "spID", "loaded_at")]
    _, pitching = filters.split_by_name(kept)
    rows = [(c, "pitching" if c in pitching else "batting", i + 1) for i, c in enumerate(kept)]
    return spark.createDataFrame(rows, "column string, kind string, position int")


def feature_label_split(spark, data_dir: str) -> DataFrame:
    store = read_table(spark, data_dir, "attack_store")
    return store.select("team", "game_id", F.array(*[F.col(c).cast("double") for c in schemas.ATTACK_FEATURES]).alias("features"),
                        F.col("runs_y").cast("double").alias("label"))


def minmax_scale_job(spark, data_dir: str) -> DataFrame:
    store = read_table(spark, data_dir, "attack_store")
    return minmax_scale(store, schemas.ATTACK_FEATURES).select("team", "game_id", *schemas.ATTACK_FEATURES)


def monthly_profiles(spark, data_dir: str, path: str | None = None) -> DataFrame:
    """Bring the game log's stored monthly profiles up to date and merge them into one profile
    for each season and one for all (season NULL)."""
    log = game_log(read_table(spark, data_dir, "box_score"))
    stored = profiles.refresh_profiles(log, LOG_STATS, path or fresh_path(spark, "monthly_profiles"), ["team", "game_id", "loaded_at"])
    spans = stored.withColumn("season", F.explode(F.array(F.year("month"), F.lit(None).cast("int"))))
    return profiles.merge_profiles(spans, ["season"])


def feature_change_points(spark, data_dir: str) -> DataFrame:
    """The months in which the level of a game statistic shifted, outliers left out."""
    bounds = {r["column"]: (r["low"], r["high"]) for r in quantile_bounds(spark, data_dir).collect()}
    return segments.change_points(game_log(read_table(spark, data_dir, "box_score")), bounds, "game_date")
