"""Scans of the landed tables with explicit schemas, and their newest-state views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout import schemas
from dugout.functions import date_param
from dugout.session import tune_plans


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with its explicit schema (no inference, column pruning and
    filter pushdown reach the Parquet scan)."""
    tune_plans(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def latest_per_key(df: DataFrame, keys: Sequence[str], newest: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``newest`` (rows tying on it are copies).

    Written as ``row_number() = 1`` so Spark plans a partial per-key limit before
    the shuffle: repeated loads are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in newest])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def earliest_per_key(df: DataFrame, keys: Sequence[str], oldest: Sequence[str]) -> DataFrame:
    """One row per key: the row smallest in ``oldest``."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in oldest])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def game_log(box_score: DataFrame) -> DataFrame:
    """The flat game log: one row per (team, game_id), the latest load."""
    return latest_per_key(box_score, ["team", "game_id"], ["loaded_at"])


def team_log_scan(spark: SparkSession, data_dir: str, teams: Sequence[str] | None = None) -> DataFrame:
    """Every team's game log as one table with ``team`` as a column.

    ``teams`` (exact, case-sensitive codes) is applied before the dedupe so it
    reaches the Parquet scan as a pushed filter.
    """
    raw = read_table(spark, data_dir, "box_score")
    if teams is not None:
        raw = raw.where(F.col("team").isin(list(teams)))
    return game_log(raw)


def latest_schedule(schedule: DataFrame) -> DataFrame:
    """Each game's newest schedule state: the pull with the greatest ``pulled_at``."""
    return latest_per_key(schedule, ["game_id"], ["pulled_at"])


SCHEDULE_COLUMNS = ["game_id", "game_date", "home_name", "away_name", "game_type", "status",
                    "game_num", "home_score", "away_score"]


def schedule_scan(schedule: DataFrame, start, end=None) -> DataFrame:
    """Games whose newest state falls in ``[start, end]`` (inclusive; text dates in
    ``yyyy-MM-dd`` or ``MM/dd/yyyy``). A postponed game shows only on its new date."""
    end = start if end is None else end
    latest = latest_schedule(schedule)
    return latest.where(F.col("game_date").between(date_param(start), date_param(end))).select(*SCHEDULE_COLUMNS)


def final_regular_games(schedule: DataFrame) -> DataFrame:
    """Finished regular-season games (exactly ``game_type = 'R'`` and ``status = 'Final'``)."""
    return latest_schedule(schedule).where((F.col("game_type") == "R") & (F.col("status") == "Final"))
