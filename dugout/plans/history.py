"""The schedule and the announced starters as they were known at any past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.operators.timeline import as_of, validity_periods
from dugout.sources.tables import read_table

STATE = ["game_date", "game_type", "status", "home_score", "away_score"]


def schedule_history(schedule: DataFrame) -> DataFrame:
    """Each game's states in order, with the time from which and until which each held."""
    return validity_periods(schedule, ["game_id"], "pulled_at", STATE).withColumnRenamed("observations", "pulls")


def starters_known_at_pull(schedule: DataFrame, probable: DataFrame) -> DataFrame:
    """For both sides of each schedule pull, the starter announced by then. After a withdrawn
    announcement the pitcher is unknown again, though the time of the withdrawal is given."""
    pulls = schedule.select("game_id", "pulled_at").distinct()
    sides = pulls.select("*", F.explode(F.array(F.lit("home"), F.lit("away"))).alias("side"))
    return as_of(sides, probable, ["game_id", "side"], "pulled_at", "announced_at", ["spID"]).select(
        "game_id", "pulled_at", "side", "spID", "announced_at")


def schedule_history_job(spark, data_dir: str) -> DataFrame:
    return schedule_history(read_table(spark, data_dir, "schedule"))


def starters_known_at_pull_job(spark, data_dir: str) -> DataFrame:
    return starters_known_at_pull(read_table(spark, data_dir, "schedule"), read_table(spark, data_dir, "probable_starters"))
