"""Audits of the feature store and of the flat log against the landed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout import schemas
from dugout.functions import text_key
from dugout.plans.features import _log, attack_features, next_game_label_join
from dugout.session import fresh_path
from dugout.sources.boxscore import SIDES, code, flatten, has_box, has_team_info, parsed
from dugout.sources.store import insert_if_absent
from dugout.sources.tables import earliest_per_key, latest_schedule, read_table

REL_TOL = 1e-9


def _close(a, b):
    return (a == b) | (F.abs(a - b) <= F.lit(REL_TOL) * F.greatest(F.abs(a), F.abs(b)))


def stale_feature_rows(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compare each stored attack row with what the current log gives: 'same',
    'differs' or 'missing' (stored rows are never updated, so they can go stale)."""
    now = recomputed.select("team", "game_id", *[F.col(c).alias(f"now_{c}") for c in
                                                  ["game_date", "spID", "runs_y", *schemas.ATTACK_FEATURES]])
    j = stored.join(now, ["team", "game_id"], "left")
    same = F.lit(True)
    for c in ["game_date", "spID", "runs_y"]:
        same = same & F.col(c).eqNullSafe(F.col(f"now_{c}"))
    for c in schemas.ATTACK_FEATURES:
        same = same & F.coalesce(_close(F.col(c), F.col(f"now_{c}")), F.lit(False))
    state = F.when(F.col("now_runs_y").isNull() & F.col("now_game_date").isNull(), "missing") \
        .when(same, "same").otherwise("differs")
    return j.select("team", "game_id", state.alias("state"), F.col("runs_x").alias("runs_x_stored"),
                    F.col("now_runs_x").alias("runs_x_now"))


def same_day_leak_audit(sources: DataFrame) -> DataFrame:
    """Per team: feature rows whose source window ends on the game's own date."""
    leaked = F.col("source_date") == F.col("game_date")
    out = sources.groupBy("team").agg(F.count(F.lit(1)).alias("games"), F.count(F.when(leaked, 1)).alias("leaked"))
    return out.withColumn("leak_share", F.col("leaked") / F.col("games"))


def log_feed_reconciliation(log: DataFrame, feed: DataFrame) -> DataFrame:
    """Full match of the flat log and the flattened documents per team-game."""
    left = log.select("team", "game_id", F.col("runs").alias("log_runs"), F.col("spID").alias("log_spID"),
                      F.lit(True).alias("_l"))
    right = feed.select("team", "game_id", F.col("runs").alias("feed_runs"), F.col("spID").alias("feed_spID"),
                        F.lit(True).alias("_r"))
    j = left.join(right, ["team", "game_id"], "full")
    agree = F.col("log_runs").eqNullSafe(F.col("feed_runs")) & F.col("log_spID").eqNullSafe(F.col("feed_spID"))
    state = (F.when(F.col("_r").isNull(), "log_only").when(F.col("_l").isNull(), "feed_only")
             .when(agree, "agree").otherwise("differ"))
    return j.select("team", "game_id", "log_runs", "feed_runs", "log_spID", "feed_spID", state.alias("state"))


def refetch_worklist(schedule: DataFrame, raw: DataFrame, log: DataFrame) -> DataFrame:
    """Finished games that the log lacks, and what to do: 'fetch' the document again if no
    usable one has landed, else 'load' it if the log does not hold both teams."""
    done = latest_schedule(schedule).where(F.col("status").isin("Final", "Completed Early"))
    docs = parsed(raw.join(done.select("game_id"), "game_id", "left_semi"))
    landed = docs.groupBy("game_id").agg(
        F.count_distinct("fetched_at").alias("fetches"),
        F.count_distinct(F.when(has_team_info() & has_box(), F.col("fetched_at"))).alias("usable"))
    teams = log.groupBy("game_id").agg(F.count_distinct("team").alias("log_teams"))
    games = (done.select("game_id", "game_date", text_key("home_name").alias("home_name"))
             .join(landed, "game_id", "left").join(teams, "game_id", "left").na.fill(0, ["fetches", "usable", "log_teams"]))
    action = F.when(F.col("usable") == 0, "fetch").when(F.col("log_teams") < 2, "load")
    return games.withColumn("action", action).where(F.col("action").isNotNull())


def team_name_codes(schedule: DataFrame, raw: DataFrame) -> DataFrame:
    """The team code of every name in the schedule, whatever its case and spacing.

    A game supports a code for a name if the name stands on that code's side. The code with
    the most games wins, ties go to the first in order; ``codes`` counts the candidates.
    Names without any code stay, so that a missing mapping is seen.
    """
    name = lambda side: F.lower(F.regexp_replace(text_key(f"{side}_name"), r"\s+", " "))
    sides = F.array(*[F.struct(F.lit(s).alias("side"), name(s).alias("team_name")) for s in SIDES])
    names = schedule.select("game_id", F.inline(sides)).where("team_name != ''").distinct()
    docs = earliest_per_key(parsed(raw.select("game_id", "fetched_at", "payload")).where(has_team_info()), ["game_id"], ["fetched_at"])
    codes = docs.select("game_id", F.inline(F.array(*[F.struct(F.lit(s).alias("side"), code(s).alias("code")) for s in SIDES])))
    support = (names.join(codes.where("code != ''"), ["game_id", "side"], "left").groupBy("team_name", "code")
               .agg(F.count_distinct(F.when(F.col("code").isNotNull(), F.col("game_id"))).alias("games")))
    best = F.min(F.when(F.col("code").isNotNull(), F.struct((-F.col("games")).alias("n"), "code")))
    return support.groupBy("team_name").agg(best.alias("b"), F.count("code").alias("codes")).select(
        "team_name", F.col("b.code").alias("code"), F.coalesce(-F.col("b.n"), F.lit(0)).alias("games"), "codes")


def refetch_worklist_job(spark, data_dir: str) -> DataFrame:
    return refetch_worklist(*[read_table(spark, data_dir, t) for t in ("schedule", "boxscore_raw", "box_score")])


def team_name_codes_job(spark, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Add the names that the stored mapping lacks and return the mapping."""
    found = team_name_codes(read_table(spark, data_dir, "schedule"), read_table(spark, data_dir, "boxscore_raw"))
    return insert_if_absent(spark, found, store_path or fresh_path(spark, "team_name_codes"), ["team_name"])


def stale_feature_rows_job(spark, data_dir: str) -> DataFrame:
    return stale_feature_rows(read_table(spark, data_dir, "attack_store"), attack_features(_log(spark, data_dir, schemas.ATTACK_STATS)))


def same_day_leak_audit_job(spark, data_dir: str) -> DataFrame:
    return same_day_leak_audit(next_game_label_join(_log(spark, data_dir, schemas.ATTACK_STATS)))


def log_feed_reconciliation_job(spark, data_dir: str) -> DataFrame:
    feed = flatten(read_table(spark, data_dir, "boxscore_raw"))
    return log_feed_reconciliation(_log(spark, data_dir, ["runs"]), feed)
