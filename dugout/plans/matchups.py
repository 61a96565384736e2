"""Slates, side lookups, win rates and the daily prediction backtest.

A *slate* is the set of finished regular-season games (latest schedule state
``game_type = 'R'`` and ``status = 'Final'``) with the team codes of each game's
earliest box score document that has team info. Each game is scored from both sides:
the runs-scored model on the side's attack features and the runs-allowed model on its
defend features, turned into Pythagorean win rates. Slates are joined to the feature
stores on ``(team, game_id)``; adaptive execution broadcasts a one-day slate and
shuffles a season-long one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout import schemas
from dugout.functions import date_param, pythagorean_win_rate, text_key
from dugout.learn.fit import score
from dugout.operators.isotonic import apply_curve, isotonic_curve
from dugout.operators.scaling import minmax_scale_by, scale_with
from dugout.session import fresh_path
from dugout.sources.boxscore import game_codes
from dugout.sources.models import fetch_weights, latest_model
from dugout.sources.store import absent_rows, insert_if_absent
from dugout.sources.tables import final_regular_games, game_log, latest_schedule, read_table

SIDES = ("home", "away")
SUFFIX = {"home": "_x", "away": "_y"}


def slate(schedule: DataFrame, raw: DataFrame, start=None, end=None) -> DataFrame:
    """Finished regular-season games (optionally in ``[start, end]``) with team codes."""
    games = final_regular_games(schedule)
    if start is not None:
        games = games.where(F.col("game_date").between(date_param(start), date_param(end or start)))
    games = games.select("game_id", "game_date").checkpoint()
    # Only the slate's documents are parsed.
    return games.join(game_codes(raw.join(games.select("game_id"), "game_id", "left_semi")), "game_id")


def sides(games: DataFrame) -> DataFrame:
    """One row per game and side: ``side`` and the side's ``team`` code; the game's
    other columns (including both codes) are kept."""
    pairs = F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("team")) for s in SIDES])
    return games.select("*", F.inline(pairs))


def tag_side(schedule: DataFrame) -> DataFrame:
    """Two rows per game from its newest state: home and away with the trimmed team name."""
    latest = latest_schedule(schedule)
    pairs = F.array(*[F.struct(F.lit(s).alias("side"), text_key(F.col(f"{s}_name")).alias("team_name")) for s in SIDES])
    return latest.select("game_id", F.inline(pairs), "game_date")


def require_both_sides(games: DataFrame, attack: DataFrame) -> DataFrame:
    """Games whose home and away teams both have attack rows for the game: one join of
    the side rows with the store's keys and a count per game."""
    found = sides(games.select("game_id", "home", "away")).join(
        attack.select("team", "game_id"), ["team", "game_id"], "left_semi")
    both = found.groupBy("game_id").agg(F.count_distinct("side").alias("_n")).where("_n = 2").select("game_id")
    return games.join(both, "game_id", "left_semi")


def slate_feature_lookup(games: DataFrame, attack: DataFrame, defend: DataFrame) -> DataFrame:
    """The stored attack and defend rows of each game side."""
    s = sides(games).select("game_id", "side", "team")
    parts = []
    for kind, store in (("att", attack), ("def", defend)):
        found = s.join(store.select("team", "game_id", "spID"), ["team", "game_id"])
        parts.append(found.select("game_id", "side", F.lit(kind).alias("kind"), "team", "spID"))
    return parts[0].unionByName(parts[1])


def by_side(rows: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Pivot side rows into one row per game with both sides: home columns get ``_x``,
    away ``_y``; ``keep`` columns are game-level. One grouped aggregation, no self-join."""
    aggs = [F.first(c).alias(c) for c in keep]
    for s in SIDES:
        mine = F.col("side") == s
        aggs += [F.first(F.when(mine, F.col(c)), ignorenulls=True).alias(c + SUFFIX[s]) for c in cols]
        aggs.append(F.max(mine).alias(f"_has_{s}"))
    out = rows.groupBy("game_id").agg(*aggs)
    return out.where(F.col("_has_home") & F.col("_has_away")).drop("_has_home", "_has_away")


def matchup_join(games: DataFrame, attack: DataFrame) -> DataFrame:
    """One row per game from its home and away attack rows, with the real margin."""
    both = require_both_sides(games, attack)
    rows = sides(both.select("game_id", "home", "away")).join(
        attack.select("team", "game_id", "runs_x", "runs_y"), ["team", "game_id"])
    paired = by_side(rows, ["runs_x", "runs_y"], keep=["home", "away"])
    return paired.select("game_id", "home", "away", "runs_x_x", "runs_y_x", "runs_x_y", "runs_y_y",
                         (F.col("runs_y_x") - F.col("runs_y_y")).alias("real_winner"))


def attack_defend_join(attack: DataFrame, defend: DataFrame) -> DataFrame:
    """A team-game's attack row beside its defend row (keys in both stores only)."""
    a = attack.select("team", "game_id", "runs_x", "runs_y")
    d = defend.select("team", "game_id", "game_date", "spID", "runs_p_x", "runs_p_y")
    return a.join(d, ["team", "game_id"]).select("team", "game_id", "game_date", "spID", "runs_x", "runs_y",
                                                 "runs_p_x", "runs_p_y")


def team_win_rates(attack: DataFrame, defend: DataFrame) -> DataFrame:
    """Win rate per team-game from stored runs scored (``runs_x``) and allowed (``runs_p_x``)."""
    j = attack.select("team", "game_id", F.col("runs_x").alias("s")).join(
        defend.select("team", "game_id", F.col("runs_p_x").alias("a")), ["team", "game_id"])
    return j.withColumn("win_rate", pythagorean_win_rate("s", "a"))


def predicted_margin(games: DataFrame, attack: DataFrame, defend: DataFrame) -> DataFrame:
    """Home win rate minus away win rate per game, from the stored side features."""
    rates = sides(games.select("game_id", "home", "away")).join(team_win_rates(attack, defend), ["team", "game_id"])
    paired = by_side(rates, ["win_rate"], keep=["home", "away"])
    return paired.select("game_id", "home", "away", "win_rate_x", "win_rate_y",
                         (F.col("win_rate_x") - F.col("win_rate_y")).alias("winner"))


def actual_margin(schedule: DataFrame) -> DataFrame:
    """Home runs minus away runs for each game with both scores in its newest state."""
    latest = latest_schedule(schedule).where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    return latest.select("game_id", "game_date", "home_score", "away_score",
                         (F.col("home_score") - F.col("away_score")).alias("real_winner"))


def union_teams(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames aligned by column name, keeping duplicates; missing columns are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


# ---------------------------------------------------------------------------
# Prediction


PREDICTION_COLUMNS = [
    "game_id", "home", "away",
    "runs_y_x", "pred_score_x", "game_date_x", "spID_x", "runs_p_y_x", "pred_loss_x", "win_rate_x",
    "runs_y_y", "pred_score_y", "game_date_y", "spID_y", "runs_p_y_y", "pred_loss_y", "win_rate_y",
    "winner", "real_winner",
]


class MissingModel(RuntimeError):
    pass


def newest_versions(models: DataFrame) -> dict:
    """The newest ``att`` and ``def`` versions; an error when either is missing."""
    chosen = {}
    for name in ("att", "def"):
        version = fetch_weights(latest_model(models, name))
        if version is None:
            raise MissingModel(f"no stored '{name}' model")
        chosen[name] = version
    return chosen


def predict(games: DataFrame, attack: DataFrame, defend: DataFrame, versions: dict, saved_ranges: bool = False,
            constant: float | None = None) -> DataFrame:
    """Score both sides of each game and compare predicted with real margins.

    Games without attack rows for both sides are skipped; games missing a defend row
    give no result. Features are scaled per game day, side and kind over the day's
    scored rows, or with the ranges saved with each model when ``saved_ranges``.
    ``constant`` is the value of a feature whose saved range is empty.
    """
    both = require_both_sides(games, attack)
    side_rows = sides(both.select("game_id", "game_date", "home", "away"))
    scored = {}
    for name, store, out in (("att", attack, "pred_score"), ("def", defend, "pred_loss")):
        v = versions[name]
        cols = list(v["features"])
        keep = ["team", "game_id", "spID", "runs_y" if name == "att" else "runs_p_y",
                *(["game_date"] if name == "def" else [])]
        feats = store.select(*dict.fromkeys(keep + cols))
        if name == "def":
            feats = feats.withColumnRenamed("game_date", "feature_date")
        rows = side_rows.join(feats, ["team", "game_id"])
        if saved_ranges:
            if v["mins"] is None or v["maxs"] is None:
                raise MissingModel(f"'{name}' version {v['file_id']} has no saved scaling ranges")
            rows = scale_with(rows, cols, v["mins"], v["maxs"], constant)
        else:
            rows = minmax_scale_by(rows, cols, ["game_date", "side"])
        rows = score(rows, cols, np.asarray(v["weights"]), len(cols), v["layers"], out)
        scored[name] = rows
    att = scored["att"].select("game_id", "side", "home", "away", "runs_y", "pred_score")
    dfd = scored["def"].select("game_id", "side", F.col("feature_date").alias("game_date"), "spID", "runs_p_y",
                               "pred_loss")
    per_side = att.join(dfd, ["game_id", "side"]).withColumn("win_rate", pythagorean_win_rate("pred_score", "pred_loss"))
    cols = ["runs_y", "pred_score", "game_date", "spID", "runs_p_y", "pred_loss", "win_rate"]
    games_out = by_side(per_side, cols, keep=["home", "away"])
    return games_out.select(
        *PREDICTION_COLUMNS[:-2],
        (F.col("win_rate_x") - F.col("win_rate_y")).alias("winner"),
        (F.col("runs_y_x") - F.col("runs_y_y")).alias("real_winner"),
    )


def prediction_sink(spark: SparkSession, results: DataFrame, store_path: str) -> DataFrame:
    """Store one result per game; a stored game is never overwritten."""
    return insert_if_absent(spark, results, store_path, ["game_id"])


REPORT_HIDDEN = ["real_winner", "runs_y_x", "runs_p_y_x", "runs_y_y", "runs_p_y_y"]


def report_view(results: DataFrame) -> DataFrame:
    """Predictions with the real outcomes hidden."""
    return results.drop(*REPORT_HIDDEN)


def prediction_accuracy(results: DataFrame) -> DataFrame:
    """Per day: how often the side with the higher predicted win rate scored more runs."""
    scored = F.col("winner").isNotNull() & F.col("real_winner").isNotNull() & (F.col("winner") != 0) & (F.col("real_winner") != 0)
    hit = scored & (F.signum("winner") == F.signum(F.col("real_winner").cast("double")))
    out = results.groupBy(F.col("game_date_x").alias("game_date")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(scored, 1)).alias("scored"),
        F.count(F.when(hit, 1)).alias("hits"),
        F.avg(F.abs("winner")).alias("mean_abs_rate_gap"),
    )
    return out.select("game_date", "games", "scored", "hits",
                      F.when(F.col("scored") > 0, F.col("hits") / F.col("scored")).alias("accuracy"),
                      "mean_abs_rate_gap")


def win_rate_calibration(results: DataFrame) -> DataFrame:
    """Predicted home win rate against the share of home wins, by tenth of the rate."""
    used = results.where(F.col("win_rate_x").isNotNull() & F.col("real_winner").isNotNull() & (F.col("real_winner") != 0))
    bucket = F.least(F.floor(F.col("win_rate_x") * 10), F.lit(9)).cast("int")
    out = used.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("real_winner") > 0, 1)).alias("home_wins"),
        F.avg("win_rate_x").alias("mean_rate"),
    )
    return out.select("bucket", "games", "home_wins", (F.col("home_wins") / F.col("games")).alias("share"), "mean_rate")


def home_win_chances(results: DataFrame, before: str, curve_path: str) -> DataFrame:
    """The home side's chance of winning each predicted game, by a curve over predicted margins
    that is learned from the decided games before the day ``before`` and stored at
    ``curve_path``."""
    games = results.where("winner is not null").select("game_id", F.col("game_date_x").alias("game_date"), "winner", "real_winner")
    fitted = (F.col("game_date") < date_param(before)) & F.coalesce(F.col("real_winner") != 0, F.lit(False))
    games = games.withColumn("fitted", fitted)
    isotonic_curve(games.where("fitted").withColumn("won", F.col("real_winner") > 0), "winner", "won").write.parquet(curve_path)
    return apply_curve(games, results.sparkSession.read.parquet(curve_path), "winner", "home_chance")


# ---------------------------------------------------------------------------
# Jobs over a table folder


PREDICT_DAY = "2023-10-01"
REPORT_RANGE = ("2023-09-01", "2023-10-01")
SPAN = ("2015-03-26", "2024-10-06")


def _tables(spark, data_dir, *names):
    return [read_table(spark, data_dir, n) for n in names]


def slate_log(spark, data_dir: str, games: DataFrame) -> DataFrame:
    """The game log of the teams that play in ``games``, written to the shared folder."""
    rows = read_table(spark, data_dir, "box_score")
    path = fresh_path(spark, "slate_log")
    game_log(rows.join(sides(games).select("team").distinct(), "team", "left_semi")).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def first_logged(log: DataFrame, games: DataFrame) -> dt.date:
    """The earliest day on which the log has one of ``games``, which may differ from the day in
    the schedule; the last day of all if it has none."""
    return log.join(games, "game_id", "left_semi").agg(F.min("game_date")).first()[0] or dt.date.max


def refreshed_features(spark, data_dir: str, games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The attack and defend rows of ``games`` as a daily refresh leaves them: stored rows,
    plus those the stores lack. No store is written."""
    from dugout.plans.features import attack_features, defend_features

    log = slate_log(spark, data_dir, games)
    wanted = games.select("game_id").distinct()
    since = first_logged(log, games)
    out = []
    for table, make in (("attack_store", attack_features), ("defend_store", defend_features)):
        stored = read_table(spark, data_dir, table).join(wanted, "game_id", "left_semi")
        new = make(log, since=since).join(wanted, "game_id", "left_semi")
        new = new.select(*[F.col(f.name).cast(f.dataType) for f in stored.schema.fields])
        out.append(stored.unionByName(absent_rows(new, stored, ["team", "game_id"])).checkpoint())
    return out[0], out[1]


def predict_games_range(spark, data_dir: str, start, end, strict: bool = False) -> DataFrame:
    """Backtest ``[start, end]``. The slate's features (as the daily refresh leaves them, or
    the leak-free recompute) are written to the shared folder first, so each is computed
    once and the scoring plan starts from plain scans."""
    from dugout.plans.features import attack_features_strict, defend_features_strict
    schedule, raw, models = _tables(spark, data_dir, "schedule", "boxscore_raw", "models")
    versions = newest_versions(models)
    games = slate(schedule, raw, start, end).checkpoint()
    if strict:
        log = slate_log(spark, data_dir, games)
        since, stores = first_logged(log, games), []
        for name, make in (("attack_strict", attack_features_strict), ("defend_strict", defend_features_strict)):
            rows = make(log, since=since)
            path = fresh_path(spark, name)
            rows.write.parquet(path)
            stores.append(spark.read.schema(rows.schema).parquet(path))
        attack, defend = stores
    else:
        attack, defend = refreshed_features(spark, data_dir, games)
    return predict(games, attack, defend, versions, saved_ranges=strict)


def predict_games(spark, data_dir: str, start=PREDICT_DAY, end=None, store_path: str | None = None) -> DataFrame:
    """Daily backtest stored once per game; returns the prediction store afterwards."""
    results = predict_games_range(spark, data_dir, start, end or start)
    return prediction_sink(spark, results, store_path or fresh_path(spark, "predictions")).select(*PREDICTION_COLUMNS)


def predict_games_strict(spark, data_dir: str, start=PREDICT_DAY, end=None, store_path: str | None = None) -> DataFrame:
    results = predict_games_range(spark, data_dir, start, end or start, strict=True)
    return prediction_sink(spark, results, store_path or fresh_path(spark, "predictions_strict")).select(*PREDICTION_COLUMNS)


def prediction_sink_job(spark, data_dir: str) -> DataFrame:
    """Two overlapping runs into one store; the first write of each game is kept."""
    path = fresh_path(spark, "predictions")
    prediction_sink(spark, predict_games_range(spark, data_dir, "2023-09-01", "2023-09-20"), path)
    out = prediction_sink(spark, predict_games_range(spark, data_dir, "2023-09-15", "2023-10-01"), path)
    return out.select("game_id", "home", "away", "winner", "real_winner", "win_rate_x", "win_rate_y")


def report_view_job(spark, data_dir: str) -> DataFrame:
    return report_view(predict_games_range(spark, data_dir, *REPORT_RANGE))


def prediction_accuracy_job(spark, data_dir: str) -> DataFrame:
    return prediction_accuracy(predict_games_range(spark, data_dir, *REPORT_RANGE))


def win_rate_calibration_job(spark, data_dir: str) -> DataFrame:
    return win_rate_calibration(predict_games_range(spark, data_dir, *SPAN))


def home_win_probability_job(spark, data_dir: str, before: str = "2023-01-01", curve_path: str | None = None) -> DataFrame:
    results = predict_games_range(spark, data_dir, *SPAN).checkpoint()
    return home_win_chances(results, before, curve_path or fresh_path(spark, "win_curve"))


def _slate_job(spark, data_dir):
    schedule, raw = _tables(spark, data_dir, "schedule", "boxscore_raw")
    return slate(schedule, raw)


def require_both_sides_job(spark, data_dir: str) -> DataFrame:
    games = _slate_job(spark, data_dir)
    return require_both_sides(games, read_table(spark, data_dir, "attack_store")).select("game_id", "home", "away")


def slate_feature_lookup_job(spark, data_dir: str) -> DataFrame:
    attack, defend = _tables(spark, data_dir, "attack_store", "defend_store")
    return slate_feature_lookup(_slate_job(spark, data_dir), attack, defend)


def matchup_join_job(spark, data_dir: str) -> DataFrame:
    return matchup_join(_slate_job(spark, data_dir), read_table(spark, data_dir, "attack_store"))


def minmax_scale_by_job(spark, data_dir: str) -> DataFrame:
    games = _slate_job(spark, data_dir)
    attack = read_table(spark, data_dir, "attack_store")
    rows = sides(games.select("game_id", "game_date", "home", "away")).join(
        attack.drop("game_date"), ["team", "game_id"])
    scaled = minmax_scale_by(rows, schemas.ATTACK_FEATURES, ["game_date", "side"])
    return scaled.select("game_id", "side", "team", *schemas.ATTACK_FEATURES)


def predicted_margin_job(spark, data_dir: str) -> DataFrame:
    attack, defend = _tables(spark, data_dir, "attack_store", "defend_store")
    return predicted_margin(_slate_job(spark, data_dir), attack, defend)


def tag_side_job(spark, data_dir: str) -> DataFrame:
    return tag_side(read_table(spark, data_dir, "schedule"))


def actual_margin_job(spark, data_dir: str) -> DataFrame:
    return actual_margin(read_table(spark, data_dir, "schedule"))


def attack_defend_join_job(spark, data_dir: str) -> DataFrame:
    return attack_defend_join(*_tables(spark, data_dir, "attack_store", "defend_store"))


def pythagorean_win_rate_job(spark, data_dir: str) -> DataFrame:
    return team_win_rates(*_tables(spark, data_dir, "attack_store", "defend_store")).select(
        "team", "game_id", "s", "a", "win_rate")


def union_teams_job(spark, data_dir: str) -> DataFrame:
    attack, defend = _tables(spark, data_dir, "attack_store", "defend_store")
    order = ["team", "game_id", "game_date", "spID", *[f.name for f in schemas.ATTACK_STORE.fields[4:]],
             *[f.name for f in schemas.DEFEND_STORE.fields[4:]]]
    return union_teams([attack, defend]).select(*order)


# ---------------------------------------------------------------------------
# Upcoming games


NOT_BEGUN = ["Scheduled", "Pre-Game", "Warmup"]


def predict_upcoming(pitching: DataFrame, log: DataFrame, versions: dict) -> DataFrame:
    """Score games not yet played, scaled with the ranges saved with each model.

    ``pitching`` has the expected starters' form for both sides of each game
    (:func:`dugout.plans.rotation.upcoming_pitching_form`); batting form is each team's
    latest complete five-game window. Games without both forms on both sides are left out.
    """
    from dugout.plans.features import latest_form

    batting = latest_form(log, ["team"], schemas.ATTACK_STATS).toDF("team", "form_game_id", "form_date", *schemas.ATTACK_FEATURES)
    forms = {
        "att": pitching.select("game_id", "side", "game_date", "team").join(batting, "team"),
        "def": pitching.where(F.col("form").isNotNull()),
    }
    scored = {}
    for name, col_out in (("att", "pred_score"), ("def", "pred_loss")):
        v = versions[name]
        cols = list(v["features"])
        if v["mins"] is not None and v["maxs"] is not None:
            rows = scale_with(forms[name], cols, v["mins"], v["maxs"])
        else:
            rows = minmax_scale_by(forms[name], cols, ["game_date", "side"])
        scored[name] = score(rows, cols, np.asarray(v["weights"]), len(cols), v["layers"], col_out)
    out = scored["att"].select("game_id", "side", "game_date", "team", "form_date", "pred_score").join(
        scored["def"].select("game_id", "side", "spID", F.col("form").alias("pitching"), "pred_loss"), ["game_id", "side"])
    out = out.withColumn("win_rate", pythagorean_win_rate("pred_score", "pred_loss"))
    shown = ["spID", "pitching", "pred_score", "pred_loss", "win_rate", "form_date"]
    paired = by_side(out, ["team", *shown], keep=["game_date"])
    return paired.select("game_id", "game_date", F.col("team_x").alias("home"), F.col("team_y").alias("away"),
                         *[c + SUFFIX[s] for s in SIDES for c in shown],
                         (F.col("win_rate_x") - F.col("win_rate_y")).alias("winner"))


def predict_upcoming_games(spark, data_dir: str) -> DataFrame:
    """Predictions for every game that has not begun, from current team and starter form."""
    from dugout.plans.audits import team_name_codes
    from dugout.plans.features import _log
    from dugout.plans.rotation import upcoming_pitching_form

    schedule, raw, models, probable = _tables(spark, data_dir, "schedule", "boxscore_raw", "models", "probable_starters")
    log = _log(spark, data_dir)
    ahead = latest_schedule(schedule).where(F.col("status").isin(NOT_BEGUN)).select("game_id")
    pitching = upcoming_pitching_form(schedule, team_name_codes(schedule, raw), log, probable)
    return predict_upcoming(pitching.join(ahead, "game_id", "left_semi").checkpoint(), log, newest_versions(models))
