"""The prediction backtest against a brute-force pandas/NumPy version, and its rules."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dugout.learn import network
from dugout.plans import matchups, training
from dugout.plans.features import refresh_store
from dugout.sources.tables import read_table
from tests.oracle import duck, query_sql

SPAN = ("2015-03-26", "2024-10-06")

SLATE_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY pulled_at DESC) AS rn FROM schedule) WHERE rn = 1
), docs AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS jp FROM boxscore_raw
), codes AS (
  SELECT game_id, home, away FROM (
    SELECT game_id, json_extract_string(jp, '$.teamInfo.home.abbreviation') AS home,
      json_extract_string(jp, '$.teamInfo.away.abbreviation') AS away,
      row_number() OVER (PARTITION BY game_id ORDER BY fetched_at) AS rn
    FROM docs WHERE coalesce(json_type(jp) = 'OBJECT' AND json_type(jp, '$.teamInfo') = 'OBJECT', false)) WHERE rn = 1
)
SELECT l.game_id, l.game_date, c.home, c.away FROM latest l JOIN codes c USING (game_id)
WHERE l.game_type = 'R' AND l.status = 'Final'
"""


def newest(models: pd.DataFrame, name: str) -> dict:
    m = models[models.model_name == name].sort_values(["inserted_time", "file_id"], ascending=False)
    return m.iloc[0].to_dict()


def brute_force(data_dir: str) -> pd.DataFrame:
    slate = duck(data_dir, SLATE_SQL)
    attack = duck(data_dir, query_sql("attack_feature_refresh"))
    defend = duck(data_dir, query_sql("defend_feature_refresh"))
    models = duck(data_dir, "SELECT * FROM models")
    sides = pd.concat([slate.assign(side="home", team=slate.home), slate.assign(side="away", team=slate.away)])
    att = sides.merge(attack.drop(columns=["game_date"]), on=["team", "game_id"])
    both = att.groupby("game_id").side.nunique()
    keep = set(both[both == 2].index)
    att = att[att.game_id.isin(keep)]
    dfd = sides[sides.game_id.isin(keep)].merge(defend.rename(columns={"game_date": "feature_date"}),
                                                on=["team", "game_id"])
    out = {}
    for name, rows, col in (("att", att, "pred_score"), ("def", dfd, "pred_loss")):
        v = newest(models, name)
        feats = list(v["features"])
        g = rows.groupby(["game_date", "side"])[feats]
        lo, hi = g.transform("min"), g.transform("max")
        scaled = ((rows[feats] - lo) / (hi - lo)).where(hi != lo)
        x = scaled.to_numpy(dtype=float)
        bad = np.isnan(x).any(axis=1)
        y = network.forward(np.asarray(v["weights"], dtype=float), np.nan_to_num(x), len(feats), list(v["layers"]))
        out[name] = rows.assign(**{col: np.where(bad, np.nan, y)})
    per = out["att"][["game_id", "side", "runs_y", "pred_score"]].merge(
        out["def"][["game_id", "side", "feature_date", "spID", "runs_p_y", "pred_loss"]], on=["game_id", "side"])
    s, a = per.pred_score, per.pred_loss
    ok = (s >= 0) & (a >= 0) & ((s > 0) | (a > 0))
    per["win_rate"] = np.where(ok, s ** 1.83 / (s ** 1.83 + a ** 1.83), np.nan)
    home, away = per[per.side == "home"], per[per.side == "away"]
    return home.merge(away, on="game_id", suffixes=("_x", "_y"))


def test_backtest_matches_brute_force(spark, sf001):
    want = brute_force(sf001).set_index("game_id").sort_index()
    got = matchups.predict_games_range(spark, sf001, *SPAN).toPandas().set_index("game_id").sort_index()
    assert list(got.index) == list(want.index)
    for c in ["pred_score_x", "pred_loss_x", "win_rate_x", "pred_score_y", "pred_loss_y", "win_rate_y"]:
        np.testing.assert_allclose(got[c].astype(float), want[c].astype(float), rtol=1e-9, atol=1e-9, equal_nan=True)
    assert (got.real_winner == want.runs_y_x - want.runs_y_y).all()


def test_missing_away_side_gives_no_prediction(spark, sf001):
    schedule, raw = read_table(spark, sf001, "schedule"), read_table(spark, sf001, "boxscore_raw")
    games = matchups.slate(schedule, raw, *SPAN)
    attack, defend = matchups.refreshed_features(spark, sf001, games)
    some = games.join(attack.selectExpr("team AS home", "game_id"), ["home", "game_id"], "left_semi") \
        .join(attack.selectExpr("team AS away", "game_id"), ["away", "game_id"], "left_semi").limit(1).collect()[0]
    without_away = attack.where(~((attack.team == some["away"]) & (attack.game_id == some["game_id"])))
    versions = matchups.newest_versions(read_table(spark, sf001, "models"))
    out = matchups.predict(games.where(games.game_id == some["game_id"]), without_away, defend, versions)
    assert out.count() == 0


def test_no_model_is_an_error(spark, sf001):
    models = read_table(spark, sf001, "models").where("model_name = 'att'")
    with pytest.raises(matchups.MissingModel):
        matchups.newest_versions(models)


def test_empty_slate_writes_nothing(spark, sf001, tmp_path):
    path = str(tmp_path / "predictions")
    out = matchups.predict_games(spark, sf001, "1990-01-01", "1990-01-02", store_path=path)
    assert out.count() == 0


def test_sink_keeps_first_write(spark, sf001, tmp_path):
    path = str(tmp_path / "predictions")
    first = matchups.predict_games(spark, sf001, "2023-09-01", "2023-09-30", store_path=path).count()
    again = matchups.predict_games(spark, sf001, "2023-09-01", "2023-09-30", store_path=path).count()
    assert first == again


def brute_force_strict(data_dir: str) -> pd.DataFrame:
    slate = duck(data_dir, SLATE_SQL)
    attack = duck(data_dir, query_sql("attack_features_strict"))
    defend = duck(data_dir, query_sql("defend_features_strict"))
    models = duck(data_dir, "SELECT * FROM models")
    sides = pd.concat([slate.assign(side="home", team=slate.home), slate.assign(side="away", team=slate.away)])
    att = sides.merge(attack.drop(columns=["game_date"]), on=["team", "game_id"])
    both = att.groupby("game_id").side.nunique()
    keep = set(both[both == 2].index)
    att = att[att.game_id.isin(keep)]
    dfd = sides[sides.game_id.isin(keep)].merge(defend.drop(columns=["game_date"]), on=["team", "game_id"])
    out = {}
    for name, rows, col in (("att", att, "pred_score"), ("def", dfd, "pred_loss")):
        v = newest(models, name)
        feats = list(v["features"])
        lo, hi = np.asarray(v["mins"], dtype=float), np.asarray(v["maxs"], dtype=float)
        x = rows[feats].to_numpy(dtype=float)
        x = np.where(hi != lo, (x - lo) / np.where(hi != lo, hi - lo, 1.0), np.nan)
        bad = np.isnan(x).any(axis=1)
        y = network.forward(np.asarray(v["weights"], dtype=float), np.nan_to_num(x), len(feats), list(v["layers"]))
        out[name] = rows.assign(**{col: np.where(bad, np.nan, y)})
    per = out["att"][["game_id", "side", "pred_score"]].merge(out["def"][["game_id", "side", "pred_loss"]],
                                                               on=["game_id", "side"])
    home, away = per[per.side == "home"], per[per.side == "away"]
    return home.merge(away, on="game_id", suffixes=("_x", "_y"))


def test_game_logged_before_its_scheduled_day_is_scored(spark, sf001, tmp_path):
    day = "2023-09-20"
    game = matchups.predict_games_range(spark, sf001, day, day).first()["game_id"]
    for name in ("schedule", "boxscore_raw", "models"):
        read_table(spark, sf001, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    for name in ("attack_store", "defend_store"):
        read_table(spark, sf001, name).where(F.col("game_id") != game).write.parquet(str(tmp_path / f"{name}.parquet"))
    logged = F.when(F.col("game_id") == game, F.date_sub("game_date", 1)).otherwise(F.col("game_date"))
    read_table(spark, sf001, "box_score").withColumn("game_date", logged).write.parquet(str(tmp_path / "box_score.parquet"))
    scored = matchups.predict_games_range(spark, str(tmp_path), day, day).where(F.col("game_id") == game).collect()
    assert len(scored) == 1 and str(scored[0]["game_date_x"]) == "2023-09-19"


def test_report_hides_outcomes_only(spark, sf001):
    report = matchups.report_view_job(spark, sf001).toPandas().set_index("game_id").sort_index()
    full = matchups.predict_games_range(spark, sf001, *matchups.REPORT_RANGE).toPandas().set_index("game_id").sort_index()
    outcomes = {"real_winner", "runs_y_x", "runs_y_y", "runs_p_y_x", "runs_p_y_y"}
    assert set(full.columns) - set(report.columns) == outcomes and len(report) > 0
    pd.testing.assert_frame_equal(report, full[report.columns], rtol=1e-9)


def test_stored_network_scores_the_scaled_store(spark, sf001):
    store = duck(sf001, "SELECT * FROM attack_store").set_index(["team", "game_id"]).sort_index()
    v = newest(duck(sf001, "SELECT * FROM models"), "att")
    x = store[list(v["features"])].astype(float)
    x = (x - x.min()) / (x.max() - x.min())
    want = network.forward(np.asarray(v["weights"], dtype=float), x.to_numpy(), x.shape[1], list(v["layers"]))
    got = training.mlp_predict(spark, sf001).toPandas().set_index(["team", "game_id"]).sort_index()
    assert list(got.index) == list(store.index)
    np.testing.assert_allclose(got.pred_score, want, rtol=1e-9, atol=1e-9)


def test_runs_allowed_fit_stays_near_the_variance(spark, sf001):
    version = training.train_defend(spark, sf001).first()
    rows = training.prepare(refresh_store(spark, sf001, "defend"), *training.KINDS["def"][:2])[0].select("split", "runs_p_y").toPandas()
    train, test = (rows[rows.split == s].runs_p_y for s in ("train", "test"))
    assert version.model_name == "def" and len(version.weights) == 183_809
    assert version.prepared_rows == len(rows) and version.test_rows == len(test)
    assert version.test_mse <= 1.1 * ((test - train.mean()) ** 2).mean()
