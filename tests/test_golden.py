"""Hand-checkable cases of the feature, cleaning, scaling and win-rate rules."""

import pytest
from pyspark.sql import functions as F

from dugout.functions import pythagorean_win_rate, to_number
from dugout.operators.scaling import minmax_scale
from dugout.plans import features
from dugout.sources.tables import game_log
from tests.helpers import log_rows


def runs_x(df):
    return {r["game_id"]: r["runs_x"] for r in df.select("game_id", "runs_x").collect()}


def runs_p_x(df):
    return {r["game_id"]: r["runs_p_x"] for r in df.select("game_id", "runs_p_x").collect()}


@pytest.mark.parametrize("days, default, strict", [
    ([1, 2, 3, 4, 5, 6, 7, 8], {6: 3, 7: 4, 8: 5}, {6: 3, 7: 4, 8: 5}),
    ([1, 2, 3, 4, 5, 6, 6, 7], {6: 3, 7: 3, 8: 5}, {6: 3, 7: 3, 8: 5}),
    ([1, 2, 3, 4, 5, 5, 6, 7], {5: 3, 6: 3, 7: 4, 8: 5}, {7: 4, 8: 5}),
])
@pytest.mark.parametrize("split_rows", [1_000_000, 1])
def test_rolling_features(spark, days, default, strict, split_rows):
    log = log_rows(spark, [{"game_id": i + 1, "day": d} for i, d in enumerate(days)])
    assert runs_x(features.attack_features(log, split_rows=split_rows)) == default
    assert runs_x(features.attack_features_strict(log, split_rows=split_rows)) == strict


def test_null_in_window(spark):
    log = log_rows(spark, [{"game_id": i, "day": i, "runs": None if i == 3 else i} for i in range(1, 9)])
    means = {r["game_id"]: r["runs"] for r in features.rolling_attack(log).collect()}
    assert [means[i] for i in range(1, 8)] == [None] * 7
    assert means[8] == 6.0


def starter_games(days):
    return [{"game_id": i, "day": d, "spID": 100 if i % 2 else 200} for i, d in zip(range(1, 13), days)]


@pytest.mark.parametrize("split_rows", [1_000_000, 1])
def test_starter_fallback(spark, split_rows):
    log = log_rows(spark, starter_games(range(1, 13)))
    got = features.defend_features(log, split_rows=split_rows)
    assert runs_p_x(got) == {6: 3, 7: 4, 8: 5, 9: 6, 10: 7, 11: 5, 12: 6}
    src = {r["game_id"]: r["source"] for r in features.starter_else_team(log).collect()}
    assert src[10] == "team" and src[11] == "starter" and src[12] == "starter"


def test_starter_doubleheader(spark):
    log = log_rows(spark, starter_games([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 11]))
    assert {k: v for k, v in runs_p_x(features.defend_features(log)).items() if k > 10} == {11: 5, 12: 5}
    assert {k: v for k, v in runs_p_x(features.defend_features_strict(log)).items() if k > 10} == {11: 5, 12: 6}


def test_latest_load_wins(spark):
    import datetime as dt

    later = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    log = log_rows(spark, [{"game_id": 1, "day": 1, "runs": 3}, {"game_id": 1, "day": 1, "runs": 9, "loaded_at": later},
                           {"game_id": 1, "day": 1, "runs": 9, "loaded_at": later}])
    rows = game_log(log).collect()
    assert len(rows) == 1 and rows[0]["runs"] == 9


def test_scaling_constant_column(spark):
    df = spark.createDataFrame([(2.0, 1.0), (4.0, 1.0)], "x double, y double")
    got = sorted((r["x"], r["y"]) for r in minmax_scale(df, ["x", "y"]).collect())
    assert got == [(0.0, None), (1.0, None)]


def test_win_rate(spark):
    df = spark.createDataFrame([(5.0, 4.0), (4.0, 4.0), (3.0, 5.0), (0.0, 0.0), (-1.0, 4.0)], "s double, a double")
    got = [r[0] for r in df.select(pythagorean_win_rate("s", "a")).collect()]
    assert got[0] == pytest.approx(0.600693, abs=1e-6)
    assert got[1] == pytest.approx(0.5)
    assert got[2] == pytest.approx(0.281950, abs=1e-6)
    assert got[3] is None and got[4] is None


def test_coercion(spark):
    # Feed-style text values, made up for the test.
    df = spark.createDataFrame([(".250",), (".---",), ("-.--",), (" 8.2 ",), ("NaN",), (None,)], "t string")
    assert [r[0] for r in df.select(to_number(F.col("t"))).collect()] == [0.25, None, None, 8.2, None, None]
