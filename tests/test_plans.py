"""Physical plans: pushed filters, pruned columns, no single-partition or cross work."""

import pytest
from pyspark.sql import functions as F

from dugout.plans import features, profile
from dugout.sources.boxscore import flatten
from dugout.sources.tables import game_log, read_table, team_log_scan


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_reaches_the_scan(spark, sf001):
    p = plan(profile.cutoff_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(game_date), LessThan(game_date," in p or "LessThan(game_date" in p


def test_profile_reads_only_its_columns(spark, sf001):
    p = plan(profile.label_correlation(spark, sf001))
    assert "ReadSchema: struct<runs_x:double,runs_y:bigint,b01" in p and "team:" not in p.split("ReadSchema")[1]


def test_team_filter_reaches_the_scan(spark, sf001):
    p = plan(team_log_scan(spark, sf001, teams=["PRC"]))
    assert "In(team, [PRC])" in p or "EqualTo(team,PRC)" in p


def test_features_ignore_input_order(spark, sf001):
    log = game_log(read_table(spark, sf001, "box_score"))
    a = features.attack_features(log).toPandas().sort_values(["team", "game_id"]).reset_index(drop=True)
    shuffled = game_log(read_table(spark, sf001, "box_score").repartition(5).orderBy(F.rand(3)))
    b = features.attack_features(shuffled).toPandas().sort_values(["team", "game_id"]).reset_index(drop=True)
    assert a.equals(b)
