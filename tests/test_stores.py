"""First-write-wins stores and restartable streams."""

import datetime as dt

from pyspark.sql import functions as F

from dugout import schemas
from dugout.sources.store import insert_if_absent
from dugout.streaming import schedule_state_stream


def test_first_write_wins_and_rerun_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "store")
    stored = spark.createDataFrame([(1, "a")], "k long, v string")
    stored.write.parquet(path)
    batch = spark.createDataFrame([(1, "b"), (2, "c")], "k long, v string")
    first = sorted(tuple(r) for r in insert_if_absent(spark, batch, path, ["k"]).collect())
    assert first == [(1, "a"), (2, "c")]
    again = sorted(tuple(r) for r in insert_if_absent(spark, batch, path, ["k"]).collect())
    assert again == first


def test_earliest_row_of_a_batch_wins(spark, tmp_path):
    path = str(tmp_path / "store")
    batch = spark.createDataFrame([(1, "late", 2), (1, "early", 1)], "k long, v string, t int")
    got = [tuple(r) for r in insert_if_absent(spark, batch, path, ["k"], order=["t"]).collect()]
    assert got == [(1, "early", 1)]


def pull(game_id, day, status, hour):
    when = dt.datetime(2020, 5, day, hour, tzinfo=dt.timezone.utc)
    return (game_id, dt.date(2020, 5, day), None, "A", "B", "R", status, 1, "N", None, None, None, when)


def test_schedule_stream_keeps_newest_and_resumes(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    spark.createDataFrame([pull(1, 1, "Final", 9), pull(2, 1, "Scheduled", 8)], schemas.SCHEDULE) \
        .write.parquet(src + "/part1")
    first = {r["game_id"]: r["status"] for r in schedule_state_stream(spark, src + "/*", out, ck).collect()}
    assert first == {1: "Final", 2: "Scheduled"}
    # A late, older pull of game 1 and a newer pull of game 2 arrive after a restart.
    spark.createDataFrame([pull(1, 1, "Scheduled", 1), pull(2, 2, "Postponed", 10)], schemas.SCHEDULE) \
        .write.parquet(src + "/part2")
    second = schedule_state_stream(spark, src + "/*", out, ck).collect()
    assert {r["game_id"]: r["status"] for r in second} == {1: "Final", 2: "Postponed"}
    assert len(second) == 2


def test_documents_are_not_shuffled_to_find_those_in_range(spark):
    from dugout.sources.boxscore import fetched_in_range

    day = F.date_add(F.lit("2018-01-01").cast("date"), (F.col("id") % 1000).cast("int"))
    schedule = spark.range(200_000).select(F.col("id").alias("game_id"), day.alias("game_date"), F.current_timestamp().alias("pulled_at"))
    raw = spark.range(300_000).select(F.col("id").alias("game_id"), F.lit("{}").alias("payload"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    try:
        found = fetched_in_range(schedule, raw, F.lit("2018-01-03").cast("date"), F.lit("2018-01-04").cast("date"))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert {r.game_id % 1000 for r in found.select("game_id").collect()} == {2, 3} and found.count() == 400


def test_feature_stream_matches_batch_refresh(spark, sf001, tmp_path):
    from dugout.plans.features import refresh_store
    from dugout.streaming import attack_features_stream_job

    streamed = attack_features_stream_job(spark, sf001).toPandas()
    batch = refresh_store(spark, sf001, "attack").toPandas()
    key = ["team", "game_id"]
    assert streamed.sort_values(key).reset_index(drop=True).equals(batch.sort_values(key).reset_index(drop=True))


def test_schedule_scan_accepts_both_date_formats(spark, sf001):
    from dugout.sources.tables import read_table, schedule_scan

    schedule = read_table(spark, sf001, "schedule")
    iso = sorted(r.game_id for r in schedule_scan(schedule, "2018-07-01", "2018-07-11").collect())
    us = sorted(r.game_id for r in schedule_scan(schedule, "07/01/2018", "07/11/2018").collect())
    assert iso == us
