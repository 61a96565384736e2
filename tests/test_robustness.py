"""Layouts, faulty documents and repeated runs that must not change or stop a job."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from dugout import schemas, streaming
from dugout.functions import date_param, to_number
from dugout.plans import audits, profile, training
from dugout.sources import boxscore
from dugout.sources.tables import read_table

T0 = dt.datetime(2020, 5, 1, 12, tzinfo=dt.timezone.utc)


def document(game_id, home="AAA", away="BBB", pitchers=(7,)):
    """A box score made up for the test."""
    side = {"teamStats": {"batting": {"runs": 3}, "pitching": {"runs": 2}}, "pitchers": list(pitchers)}
    return json.dumps({"game_id": game_id, "gameDate": "2020-05-01", "home": side, "away": side,
                       "teamInfo": {"home": {"abbreviation": home}, "away": {"abbreviation": away}}})


def fetches(spark, rows):
    return spark.createDataFrame([(g, "Home", T0 + dt.timedelta(hours=h), p) for g, h, p in rows], schemas.BOXSCORE_RAW)


@pytest.mark.parametrize("job", ["schedule_state_stream_job", "boxscore_stream_ingest_job", "attack_features_stream_job"])
def test_streams_read_folders_of_part_files(spark, sf0001, tmp_path, job):
    for name in ("schedule", "boxscore_raw", "box_score", "attack_store"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    run = getattr(streaming, job)
    one_file, parts = run(spark, sf0001).count(), run(spark, str(tmp_path)).count()
    assert one_file == parts > 0


def test_stream_stores_each_fetch_once(spark, tmp_path):
    source, out = tmp_path / "in", str(tmp_path / "out")
    batches = [[(1, 2, document(1))], [(1, 2, document(1)), (1, 3, document(1, home="CCC")), (2, 1, "{")],
               [(1, 1, document(1, home="DDD")), (1, 3, document(1, home="CCC"))]]
    for k, rows in enumerate(batches):
        fetches(spark, rows).write.parquet(str(source / f"part{k}"))
        kept = streaming.boxscore_stream_ingest(spark, str(source / "*"), out, str(tmp_path / "progress")).collect()
    assert [(r.game_id, json.loads(r.payload)["teamInfo"]["home"]["abbreviation"]) for r in kept] == [(1, "DDD")]
    stored = spark.read.parquet(out)
    assert stored.count() == stored.select("game_id", "fetched_at").distinct().count() == 3
    assert spark.read.parquet(out + "_quarantine").count() == 1


def test_flatten_keeps_games_without_pitchers_and_rejects_one_code(spark, tmp_path):
    raw = fetches(spark, [(1, 1, document(1, pitchers=())), (2, 1, document(2, home="AAA", away="aaa "))])
    rows = boxscore.flatten(raw).select("team", "game_id", "spID").collect()
    assert sorted((r.team, r.game_id, r.spID) for r in rows) == [("AAA", 1, None), ("BBB", 1, None)]
    assert [tuple(r) for r in boxscore.one_code_games(boxscore.checked(raw)).select("game_id", "reason").collect()] == [(2, "same_code")]


def test_landing_and_quarantine_share_no_fetch(spark, tmp_path):
    raw = fetches(spark, [(1, 1, document(1, home=None)), (1, 2, '{"a": 1}'), (1, 3, "")])
    assert boxscore.landable(raw).count() == 1
    assert boxscore.landable(raw).join(boxscore.unlandable(raw), "fetched_at").count() == 0
    assert boxscore.unlandable(raw).count() == 2


# Deliberately damaged documents, made up for the test: whole ones with something behind them.
@pytest.mark.parametrize("tail", [" garbage", "{}", ' {"a": 1}', "]", "] x", ", 1", ", 0] x", "}", "} ", ',"a":1'])
def test_only_whole_documents_count(spark, tail):
    raw = fetches(spark, [(1, 1, document(1) + tail), (2, 1, " \n" + document(2) + "\t "), (3, 1, "[" + document(3) + "]"), (4, 1, document(4)[:-1])])
    assert [r.game_id for r in boxscore.landable(raw).collect()] == [2]
    assert {r.game_id for r in boxscore.flatten(raw).collect()} == {2}
    assert {(r.game_id, r.reason) for r in boxscore.payload_quarantine(raw).collect()} == {(1, "not_json"), (3, "not_json"), (4, "not_json")}


def test_only_decimal_numbers_are_read(spark):
    texts = {"5": 5.0, " .250 ": 0.25, "-1.5": -1.5, "8.": 8.0, "1e3": 1000.0, "5d": None, "8.2f": None, "0x1p3": None, "NaN": None, "Infinity": None,
             "1e999": None, ".---": None, "-": None, "": None, "1 2": None, "e": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_number("t").alias("x")).collect()
    assert {r.t: r.x for r in rows} == texts


def test_reconciliation_says_differ(spark):
    row = "team string, game_id long, runs long, spID long"
    log, feed = (spark.createDataFrame([("A", 1, n, 5), ("A", 2, 4, None)], row) for n in (3, 4))
    got = {r.game_id: r.state for r in audits.log_feed_reconciliation(log, feed).collect()}
    assert got == {1: "differ", 2: "agree"}


def test_unreadable_date_is_an_error():
    with pytest.raises(ValueError):
        date_param("2020.05.01")


def test_batches_do_not_depend_on_partitions(spark, sf0001):
    rows = training.train_test_split(read_table(spark, sf0001, "attack_store")).select("team", "game_id", "split")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    for n in (3, 8):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        found.append({tuple(r) for r in training.minibatches(rows.repartition(n)).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_fit_error_is_near_the_baseline(spark, sf001):
    got = training.mlp_fit(spark, sf001).first()
    assert got.n_weights == 182_785 and got.test_mse <= 1.1 * got.baseline_mse


def test_warm_start_counts_its_steps(spark, sf001):
    got = training.warm_start(spark, sf001).first()
    rows = training.train_test_split(read_table(spark, sf001, "attack_store")).where("split = 'train'").count()
    assert got.steps == rows // 32 and 0 < got.max_change <= 1.05e-4 * got.steps


def test_split_by_name_shows_added_columns(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "box_score").limit(3).withColumn("s17_p", F.lit(1.0)).write.parquet(str(tmp_path / "box_score.parquet"))
    assert {r.column: r.kind for r in profile.split_by_name(spark, str(tmp_path)).collect()}["s17_p"] == "pitching"


def test_refetch_worklist(spark):
    def game(game_id, status):
        return (game_id, dt.date(2020, 5, 1), None, " Home ", "B", "R", status, 1, "N", None, None, None, T0)

    schedule = spark.createDataFrame([game(1, "Final"), game(2, "Final"), game(3, "Completed Early"), game(4, "Postponed")], schemas.SCHEDULE)
    raw = fetches(spark, [(1, 1, "{"), (2, 1, document(2)), (3, 1, document(3))])
    log = spark.createDataFrame([("AAA", 2), ("AAA", 3), ("BBB", 3)], "team string, game_id long")
    got = audits.refetch_worklist(schedule, raw, log).select("game_id", "home_name", "fetches", "usable", "log_teams", "action").collect()
    assert sorted(map(tuple, got)) == [(1, "Home", 1, 0, 0, "fetch"), (2, "Home", 1, 1, 1, "load")]


def test_team_names_map_to_codes(spark):
    def game(game_id, home, away):
        return (game_id, dt.date(2020, 5, 1), None, home, away, "R", "Final", 1, "N", None, None, None, T0)

    schedule = spark.createDataFrame([game(1, " Old  Gulls", "Foxes"), game(2, "OLD GULLS", "Foxes "), game(3, "Owls", "")], schemas.SCHEDULE)
    raw = fetches(spark, [(1, 1, document(1)), (2, 1, document(2, home="CCC"))])
    got = {r.team_name: (r.code, r.games, r.codes) for r in audits.team_name_codes(schedule, raw).collect()}
    assert got == {"old gulls": ("AAA", 1, 2), "foxes": ("BBB", 2, 1), "owls": (None, 0, 0)}
