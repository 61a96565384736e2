"""States over time, store key filters, alerts and the daily chain, on rows made up for the tests."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from dugout import schemas
from dugout.operators.timeline import as_of, validity_periods
from dugout.plans import daily
from dugout.sources.key_filters import files_with_keys
from dugout.sources.store import insert_if_absent
from dugout.streaming.alerts import missing_document_alerts

T0 = dt.datetime(2020, 5, 1, 12, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("split_days", [None, 1, 30])
def test_as_of_matches_brute_force(spark, split_days):
    rng = random.Random(3)
    moment = lambda: dt.datetime(2020, 1, 1) + dt.timedelta(hours=rng.randrange(3000))
    asked = [(rng.choice(["a", "b", None]), moment(), i) for i in range(300)] + [("a", None, 300)]
    told = [(rng.choice(["a", "b", None]), moment(), rng.choice([None, 1, 2])) for _ in range(60)] + [("a", None, 9)]
    want = {}
    for key, t, i in asked:
        known = [(at, v or 0, v) for k, at, v in told if k == key and at and t and at <= t]
        want[i] = (max(known)[0], max(known)[2]) if known else (None, None)
    out = as_of(spark.createDataFrame(asked, "k string, t timestamp, i long"), spark.createDataFrame(told, "k string, at timestamp, v long"),
                ["k"], "t", "at", ["v"], split_days=split_days)
    assert {r.i: (r.at, r.v) for r in out.collect()} == want


def test_periods_never_overlap_and_rebuild_the_state(spark):
    rng = random.Random(4)
    seen = [(k, t, rng.choice([None, 1, 2])) for k in range(5) for t in rng.sample(range(100), 30)]
    out = validity_periods(spark.createDataFrame(seen * 2, "k long, t long, s long"), ["k"], "t", ["s"]).collect()
    for k in range(5):
        own = sorted((r for r in out if r.k == k), key=lambda r: r.period)
        assert [r.period for r in own] == list(range(1, len(own) + 1))
        assert [r.valid_to for r in own] == [r.valid_from for r in own[1:]] + [None]
        assert all(a.s != b.s for a, b in zip(own, own[1:])) and sum(r.observations for r in own) == 30
        for t in range(min(x[1] for x in seen if x[0] == k), 110):
            (now,) = [r.s for r in own if r.valid_from <= t and (r.valid_to is None or t < r.valid_to)]
            assert now == max((x for x in seen if x[0] == k and x[1] <= t), key=lambda x: x[1])[2]


@pytest.mark.parametrize("part", [None, ["team"]])
def test_append_reads_only_files_that_may_hold_its_keys(spark, tmp_path, part):
    plain, filtered, keys = str(tmp_path / "plain"), str(tmp_path / "filtered"), ["team", "game_id"]
    for k in range(5):
        batch = spark.range(k * 900, k * 900 + 1000).selectExpr("concat('New T ', id % 2) AS team", "id AS game_id", f"{k} AS v").coalesce(2)
        whole = insert_if_absent(spark, batch, plain, keys, partition_by=part)
        some = insert_if_absent(spark, batch, filtered, keys, partition_by=part, filtered=True)
    assert some.count() == whole.count() == 4600 and some.exceptAll(whole).isEmpty()
    few = spark.createDataFrame([("New T 0", 950), ("New T 1", 99_999)], "team string, game_id long")
    files, stored = files_with_keys(few, filtered, keys), some.inputFiles()
    assert 1 <= len(files) <= 2 < len(stored)
    assert spark.read.option("basePath", filtered).parquet(*files).where("team = 'New T 0' and game_id = 950").count() == 1
    assert files_with_keys(few.limit(0), filtered, keys) == [] and files_with_keys(few, filtered, keys, max_keys=1) is None


def pull(game, status, hour):
    when = T0 + dt.timedelta(hours=hour)
    return (game, when.date(), None, f" Home {game} ", "Away", "R", status, 1, "N", None, None, None, when)


def fetch(game, hour, whole=True):
    side = {"teamStats": {"batting": {}, "pitching": {}}}
    text = json.dumps({"teamInfo": {}, "home": side, "away": side})
    return (game, "Home", T0 + dt.timedelta(hours=hour), text if whole else text[:-1])


def test_each_missing_document_is_reported_once(spark, tmp_path):
    """Games: 1 in time, 2 never, 3 too late, 4 damaged, 5 fetched before its end, 6 fetched in
    time but landed after its alert, 7 not finished."""
    pulls = [[*[pull(g, "Final", 0) for g in range(1, 7)], pull(2, "Final", 5), pull(7, "Scheduled", 0)], [pull(8, "Scheduled", 30)], [pull(9, "Scheduled", 40)]]
    docs = [[fetch(1, 24), fetch(4, 3, whole=False), fetch(5, -9)], [fetch(3, 25)], [fetch(6, 2)]]
    out, alerts = str(tmp_path / "alerts"), []
    for k in range(3):
        spark.createDataFrame(pulls[k], schemas.SCHEDULE).write.parquet(str(tmp_path / f"pulls/{k}"))
        spark.createDataFrame(docs[k], schemas.BOXSCORE_RAW).write.parquet(str(tmp_path / f"docs/{k}"))
        found = missing_document_alerts(spark, str(tmp_path / "pulls/*"), str(tmp_path / "docs/*"), out, str(tmp_path / "progress"))
        alerts.append(sorted(r.game_id for r in found.collect()))
    assert alerts == [[], [2, 3, 4, 6], [2, 3, 4]]
    written = spark.read.parquet(out)
    assert written.count() == 4 and {r.home_name for r in written.where("game_id = 2").collect()} == {"Home 2"}
    assert written.where(F.col("deadline") != F.col("finished_at") + F.expr("INTERVAL 24 HOURS")).isEmpty()


def test_daily_chain_adds_only_what_is_missing(spark, sf001, tmp_path):
    folder = str(tmp_path / "daily")
    run = lambda: {r.stage: (r.before, r.added, r.replaced, r.after) for r in daily.daily_run(spark, sf001, "2023-09-20", "2023-10-01", folder).collect()}
    first, again = run(), run()
    assert list(first) == ["log", "attack", "defend", "predictions"] and first["attack"][1] > 0 and first["predictions"][1] > 0
    assert all(after == before + added for before, added, _, after in first.values())
    assert again == {stage: (after, 0, 0, after) for stage, (_, _, _, after) in first.items()}


def test_documents_correct_the_log(spark):
    row = lambda team, runs, at: (team, 1, T0.date(), 7, runs, 2, *[0.5] * 30, T0 + dt.timedelta(hours=at))
    log = spark.createDataFrame([row("AAA", 1, 5), row("BBB", 1, 5), row("CCC", 1, 5), row("EEE", None, 5)], schemas.BOX_SCORE)
    fed = spark.createDataFrame([row("AAA", 2, 6), row("BBB", 2, 4), row("CCC", 1, 6), row("DDD", 3, 1), row("EEE", None, 6), row("", 3, 9)], schemas.BOX_SCORE)
    assert {(r.team, r.runs, r.origin) for r in daily.log_changes(log, fed).collect()} == {("AAA", 2, "replaced"), ("DDD", 3, "added")}
