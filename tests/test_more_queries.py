"""Queries without a SQL statement of their result: brute force, bounds and round trips."""

import numpy as np
import pandas as pd
import pytest

from dugout import schemas
from dugout.plans import matchups, profile, training
from dugout.streaming import boxscore_stream_ingest_job
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job, quantiles", [(profile.approx_quantile_bounds, ["q05", "q95"]),
                                            (profile.approx_describe, ["q25", "q50", "q75"])])
def test_sketch_ranks_are_close(spark, sf001, job, quantiles):
    log = duck(sf001, "SELECT * FROM box_score")
    got = job(spark, sf001).toPandas().set_index("column")
    for c in ["runs", "runs_p", *schemas.BATTING, *schemas.PITCHING]:
        values = np.sort(log[c].dropna().to_numpy(dtype=float))
        n = len(values)
        for q in quantiles:
            p = int(q[1:]) / 100
            v = got.loc[c, q]
            assert v in values
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo - (0.001 * n + 1) <= p * n <= hi + (0.001 * n + 1)


def test_accuracy_and_calibration_brute_force(spark, sf001):
    res = matchups.predict_games_range(spark, sf001, "2015-03-26", "2024-10-06")
    pdf = res.toPandas()
    acc = matchups.prediction_accuracy(res).toPandas().set_index("game_date")
    for day, g in pdf.groupby("game_date_x"):
        scored = g.winner.notna() & g.real_winner.notna() & (g.winner != 0) & (g.real_winner != 0)
        hits = scored & (np.sign(g.winner) == np.sign(g.real_winner))
        row = acc.loc[day]
        assert row.games == len(g) and row.scored == scored.sum() and row.hits == hits.sum()
    cal = matchups.win_rate_calibration(res).toPandas().set_index("bucket")
    used = pdf[pdf.win_rate_x.notna() & pdf.real_winner.notna() & (pdf.real_winner != 0)]
    buckets = np.minimum(np.floor(used.win_rate_x * 10), 9).astype(int)
    for b, g in used.groupby(buckets):
        assert cal.loc[b, "games"] == len(g) and cal.loc[b, "home_wins"] == (g.real_winner > 0).sum()


STREAM_SQL = """
WITH docs AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS jp FROM boxscore_raw
)
SELECT game_id, regexp_replace(home_name, '^\\s+|\\s+$', '', 'g') AS home_name, fetched_at, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY fetched_at) AS rn FROM docs
  WHERE coalesce(json_type(jp) = 'OBJECT' AND json_type(jp, '$.teamInfo') = 'OBJECT', false)) WHERE rn = 1
"""


def test_stream_landing_keeps_earliest_valid_document(spark, odd):
    assert_same(boxscore_stream_ingest_job(spark, odd), duck(odd, STREAM_SQL), ["game_id"])


def test_warm_start_moves_little(spark, sf001):
    row = training.warm_start(spark, sf001).first()
    models = duck(sf001, "SELECT * FROM models WHERE model_name = 'att' ORDER BY inserted_time DESC, file_id DESC")
    assert row.start_file_id == models.file_id.iloc[0]
    assert 0 < row.max_change <= 1.05e-4 * row.steps and row.n_weights == 182_785
    fresh = training.warm_start(spark, sf001, name="xyz").first()
    assert fresh.start_file_id is None


def test_loss_history_ends_at_test_error(spark, sf001, tmp_path):
    from dugout.plans.features import refresh_store
    from dugout.sources.tables import read_table

    feats = refresh_store(spark, sf001, "attack")
    version, history = training.train(spark, "att", feats, read_table(spark, sf001, "models"), None, epochs=3)
    h = history.toPandas()
    v = version.first()
    assert list(h.epoch) == [1, 2, 3] and np.isfinite(h[["train_loss", "val_loss"]].to_numpy()).all()
    assert h.val_loss.iloc[-1] == pytest.approx(v.test_mse, rel=1e-6)
    assert len(v.weights) == 182_785 and v.prepared_rows == v.train_rows + v.test_rows
    assert abs(v.test_rows / v.prepared_rows - 0.25) <= 0.05


def test_split_by_name_and_feature_split(spark, sf001):
    kinds = {r["column"]: r["kind"] for r in profile.split_by_name(spark, sf001).collect()}
    assert kinds["runs"] == "batting" and kinds["runs_p"] == "pitching" and kinds["b14"] == "batting"
    assert sum(k == "pitching" for k in kinds.values()) == 17 and len(kinds) == 32
    row = profile.feature_label_split(spark, sf001).first()
    assert len(row.features) == 15 and isinstance(row.label, float)


def test_upcoming_games_are_unplayed(spark, sf001):
    out = matchups.predict_upcoming_games(spark, sf001).toPandas()
    sched = duck(sf001, """SELECT game_id, status FROM (SELECT *, row_number() OVER (PARTITION BY game_id
                           ORDER BY pulled_at DESC) rn FROM schedule) WHERE rn = 1""").set_index("game_id")
    assert len(out) > 0 and set(sched.loc[out.game_id, "status"]) <= {"Scheduled", "Pre-Game", "Warmup"}
    assert pd.Series(out.home).str.fullmatch("[A-Z]{3}").all()
