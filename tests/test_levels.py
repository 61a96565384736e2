"""Ratings, win chances, stored profiles, version choice and change points against plain
computations with NumPy and pandas."""

import itertools

import numpy as np
import pandas as pd
import pytest

from dugout import schemas
from dugout.operators import isotonic, profiles, segments
from dugout.plans import matchups, profile
from tests.oracle import duck

LOG_SQL = "SELECT DISTINCT ON (team, game_id) * FROM box_score ORDER BY team, game_id, loaded_at DESC"


def check_ratings(got, games):
    assert len(got) == len(set(zip(games.season, games.home)) | set(zip(games.season, games.away)))
    for season, played in games.groupby("season"):
        teams = sorted(set(played.home) | set(played.away))
        matrix = np.column_stack([np.ones(len(played)), *[(played.home == t).astype(float) - (played.away == t) for t in teams]])
        want = np.linalg.lstsq(matrix, played.margin.to_numpy(float), rcond=None)[0]
        rows = got[got.season == season].set_index("team_name").loc[teams]
        np.testing.assert_allclose(rows.rating, want[1:], atol=1e-6)
        np.testing.assert_allclose(rows.home_advantage, want[0], atol=1e-6)
        assert (rows.games == [(played.home == t).sum() + (played.away == t).sum() for t in teams]).all()


def plain_curve(values, hits):
    """Pool neighbours that break the order, one value after the other."""
    steps = []
    for v, own in pd.DataFrame({"v": values, "h": hits}).groupby("v").h:
        steps.append([v, own.sum(), len(own)])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            _, h, n = steps.pop()
            steps[-1][1:] = [steps[-1][1] + h, steps[-1][2] + n]
    return steps


def test_curve_never_falls_and_equals_plain_pooling(spark):
    draw = np.random.default_rng(5)
    values = np.round(draw.normal(size=5000), 2)
    hits = draw.random(5000) < 1 / (1 + np.exp(-values))
    points = spark.createDataFrame(list(zip(values.tolist(), hits.tolist())), "v double, hit boolean").repartition(7)
    curve = isotonic.isotonic_curve(points, "v", "hit")
    assert [list(r) for r in curve.orderBy("value").collect()] == plain_curve(values, hits)
    asked = spark.createDataFrame([(-9.0,), (0.0,), (9.0,), (None,)], "v double")
    low, middle, high, none = [r.p for r in isotonic.apply_curve(asked, curve, "v", "p").collect()]
    assert low < middle < high and none is None
    assert isotonic.apply_curve(asked, curve.limit(0), "v", "p").where("p is not null").count() == 0


def test_chances_average_to_the_share_of_home_wins(spark, tmp_path):
    draw = np.random.default_rng(6)
    rows = [(i, pd.Timestamp("2022-06-01").date() if i % 3 else pd.Timestamp("2023-06-01").date(), float(w), int(m))
            for i, (w, m) in enumerate(zip(draw.normal(size=600), draw.integers(-3, 4, 600)))] + [(900, None, None, 1), (901, None, 0.5, None)]
    results = spark.createDataFrame(rows, "game_id long, game_date_x date, winner double, real_winner long")
    out = matchups.home_win_chances(results, "2023-01-01", str(tmp_path / "curve")).toPandas()
    fitted = out[out.fitted.astype(bool)]
    assert len(out) == 601 and (fitted.real_winner != 0).all() and (pd.to_datetime(fitted.game_date) < "2023-01-01").all()
    assert fitted.home_chance.mean() == pytest.approx((fitted.real_winner > 0).mean())
    assert (np.diff(out.sort_values("winner").home_chance) >= 0).all()


def test_profiles_of_any_span_come_from_the_stored_months(spark, sf001, tmp_path):
    path = str(tmp_path / "profiles")
    got = profile.monthly_profiles(spark, sf001, path).toPandas()
    log = duck(sf001, LOG_SQL)
    season = pd.to_datetime(log.game_date).dt.year
    assert len(got) == len(profile.LOG_STATS) * (season.nunique() + 1)
    for r in got.itertuples():
        rows = log if np.isnan(r.season) else log[season == r.season]
        values = np.sort(rows[r.column].dropna().to_numpy(float))
        n = len(values)
        np.testing.assert_allclose([r.count, r.mean, r.std, r.min, r.max], [n, values.mean(), values.std(ddof=1), values[0], values[-1]], rtol=1e-9)
        for q, p in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            low, high = np.searchsorted(values, q, "left") + 1, np.searchsorted(values, q, "right")
            assert high >= low and low - 0.01 * n - 1 <= p * n <= high + 0.01 * n + 1
    stored = spark.read.parquet(path).count()
    profile.monthly_profiles(spark, sf001, path)
    assert spark.read.parquet(path).count() == stored


def test_late_rows_renew_only_their_months(spark, tmp_path):
    path, schema = str(tmp_path / "profiles"), "id long, day date, x double"
    date = lambda m: pd.Timestamp(2020, m, 5).date()
    first = spark.createDataFrame([(1, date(1), 1.0), (2, date(1), 3.0), (3, date(2), 5.0), (4, date(3), None)], schema)
    profiles.refresh_profiles(first, ["x"], path, ["id", "day"], "day")
    # Row 3 moves from February to January.
    later = spark.createDataFrame([(1, date(1), 1.0), (2, date(1), 3.0), (3, date(1), 8.0), (4, date(3), None)], schema)
    stored = profiles.refresh_profiles(later, ["x"], path, ["id", "day"], "day")
    assert {(r.month.month, r.version, r["count"]) for r in stored.collect()} == {(1, 2, 3), (2, 2, 0), (3, 1, 0)}
    assert [(r["count"], r["mean"], r["std"]) for r in profiles.merge_profiles(stored, []).collect()] == [(3, 4.0, pytest.approx(np.std([1, 3, 8], ddof=1)))]


def test_cuts_cost_least():
    draw = np.random.default_rng(7)
    for _ in range(40):
        values = [draw.normal(draw.choice([0, 3]), size=draw.integers(1, 5)) for _ in range(7)]
        n, total, squares = (np.array([f(v) for v in values]) for f in (len, np.sum, lambda v: (v ** 2).sum()))
        penalty = draw.uniform(0, 8)

        def cost(first):
            parts = [np.concatenate(values[a:b]) for a, b in zip(first, [*first[1:], 7])]
            return sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * (len(first) - 1)

        every = [[0, *c] for k in range(7) for c in itertools.combinations(range(1, 7), k)]
        assert cost(segments.best_cuts(n, total, squares, penalty)) == pytest.approx(min(map(cost, every)))


def test_planted_shift_is_found_in_its_month(spark):
    draw = np.random.default_rng(8)
    days = pd.date_range("2019-01-01", "2021-12-31")
    rows = [(d.date(), float(x + (d >= pd.Timestamp("2020-09-01"))), 2.0) for d, x in zip(days, draw.normal(size=len(days)))] + [(days[0].date(), 1e9, None)]
    df = spark.createDataFrame(rows, "day date, x double, same double")
    out = segments.change_points(df, {"x": (-10.0, 10.0), "same": (2.0, 2.0), "none": (None, None)}, "day").toPandas().set_index(["column", "segment"])
    assert list(out.index) and out.loc[("x", 2)].from_month == pd.Timestamp("2020-09-01").date() and len(out.loc["x"]) == 2
    assert out.loc[("x", 2)]["shift"] == pytest.approx(1, abs=0.2) and np.isnan(out.loc[("x", 1)]["shift"])
    assert len(out.loc["same"]) == 1 and out.rows.sum() == 2 * len(days)


def test_game_statistics_have_segments(spark, sf001):
    out = profile.feature_change_points(spark, sf001).toPandas()
    assert set(out.column) == {"runs", "runs_p", *schemas.BATTING, *schemas.PITCHING}
    assert (out.from_month <= out.to_month).all()
