"""Small hand-built game logs for golden cases."""

from __future__ import annotations

import datetime as dt

from dugout import schemas

DAY0 = dt.date(2020, 4, 1)
LOADED = dt.datetime(2020, 12, 1, tzinfo=dt.timezone.utc)


def log_rows(spark, games, team="AAA"):
    """``games``: list of dicts with game_id, day and optional spID, runs, runs_p;
    every other statistic equals runs (batting) or runs_p (pitching)."""
    rows = []
    for g in games:
        runs, runs_p = g.get("runs", g["game_id"]), g.get("runs_p", g["game_id"])
        bat = [None if runs is None else float(runs)] * len(schemas.BATTING)
        pit = [None if runs_p is None else float(runs_p)] * len(schemas.PITCHING)
        rows.append((g.get("team", team), g["game_id"], DAY0 + dt.timedelta(days=g["day"] - 1), g.get("spID", 7),
                     runs, runs_p, *bat, *pit, g.get("loaded_at", LOADED)))
    return spark.createDataFrame(rows, schemas.BOX_SCORE)
