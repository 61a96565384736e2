"""Windows split by day for heavy entities give the same rows as unsplit windows."""

import pytest
from pyspark.sql import functions as F

from dugout.operators.windows import next_value, positions, rolling_mean
from dugout.sources.tables import game_log, read_table


def same(a, b, keys):
    pa = a.toPandas().sort_values(keys).reset_index(drop=True)
    pb = b.toPandas().sort_values(keys).reset_index(drop=True)
    assert len(pa) > 0 and pa.equals(pb)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_events_rolling_mean(spark, request, folder):
    ev = read_table(spark, request.getfixturevalue(folder), "events").dropDuplicates()
    rows = ev.select("event_id", "user_id", "ts", "value")
    args = (["user_id"], ["ts", "event_id"], ["value"], 5)
    same(rolling_mean(rows, *args, date_col="ts"), rolling_mean(rows, *args, date_col="ts", split_rows=1),
         ["user_id", "ts", "event_id"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_team_positions_and_next_dates(spark, request, folder):
    log = game_log(read_table(spark, request.getfixturevalue(folder), "box_score")).select("team", "game_id", "game_date")
    order = ["game_date", "game_id"]
    same(positions(log, ["team"], order, "n"), positions(log, ["team"], order, "n", split_rows=1), ["team", "game_id"])
    same(next_value(log, ["team"], order, "game_date", "nd"),
         next_value(log, ["team"], order, "game_date", "nd", split_rows=1), ["team", "game_id"])
    starts = log.join(game_log(read_table(spark, request.getfixturevalue(folder), "box_score"))
                      .select("team", "game_id", "spID").where(F.col("spID").isNotNull()), ["team", "game_id"])
    same(positions(starts, ["team", "spID"], order, "n"),
         positions(starts, ["team", "spID"], order, "n", split_rows=1), ["team", "spID", "game_id"])
