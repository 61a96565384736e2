"""The incremental refresh computes exactly the full refresh's rows for recent games."""

import pytest
from pyspark.sql import functions as F

from dugout.plans import features
from dugout.sources.tables import game_log, read_table


@pytest.mark.parametrize("since", ["2019-06-15", "2023-01-01"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_since_matches_full_recompute(spark, request, folder, since):
    log = game_log(read_table(spark, request.getfixturevalue(folder), "box_score"))
    for job in (features.attack_features, features.defend_features, features.attack_features_strict, features.defend_features_strict):
        full = job(log).where(F.col("game_date") >= F.lit(since).cast("date"))
        part = job(log, since=since)
        a = full.toPandas().sort_values(["team", "game_id"]).reset_index(drop=True)
        b = part.toPandas().sort_values(["team", "game_id"]).reset_index(drop=True)
        assert len(a) > 0 and a.equals(b)
