"""Drift, profiles, version backtests and the two-run refresh against pandas and NumPy."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from dugout import schemas
from dugout.plans import features, training
from tests.oracle import assert_same, duck, query_sql

CUT = pd.Timestamp("2023-01-01")


def kept_rows(rows, cols):
    for c in cols:
        low, high = rows[c].quantile([0.05, 0.95])
        rows = rows[rows[c].between(low - 1.5 * (high - low), high + 1.5 * (high - low))]
    return rows


@pytest.fixture(scope="module")
def attack(sf001):
    return duck(sf001, query_sql("attack_feature_refresh"))


@pytest.mark.parametrize("since", ["2017-05-10", "2023-01-01", "2030-01-01"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refresh_in_two_runs_equals_the_full_one(spark, request, tmp_path, folder, since):
    data_dir, store = request.getfixturevalue(folder), str(tmp_path / "store")
    first = features.attack_feature_refresh_since(spark, data_dir, since, store)
    assert_same(first.drop("origin"), duck(data_dir, query_sql("attack_feature_refresh")), ["team", "game_id"])
    rows = first.toPandas()
    new = rows[rows.origin != "stored"]
    assert ((pd.to_datetime(new.game_date) >= since) == (new.origin == "since")).all()
    assert features.attack_feature_refresh_since(spark, data_dir, since, store).count() == len(rows)


def test_training_profile(spark, sf001, attack):
    got = training.training_profile(spark, sf001).toPandas().set_index(["model", "stage", "column"])
    assert len(got) == 2 * (16 + 18)
    cols = [*schemas.ATTACK_FEATURES, "runs_y"]
    before = attack[pd.to_datetime(attack.game_date) < CUT]
    for stage, rows in (("before", before), ("after", kept_rows(before, cols))):
        for c in cols:
            want = [len(rows), rows[c].mean(), rows[c].std(), rows[c].min(), *rows[c].quantile([0.25, 0.5, 0.75]), rows[c].max(),
                    rows[c].corr(rows["runs_y"])]
            np.testing.assert_allclose(got.loc[("att", stage, c)].astype(float), want, rtol=1e-7, atol=1e-9)
