"""The network, its fitting and scoring, and the model table."""

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout import schemas
from dugout.learn import fit as fitting
from dugout.learn import network
from dugout.plans.training import minibatches, train_test_split
from dugout.session import at_once
from dugout.sources import models as registry

SMALL = [8, 4, 1]


def test_layout_sizes():
    assert network.n_weights(15, schemas.LAYERS) == 182_785
    assert network.n_weights(17, schemas.LAYERS) == 183_809


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    w = network.init(3, SMALL, seed=1)
    x, y = rng.normal(size=(6, 3)), rng.normal(size=6)
    _, g = network.gradient(w, x, y, 3, SMALL, dropout=0.0, rng=rng)
    eps = 1e-6
    for i in rng.choice(len(w), size=12, replace=False):
        up, down = w.copy(), w.copy()
        up[i] += eps
        down[i] -= eps
        num = (np.mean((network.forward(up, x, 3, SMALL) - y) ** 2)
               - np.mean((network.forward(down, x, 3, SMALL) - y) ** 2)) / (2 * eps)
        assert g[i] == pytest.approx(num, rel=1e-4, abs=1e-7)


def test_moments_without_gradient_become_zero():
    opt, flat = network.Adam(3, dtype=np.float32), np.ones(3, np.float32)
    for k in range(3000):
        opt.step(flat, np.array([k == 0, 0.5, 0], np.float32))
        held = np.abs(opt.m[opt.m != 0])
        assert (held >= np.finfo(np.float32).tiny).all()
    assert opt.m[0] == 0 and opt.m[1] == pytest.approx(0.5)


def test_score_matches_numpy(spark):
    w = network.init(2, SMALL, seed=3)
    rows = [(1, 0.5, 0.25), (2, -1.0, 2.0), (3, None, 1.0)]
    df = spark.createDataFrame(rows, "k long, a double, b double")
    got = {r["k"]: r["pred"] for r in fitting.score(df, ["a", "b"], w, 2, SMALL).collect()}
    want = network.forward(w, np.array([[0.5, 0.25], [-1.0, 2.0]]), 2, SMALL)
    assert got[1] == pytest.approx(want[0]) and got[2] == pytest.approx(want[1])
    assert got[3] is None


def learnable(spark, n=1200):
    rng = np.random.default_rng(5)
    x = rng.uniform(size=(n, 3))
    y = 3 * x[:, 0] - 2 * x[:, 1] + 1
    rows = [(i, [float(v) for v in x[i]], float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "game_id long, features array<double>, label double")
    df = train_test_split(df.withColumn("team", F.lit("T")))
    return df.withColumn("key", F.xxhash64("game_id"))


@pytest.mark.parametrize("shard_batches", [64, 10])
def test_fit_beats_the_mean(spark, shard_batches):
    df = learnable(spark)
    layers = [32, 16, 1]
    res = fitting.fit(spark, df, 3, layers, network.init(3, layers, 7), epochs=40, lr=3e-3, dropout=0.0,
                      shard_batches=shard_batches)
    labels = df.where("split = 'test'").select("label").toPandas()["label"]
    baseline = float(((labels - labels.mean()) ** 2).mean())
    assert np.isfinite(res.weights).all()
    assert res.test_mse < 0.2 * baseline
    assert [e for e, _, _ in res.history] == list(range(1, 41))


def test_more_rows_make_longer_shards_not_more(spark, monkeypatch):
    df, layers = learnable(spark), [8, 1]
    batches = df.where("split = 'train'").count() // 32
    start = network.init(3, layers, 7)
    monkeypatch.setattr(fitting, "MAX_SHARDS", 4)
    got = fitting.fit(spark, df, 3, layers, start, epochs=2, shard_batches=1)
    monkeypatch.setattr(fitting, "MAX_SHARDS", 1_000)
    want = fitting.fit(spark, df, 3, layers, start, epochs=2, shard_batches=-(-batches // 4))
    np.testing.assert_allclose(got.weights, want.weights, rtol=1e-6)
    assert got.steps == want.steps == 2 * batches


def test_windows_keep_all_rows_in_order():
    parts = [(np.arange(n)[:, None] + at, np.arange(n) + at) for at, n in ((0, 3), (3, 0), (3, 14), (17, 2))]
    pieces = list(fitting._windows(parts, 4))
    assert [len(y) for _, y in pieces] == [4, 4, 4, 4, 3]
    assert np.concatenate([y for _, y in pieces]).tolist() == np.concatenate([x[:, 0] for x, _ in pieces]).tolist() == list(range(19))


def test_split_is_stable_and_near_share(spark):
    df = spark.range(4000).withColumnRenamed("id", "game_id").withColumn("team", F.lit("T"))
    a = {r["game_id"]: r["split"] for r in train_test_split(df).collect()}
    b = {r["game_id"]: r["split"] for r in train_test_split(df.repartition(7).orderBy(F.rand(1))).collect()}
    assert a == b
    n_test = sum(v == "test" for v in a.values())
    assert abs(n_test - 1000) <= 3 * 4000 ** 0.5 + 1


def test_minibatches_full_batches(spark):
    df = spark.range(1000).withColumnRenamed("id", "game_id").withColumn("team", F.lit("T"))
    b = minibatches(train_test_split(df), size=32, epoch=1).toPandas()
    tr, te = b[b.split == "train"], b[b.split == "test"]
    n_train = 1000 - int((train_test_split(df).where("split = 'test'").count()))
    assert len(tr) == (n_train // 32) * 32 and (tr.groupby("batch").size() == 32).all()
    assert te["batch"].nunique() == -(-len(te) // 32) and te.game_id.is_unique
    other = minibatches(train_test_split(df), size=32, epoch=2).toPandas()
    assert not b.sort_values("game_id")["batch"].equals(other.sort_values("game_id")["batch"])


def test_latest_model_and_save(spark, tmp_path):
    import datetime as dt

    t1, t2 = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    rows = [("att", "a" * 24, t1, ["x"], [1], [0.5, 0.1], None, None),
            ("att", "b" * 24, t2, ["x"], [1], [0.7, 0.2], None, None),
            ("def", "c" * 24, t1, ["x"], [1], [0.1, 0.0], None, None)]
    models = spark.createDataFrame(rows, schemas.MODELS)
    latest = {r["model_name"]: r["file_id"] for r in registry.latest_model(models).collect()}
    assert latest == {"att": "b" * 24, "def": "c" * 24}
    path = str(tmp_path / "models")
    models.write.parquet(path)
    saved = registry.model_save(spark, path, models.where("file_id = '" + "b" * 24 + "'").drop("file_id"))
    ids = [r["file_id"] for r in saved.collect()]
    assert len(ids) == 4 and len(set(ids)) == 4
    loaded = registry.fetch_weights(registry.model_load(saved, name="att").where(F.col("file_id").isin(ids)))
    assert loaded["weights"] == [0.7, 0.2]


def test_independent_jobs_run_side_by_side(spark):
    both = threading.Barrier(2, timeout=60)

    def job(n):
        both.wait()
        return spark.range(n).count()

    assert at_once(spark, lambda: job(3), lambda: job(5)) == [3, 5]
