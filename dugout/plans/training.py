"""Weekly training of the runs-scored ("att") and runs-allowed ("def") regressors.

Preparation: feature rows before a cutoff, complete rows only, the sequential
5th-95th percentile outlier filter (label last), min-max scaling with the ranges saved
beside the weights, and a seeded hash split into about 75% training and 25% held out.
The network (dense 512, 256, 128, 64, 32, one linear output; dropout 0.2; Adam at
1e-4; batch 32) continues from the newest stored version of its name.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout import schemas
from dugout.learn import fit as fitting
from dugout.learn import network
from dugout.operators.aggregates import describe, label_correlation
from dugout.operators.filters import cutoff_filter, drop_incomplete, outlier_filter
from dugout.operators.scaling import column_ranges, minmax_scale, scale_with
from dugout.session import at_once, fresh_path
from dugout.sources.models import fetch_weights, latest_model, model_save
from dugout.sources.tables import read_table

SEED = 123456
TEST_SHARE = 0.25
CUTOFF = "2023-01-01"
EPOCHS = 50
BATCH = 32
KEY = ["team", "game_id"]

KINDS = {
    "att": (schemas.ATTACK_FEATURES, schemas.ATTACK_LABEL, "attack"),
    "def": (schemas.DEFEND_FEATURES, schemas.DEFEND_LABEL, "defend"),
}


# ---------------------------------------------------------------------------
# Splits and batches


def row_hash(keys: Sequence[str], *salt) -> F.Column:
    return F.xxhash64(*[F.lit(s) for s in salt], *[F.col(k) for k in keys])


def train_test_split(df: DataFrame, keys: Sequence[str] = KEY, test: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Add ``split``: 'test' for about ``test`` of the rows, chosen by a seeded hash of
    the key, so any input order or partitioning gives the same assignment."""
    u = F.pmod(row_hash(keys, seed), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return df.withColumn("split", F.when(u < test, "test").otherwise("train"))


def minibatches(df: DataFrame, keys: Sequence[str] = KEY, size: int = BATCH, epoch: int = 1, seed: int = SEED) -> DataFrame:
    """Number shuffled rows into batches of ``size`` per split and epoch.

    Training rows fill ``floor(n / size)`` full batches and the remainder sits out;
    held-out rows fill ``ceil(n / size)`` batches. The order is that of a hash of (seed,
    epoch, key), so it is the same on any cluster.
    """
    hashed = df.withColumn("_h", row_hash(keys, seed, epoch))
    return fitting.number_batches(hashed, "_h", size, keys).drop("_h")


# ---------------------------------------------------------------------------
# Preparation


def training_rows(features: DataFrame, feature_cols: Sequence[str], label: str, cutoff=CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Complete rows before ``cutoff``, and those left without outliers (label last)."""
    cols = [*feature_cols, label]
    rows = drop_incomplete(cutoff_filter(features, "game_date", cutoff), [*KEY, *cols])
    return rows, outlier_filter(rows, cols)


def profile_stages(rows: DataFrame, kept: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Statistics and label correlation of each column, 'before' and 'after' outliers go."""
    def profile(stage: str, df: DataFrame) -> DataFrame:
        return describe(df, cols).join(label_correlation(df, cols, label), "column").select(F.lit(stage).alias("stage"), "*")

    stages = at_once(rows.sparkSession, partial(profile, "before", rows), partial(profile, "after", kept))
    return stages[0].unionByName(stages[1])


def prepare(features: DataFrame, feature_cols: Sequence[str], label: str, cutoff=CUTOFF, show_profile: bool = False):
    """Rows before ``cutoff`` without NULLs, outlier-filtered (label last) and scaled.

    Returns the scaled rows with ``split`` and the ranges (mins, maxs) used.
    """
    rows, kept = training_rows(features, feature_cols, label, cutoff)
    if show_profile:
        table = profile_stages(rows, kept, [*feature_cols, label], label).toPandas()
        print("training rows before and after outlier removal:", table.to_string(), sep="\n")
    mins, maxs = column_ranges(kept, feature_cols)
    scaled = scale_with(kept, feature_cols, mins, maxs, constant=0.0)
    return train_test_split(scaled), mins, maxs


def as_training_rows(df: DataFrame, feature_cols: Sequence[str], label: str) -> DataFrame:
    return df.select(
        F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("features"),
        F.col(label).cast("double").alias("label"),
        "split",
        row_hash(KEY, SEED).alias("key"),
    )


def start_weights(models: DataFrame | None, name: str, inputs: Sequence[str], seed: int = SEED):
    """Newest stored weights of ``name`` when they were fitted to the same inputs and
    layers, else fresh ones."""
    if models is not None:
        chosen = fetch_weights(latest_model(models, name))
        if chosen is not None and list(chosen["features"]) == list(inputs) and list(chosen["layers"]) == list(schemas.LAYERS):
            return np.asarray(chosen["weights"], dtype=np.float64), chosen["file_id"]
    return network.init(len(inputs), schemas.LAYERS, seed), None


def train(spark: SparkSession, name: str, features: DataFrame, models: DataFrame | None, models_path: str | None,
          *, cutoff=CUTOFF, epochs: int = EPOCHS, history_path: str | None = None, saved_at=None):
    """Prepare, fit from the newest version of ``name`` and append the new version.

    Returns (version row with prepared_rows, train_rows, test_rows, test_mse; the
    per-epoch loss table).
    """
    feature_cols, label, _ = KINDS[name]
    scaled, mins, maxs = prepare(features, feature_cols, label, cutoff, show_profile=True)
    prepared_rows = scaled.count()
    start, _ = start_weights(models, name, feature_cols)
    res = fitting.fit(spark, as_training_rows(scaled, feature_cols, label), len(feature_cols), schemas.LAYERS,
                      start, epochs=epochs, batch=BATCH)
    saved_at = saved_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    version = spark.createDataFrame(
        [(name, saved_at, list(feature_cols), list(schemas.LAYERS), res.weights.tolist(), mins, maxs)],
        "model_name string, inserted_time timestamp_ntz, features array<string>, layers array<int>, "
        "weights array<double>, mins array<double>, maxs array<double>",
    )
    if models_path is not None:
        table = model_save(spark, models_path, version)
        version = latest_model(table, name).where(F.col("inserted_time") == F.lit(saved_at).cast("timestamp_ntz"))
    else:
        from dugout.sources.models import new_file_id

        version = version.withColumn("file_id", F.lit(new_file_id()))
    history = spark.createDataFrame(
        [(e, float(tl), float(vl)) for e, tl, vl in res.history], "epoch int, train_loss double, val_loss double"
    )
    if history_path is not None:
        history.write.mode("errorifexists").parquet(history_path)
    out = version.select(
        *[F.col(f.name) for f in schemas.MODELS.fields],
        F.lit(prepared_rows).cast("bigint").alias("prepared_rows"),
        F.lit(res.train_rows).cast("bigint").alias("train_rows"),
        F.lit(res.test_rows).cast("bigint").alias("test_rows"),
        F.lit(res.test_mse).cast("double").alias("test_mse"),
    )
    return out, history


# ---------------------------------------------------------------------------
# Jobs over a table folder


def _models_copy(spark, data_dir: str) -> tuple[DataFrame, str]:
    path = fresh_path(spark, "models")
    read_table(spark, data_dir, "models").write.parquet(path)
    return spark.read.schema(schemas.MODELS).parquet(path), path


def train_job(spark, data_dir: str, name: str, epochs: int = EPOCHS):
    from dugout.plans.features import refresh_store

    _, _, kind = KINDS[name]
    features = refresh_store(spark, data_dir, kind)
    models, path = _models_copy(spark, data_dir)
    return train(spark, name, features, models, path, epochs=epochs, history_path=fresh_path(spark, f"loss_{name}"))


def train_attack(spark, data_dir: str) -> DataFrame:
    return train_job(spark, data_dir, "att")[0]


def train_defend(spark, data_dir: str) -> DataFrame:
    return train_job(spark, data_dir, "def")[0]


def loss_history(spark, data_dir: str) -> DataFrame:
    return train_job(spark, data_dir, "att")[1]


def training_profile(spark, data_dir: str) -> DataFrame:
    """Both models' training rows in figures, before and after outlier removal."""
    from dugout.plans.features import refresh_store

    out = []
    for name, (feature_cols, label, kind) in KINDS.items():
        rows, kept = training_rows(refresh_store(spark, data_dir, kind), feature_cols, label)
        out.append(profile_stages(rows, kept, [*feature_cols, label], label).select(F.lit(name).alias("model"), "*"))
    return out[0].unionByName(out[1])


def _scaled_store(spark, data_dir: str, name: str = "att") -> DataFrame:
    feature_cols, label, kind = KINDS[name]
    store = read_table(spark, data_dir, f"{kind}_store")
    return minmax_scale(store, feature_cols)


def train_test_split_job(spark, data_dir: str) -> DataFrame:
    return train_test_split(read_table(spark, data_dir, "attack_store")).select("team", "game_id", "split")


def minibatches_job(spark, data_dir: str, epoch: int = 1) -> DataFrame:
    split = train_test_split(read_table(spark, data_dir, "attack_store")).select("team", "game_id", "split")
    return minibatches(split, epoch=epoch).select("team", "game_id", "split", "batch")


def mlp_fit(spark, data_dir: str, epochs: int = EPOCHS) -> DataFrame:
    """Fit the runs-scored network from fresh weights on the scaled attack store."""
    feature_cols, label, _ = KINDS["att"]
    rows = train_test_split(drop_incomplete(_scaled_store(spark, data_dir), feature_cols + [label]))
    res = fitting.fit(spark, as_training_rows(rows, feature_cols, label), len(feature_cols), schemas.LAYERS,
                      network.init(len(feature_cols), schemas.LAYERS, SEED), epochs=epochs)
    mean_train = rows.where(F.col("split") == "train").agg(F.avg(label)).first()[0]
    baseline = rows.where(F.col("split") == "test").agg(
        F.avg(F.pow(F.col(label) - F.lit(mean_train), 2))).first()[0]
    return spark.createDataFrame(
        [(len(res.weights), res.train_rows, res.test_rows, res.test_mse, baseline)],
        "n_weights bigint, train_rows bigint, test_rows bigint, test_mse double, baseline_mse double",
    )


def warm_start(spark, data_dir: str, name: str = "att") -> DataFrame:
    """One epoch from the newest stored weights of ``name`` with a fresh optimiser."""
    feature_cols, label, _ = KINDS["att"]
    models = read_table(spark, data_dir, "models")
    start, start_id = start_weights(models, name, feature_cols)
    rows = train_test_split(drop_incomplete(_scaled_store(spark, data_dir), feature_cols + [label]))
    res = fitting.fit(spark, as_training_rows(rows, feature_cols, label), len(feature_cols), schemas.LAYERS,
                      start, epochs=1)
    diff = np.abs(res.weights - start)
    return spark.createDataFrame(
        [(start_id, res.steps, len(res.weights), float(diff.max()), int((diff > 0).sum()))],
        "start_file_id string, steps bigint, n_weights bigint, max_change double, changed bigint",
    )


def mlp_predict(spark, data_dir: str) -> DataFrame:
    """Score the scaled attack store with the newest stored runs-scored network."""
    feature_cols, _, _ = KINDS["att"]
    chosen = fetch_weights(latest_model(read_table(spark, data_dir, "models"), "att"))
    scaled = _scaled_store(spark, data_dir)
    inputs = chosen["features"] or feature_cols
    out = fitting.score(scaled, inputs, np.asarray(chosen["weights"]), len(inputs), chosen["layers"], "pred_score")
    return out.select("team", "game_id", "pred_score")

