"""The daily chain: game log, feature stores, predictions. Every step only appends, and takes
what is stored already as done, so a run that stopped anywhere is finished by running again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout import schemas
from dugout.plans.features import refresh_store
from dugout.plans.matchups import PREDICT_DAY, PREDICTION_COLUMNS, newest_versions, predict, prediction_sink, slate
from dugout.session import fresh_path
from dugout.sources.boxscore import flatten
from dugout.sources.store import path_exists, read_store, seed_store
from dugout.sources.tables import game_log, read_table

KEY = ["team", "game_id"]


def log_changes(log: DataFrame, documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` (a flattened log) that ``log`` lacks ('added'), and those that
    are newer than its row and differ in any other column ('replaced'), marked by ``origin``.
    Rows without a team or date are left out."""
    others = [c for c in documents.columns if c not in (*KEY, "loaded_at")]
    new = documents.where("team != '' and game_date is not null")
    old = log.select(*KEY, F.col("loaded_at").alias("_at"), F.struct(*others).alias("_old"))
    joined = new.join(old, KEY, "left")
    newer = (F.col("loaded_at") > F.col("_at")) & ~F.struct(*others).eqNullSafe(F.col("_old"))
    origin = F.when(F.col("_at").isNull(), "added").when(newer, "replaced")
    return joined.withColumn("origin", origin).where("origin is not null").select(*documents.columns, "origin")


def refresh_game_log(spark, documents: DataFrame, log_path: str) -> DataFrame:
    """Append to the game log what landed documents add to or correct in it, keeping earlier
    loads. Returns the log's newest row for each team and game with its ``origin``: 'log',
    'added' or 'replaced'. A second run appends nothing."""
    log = game_log(spark.read.schema(schemas.BOX_SCORE).parquet(log_path))
    fed = fresh_path(spark, "fed_log")
    flatten(documents).write.parquet(fed)
    found = log_changes(log, spark.read.schema(schemas.BOX_SCORE).parquet(fed))
    path = fresh_path(spark, "log_changes")
    found.write.parquet(path)
    changes = spark.read.schema(found.schema).parquet(path)
    changes.drop("origin").write.mode("append").parquet(log_path)
    now = game_log(spark.read.schema(schemas.BOX_SCORE).parquet(log_path))
    return now.join(changes.select(*KEY, "origin"), KEY, "left").select(*schemas.BOX_SCORE.names, F.coalesce("origin", F.lit("log")).alias("origin"))


def game_log_refresh_job(spark, data_dir: str, log_path: str | None = None) -> DataFrame:
    log_path = log_path or fresh_path(spark, "game_log")
    if not path_exists(spark, log_path):
        seed_store(spark, read_table(spark, data_dir, "box_score"), log_path)
    return refresh_game_log(spark, read_table(spark, data_dir, "boxscore_raw"), log_path)


def daily_run(spark, data_dir: str, start=PREDICT_DAY, end=None, folder: str | None = None) -> DataFrame:
    """Bring the game log and both feature stores below ``folder`` up to date, store the
    predictions for ``start`` to ``end``, and report per stage how many keys were stored
    ``before``, ``added``, ``replaced`` and stored ``after``.

    A new folder starts from copies of the landed tables. A missing model stops the run before
    anything is written.
    """
    schedule, raw, models = [read_table(spark, data_dir, t) for t in ("schedule", "boxscore_raw", "models")]
    versions = newest_versions(models)
    folder = folder or fresh_path(spark, "daily")
    log_path, stores, predictions = f"{folder}/box_score", {k: f"{folder}/{k}_store" for k in ("attack", "defend")}, f"{folder}/predictions"
    for path in (log_path, *stores.values()):
        if not path_exists(spark, path):
            seed_store(spark, read_table(spark, data_dir, path.rsplit("/", 1)[1]), path)
    counts = {r["origin"]: r["count"] for r in refresh_game_log(spark, raw, log_path).groupBy("origin").count().collect()}
    added, replaced = counts.get("added", 0), counts.get("replaced", 0)
    report = [("log", 1, sum(counts.values()) - added, added, replaced)]

    log_copy = fresh_path(spark, "game_log")
    game_log(spark.read.schema(schemas.BOX_SCORE).parquet(log_path)).write.parquet(log_copy)
    log, features = spark.read.schema(schemas.BOX_SCORE).parquet(log_copy), {}
    for position, (kind, path) in enumerate(stores.items(), 2):
        before = spark.read.parquet(path).select(*KEY).distinct().count()
        features[kind] = refresh_store(spark, data_dir, kind, store_path=path, log=log)
        report.append((kind, position, before, features[kind].select(*KEY).distinct().count() - before, 0))

    results = predict(slate(schedule, raw, start, end or start).checkpoint(), features["attack"], features["defend"], versions)
    before = read_store(spark, predictions, results.schema).count()
    after = prediction_sink(spark, results, predictions).select(*PREDICTION_COLUMNS).count()
    report.append(("predictions", 4, before, after - before, 0))
    return spark.createDataFrame([(*r, r[2] + r[3]) for r in report],
                                 "stage string, position int, before bigint, added bigint, replaced bigint, after bigint")
