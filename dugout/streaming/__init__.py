"""Structured Streaming versions of the landing and feature jobs.

The schedule stream keeps each game's newest pull in a streaming aggregation and writes
the changed keys of every micro-batch to a folder named by the batch id; readers take,
per key, the row of the latest batch. The other streams append to keyed stores the rows
that these lack. Either way a batch replayed after a restart adds nothing, and the
checkpoint lets a query resume where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout import schemas
from dugout.session import fresh_path, tune_plans
from dugout.sources import boxscore
from dugout.sources.store import insert_if_absent, path_exists, read_store
from dugout.sources.tables import earliest_per_key, latest_per_key

BATCH = "batch"


def batch_writer(out_path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink: each micro-batch overwrites ``<out_path>/batch=<id>``."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_path}/{BATCH}={batch_id}")

    return write


def current_rows(spark: SparkSession, out_path: str, keys: Sequence[str], schema) -> DataFrame:
    """Per key, the row of the latest batch written under ``out_path``."""
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(out_path)
    return latest_per_key(rows, keys, [BATCH]).select(*schema.fieldNames())


def file_stream(spark: SparkSession, source: str, schema) -> DataFrame:
    """Stream the Parquet files that land in ``source``, a folder or a pattern of paths."""
    return spark.readStream.schema(schema).parquet(source)


def table_source(data_dir: str, name: str) -> str:
    """A table as a stream source. A stream needs a folder or a pattern, and this pattern
    matches the table both as one file and as a folder of part files."""
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Schedule state


SCHEDULE_STATE = ["game_id", "game_date", "game_type", "status", "home_score", "away_score", "pulled_at"]


def schedule_state_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str) -> DataFrame:
    """Upsert schedule pulls by ``game_id``: the newest pull wins; a late-arriving
    older pull never replaces it. Processes what is available, then stops."""
    tune_plans(spark)
    pulls = file_stream(spark, source, schemas.SCHEDULE)
    state = pulls.groupBy("game_id").agg(
        F.max_by(F.struct(*SCHEDULE_STATE), F.col("pulled_at")).alias("s")
    ).select("s.*")
    q = (state.writeStream.outputMode("update").foreachBatch(batch_writer(out_path))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)
    return current_rows(spark, out_path, ["game_id"], pulls.select(*SCHEDULE_STATE).schema)


# ---------------------------------------------------------------------------
# Box score documents


def boxscore_stream_ingest(spark: SparkSession, source: str, out_path: str, checkpoint: str) -> DataFrame:
    """Land valid documents as they stream in, each fetch once, and return one per game:
    the earliest fetch, even when it arrives after a later one.

    Every micro-batch appends the fetches that the landing table lacks, so nothing is kept
    in streaming state and a replayed batch adds nothing. Invalid documents go to a
    quarantine table beside it in the same way.
    """
    tune_plans(spark)
    fetch = ["game_id", "fetched_at"]

    def land(batch: DataFrame, batch_id: int) -> None:
        valid = boxscore.landable(batch).withColumn("home_name", boxscore.text_key("home_name"))
        # A small batch reads the keys of those files only that may hold its own.
        insert_if_absent(spark, valid, out_path, fetch, filtered=True)
        insert_if_absent(spark, boxscore.unlandable(batch), out_path + "_quarantine", fetch, filtered=True)

    query = (file_stream(spark, source, schemas.BOXSCORE_RAW).writeStream.foreachBatch(land)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    landed = T.StructType([schemas.BOXSCORE_RAW[c] for c in boxscore.LANDED_COLUMNS])
    return earliest_per_key(read_store(spark, out_path, landed), ["game_id"], ["fetched_at"])


# ---------------------------------------------------------------------------
# Attack features


def attack_features_stream(spark: SparkSession, source: str, store_path: str, log_path: str, checkpoint: str) -> DataFrame:
    """Keep the attack store current as game-log rows stream in.

    Every micro-batch is appended to the game-log table; for the teams it touches,
    features are recomputed from the batch's earliest game date on (a late load can
    only change windows of games after it) and the rows whose key the store lacks are
    appended (stored rows are never updated).
    """
    from dugout.plans.features import attack_features
    from dugout.sources.tables import game_log

    tune_plans(spark)
    rows = file_stream(spark, source, schemas.BOX_SCORE)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/{BATCH}={batch_id}")
        log = spark.read.schema(schemas.BOX_SCORE).parquet(log_path).select(*schemas.BOX_SCORE.fieldNames())
        teams = batch.select("team").distinct()
        since = batch.agg(F.min("game_date")).first()[0]
        if since is None:
            return
        touched = game_log(log.join(teams, "team", "left_semi"))
        new = attack_features(touched, since=since).select(*[F.col(f.name).cast(f.dataType) for f in schemas.ATTACK_STORE.fields])
        insert_if_absent(spark, new, store_path, ["team", "game_id"])

    q = (rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.schema(schemas.ATTACK_STORE).parquet(store_path)


# ---------------------------------------------------------------------------
# Jobs over a table folder


def schedule_state_stream_job(spark, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "schedule_state")
    return schedule_state_stream(spark, table_source(data_dir, "schedule"), out, out + "_checkpoint")


def boxscore_stream_ingest_job(spark, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "boxscore_stream")
    return boxscore_stream_ingest(spark, table_source(data_dir, "boxscore_raw"), out, out + "_checkpoint")


def attack_features_stream_job(spark, data_dir: str) -> DataFrame:
    from dugout.sources.store import seed_store
    from dugout.sources.tables import read_table

    store = fresh_path(spark, "attack_store_stream")
    seed_store(spark, read_table(spark, data_dir, "attack_store"), store)
    return attack_features_stream(spark, table_source(data_dir, "box_score"), store, store + "_log", store + "_checkpoint")
