"""Alerts for finished games whose box score document has not landed in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout import schemas
from dugout.functions import text_key
from dugout.session import fresh_path, tune_plans
from dugout.sources.boxscore import has_box, has_team_info, parsed
from dugout.sources.store import insert_if_absent, read_store
from dugout.streaming import batch_writer, file_stream, run_to_end, table_source

FINISHED = ["Final", "Completed Early"]
ALERT = T.StructType([T.StructField("game_id", T.LongType()), schemas.SCHEDULE["game_date"], schemas.SCHEDULE["home_name"],
                      T.StructField("finished_at", T.TimestampType()), T.StructField("deadline", T.TimestampType())])


def feed_events(schedule: DataFrame, documents: DataFrame) -> DataFrame:
    """Both feeds as one: the time ``at`` of every row, with ``finished`` (time, day and home
    name) for pulls of finished games and ``landed`` (time) for usable documents."""
    ended = F.struct(F.col("pulled_at").alias("finished_at"), "game_date", text_key("home_name").alias("home_name"))
    pulls = schedule.select("game_id", F.col("pulled_at").alias("at"), F.when(F.col("status").isin(FINISHED), ended).alias("finished"))
    usable = F.when(has_team_info() & has_box(), F.col("fetched_at"))
    docs = parsed(documents).select("game_id", F.col("fetched_at").alias("at"), usable.alias("landed"))
    return pulls.unionByName(docs, allowMissingColumns=True)


def _news(events: DataFrame) -> DataFrame:
    """What is known of each game: when it finished first and when its first usable document
    landed. ``at`` is the newest time seen."""
    return events.groupBy("game_id").agg(F.min("finished").alias("finished"), F.min("landed").alias("landed"), F.max("at").alias("at"))


def due_alerts(news: DataFrame, hours: int) -> DataFrame:
    """Finished games without a document up to their deadline, once the feeds are past it."""
    deadline = F.col("finished.finished_at") + F.make_dt_interval(hours=F.lit(hours))
    clock = news.agg(F.max("at")).first()[0]
    late = (deadline < F.lit(clock)) & (F.col("landed").isNull() | (F.col("landed") > deadline))
    return news.where(late).select("game_id", "finished.game_date", "finished.home_name", "finished.finished_at", deadline.alias("deadline"))


def missing_document_alerts(spark: SparkSession, schedule: str, documents: str, out_path: str, checkpoint: str, hours: int = 24) -> DataFrame:
    """Follow the schedule and document feeds and write one alert for each finished game that
    has no usable document ``hours`` after it was first seen as finished.

    Pulls and documents may land months out of order, which a watermark would drop. So every
    micro-batch adds one narrow row for each of its games to ``<out_path>_news``, and alerts
    that are due and not written yet are appended to ``out_path``. A batch repeated after a
    restart replaces its own news and finds its alerts written. Returned are the written
    alerts that still hold: a document that was fetched in time but landed late refutes one.
    """
    tune_plans(spark)
    keep = batch_writer(f"{out_path}_news")

    def follow(batch: DataFrame, batch_id: int) -> None:
        keep(_news(batch), batch_id)
        insert_if_absent(spark, due_alerts(_news(spark.read.parquet(f"{out_path}_news")), hours), out_path, ["game_id"])

    events = feed_events(file_stream(spark, schedule, schemas.SCHEDULE), file_stream(spark, documents, schemas.BOXSCORE_RAW))
    run_to_end(events.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    written = read_store(spark, out_path, ALERT).select("game_id")
    if written.isEmpty():
        return spark.createDataFrame([], ALERT)
    return due_alerts(_news(spark.read.parquet(f"{out_path}_news")), hours).join(written, "game_id", "left_semi")


def missing_document_alerts_job(spark, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "missing_documents")
    return missing_document_alerts(spark, table_source(data_dir, "schedule"), table_source(data_dir, "boxscore_raw"), out, out + "_checkpoint")
