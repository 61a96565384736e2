"""Dropping lines that many documents share, such as menus, notices and footers.

Lines are compared by a normalised key: white space at both ends removed, letters A to Z in
lower case. Every document sends the distinct hashes of its keys, so a line that a third of
all documents hold is summed up before the shuffle. The hashes found often enough are
written as a table; lines are matched with it by position, and each text is put together
again from the positions that are left.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.session import fresh_path

SPACES = " \t\n\x0b\x0c\r"
# A row is known by two hashes of its id and text.
ROW = ["_row_1", "_row_2"]


def _line_hashes(text: Column, min_length: int) -> Column:
    """For each line the hash of its key, null for a key that is too short."""

    def hashed(line: Column) -> Column:
        key = F.translate(F.btrim(line, F.lit(SPACES)), ascii_uppercase, ascii_lowercase)
        return F.when(F.length(key) >= min_length, F.md5(key))

    return F.transform(F.split(text, "\n", -1), hashed)


def _common_lines(texts: DataFrame, documents: int, min_length: int) -> DataFrame:
    """The hashes of the keys found in ``documents`` rows or more, as a written table."""
    own = F.array_distinct(_line_hashes(F.col("_text"), min_length))
    counts = texts.select(F.explode(own).alias("_line")).where("_line is not null").groupBy("_line").count()
    path = fresh_path(texts.sparkSession, "common_lines")
    counts.where(F.col("count") >= documents).select("_line").write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def without_shared_lines(docs: DataFrame, *, documents: int = 10, min_length: int = 1, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``n_lines``, ``n_dropped`` and
    ``kept``, its text without the lines whose key at least ``documents`` rows hold.

    Keys shorter than ``min_length`` characters, such as those of blank lines, always stay.
    A null text counts as one empty line, and ``kept`` is then empty. Every row counts as a
    document, also one that repeats another. Other columns may have any name.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"), F.col(id_col).alias("_id"))
    rows = rows.select("row", "_text", F.xxhash64("_id", "_text").alias(ROW[0]), F.xxhash64(F.lit(1), "_text", "_id").alias(ROW[1]))
    common = _common_lines(rows, documents, min_length)
    placed = rows.select(*ROW, F.posexplode(_line_hashes(F.col("_text"), min_length)).alias("_at", "_line"))
    # Between two plain shuffles Spark splits the rows of a very common line by itself.
    dropped = (placed.where("_line is not null").join(common, "_line", "left_semi")
               .groupBy(*ROW).agg(F.collect_set("_at").alias("_dropped")))
    # Lines come out of a generator, so that the text is split once and not for every line.
    lines = F.inline(F.array(F.struct(F.split("_text", "\n", -1).alias("_lines"))))
    joined = rows.join(dropped, ROW, "left").select("row", "_text", "_dropped", lines)
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    kept = F.array_join(F.transform(left, lambda at: F.get("_lines", at)), "\n")
    return joined.select("row", F.size("_lines").cast("long").alias("n_lines"),
                         F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long").alias("n_dropped"),
                         F.when(F.col("_dropped").isNull(), F.col("_text")).otherwise(kept).alias("kept"))


def drop_shared_lines(docs: DataFrame, *, documents: int = 10, min_length: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` with the shared lines taken out of the text and nothing else changed (see
    :func:`without_shared_lines`). A null text stays null."""
    found = without_shared_lines(docs, documents=documents, min_length=min_length, id_col=id_col, text_col=text_col)
    text = F.when(F.col(f"row.`{text_col}`").isNotNull(), F.col("kept"))
    return found.select(F.col("row").withField(f"`{text_col}`", text).alias("row")).select("row.*")


def shared_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Take the lines that ten or more documents share out of all documents."""
    found = without_shared_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
