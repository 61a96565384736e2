"""Secret scans that link the parts of a credential, in DataFrame operations only.

Some secrets are plain by themselves: an assignment to a name such as ``password``, an
access key id, a long hexadecimal string. Others are too weak alone: a random-looking
string, a user name, an address. A weak part is reported only if a part that completes it
begins within the same scope, which an interval join over cells of text decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.session import shared_dir

# Kind: pattern, the part it plays, and the group whose length counts with its least length.
STRONG = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "secret", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", "identity", 0, 20),
    "hex": (r"[0-9a-f]{24,}", "secret", 0, 24),
}
WEAK = {
    "blob": (r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/]*[A-Z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", "secret", 0, 40),
    "user": (r"""(?i:user(?:name)?|login|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", "identity", 1, 3),
    "endpoint": (r"""https?://[^\s"'<>]+""", "endpoint", 0, 10),
}
# The part that completes each weak one.
COMPLETED_BY = {"secret": "identity", "identity": "secret", "endpoint": "secret"}
SCOPE = 200
# Characters that redaction handles at once.
BLOCK = 1 << 15


def _hits(text: Column, kind: str, pattern: str, role: str, group: int, least: int) -> Column:
    """The matches of one kind, each with the length of the text between it and the last."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.transform(F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("hit"), values.alias("value")),
                        lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.length(x["hit"]).alias("hit"),
                                           F.length(x["value"]).alias("value")))
    return F.struct(F.lit(kind).alias("kind"), F.lit(role).alias("role"), F.lit(least).alias("least"), parts.alias("parts"))


def find_parts(texts: DataFrame, key: list[str], text_col: str) -> DataFrame:
    """Every part of a credential: ``key``, ``kind``, ``role``, ``start`` and ``end`` (in
    code points, end exclusive). Rows with an equal key have to have equal texts and count once."""
    kinds = STRONG | WEAK
    text = F.col(text_col)
    suspect = reduce(Column.__or__, [text.rlike(pattern) for pattern, *_ in kinds.values()])
    found = (texts.where(suspect)
             .select(*key, F.array(*[_hits(text, k, *spec) for k, spec in kinds.items()]).alias("_all")).dropDuplicates(key)
             .select(*key, F.explode("_all").alias("_k"))
             .select(*key, "_k.kind", "_k.role", "_k.least", F.posexplode("_k.parts").alias("_n", "_p")))
    before = Window.partitionBy(*key, "kind").orderBy("_n")
    end = F.sum(F.col("_p.gap") + F.col("_p.hit")).over(before)
    return (found.withColumn("end", end).where(F.col("_p.value") >= F.col("least"))
            .select(*key, "kind", "role", (F.col("end") - F.col("_p.hit")).alias("start"), "end"))


def link_parts(parts: DataFrame, key: list[str], scope: int = SCOPE) -> DataFrame:
    """The weak parts that a completing part joins: one that begins at most ``scope``
    characters before or after.

    Parts are first summed up by cells of ``scope`` characters, keeping the first and last
    start of each role. A weak part meets only its own cell and the two beside it, so the
    rows grow with the number of parts and not with the pairs among them.
    """
    cell = F.floor(F.col("start") / scope)
    cells = parts.groupBy(*key, cell.alias("cell"), "role").agg(F.min("start").alias("_first"), F.max("start").alias("_last"))
    wanted = F.create_map(*[F.lit(x) for pair in COMPLETED_BY.items() for x in pair])
    weak = (parts.where(F.col("kind").isin(*WEAK)).withColumn("_start", F.col("start"))
            .select(*key, "kind", "start", "end", wanted[F.col("role")].alias("role"),
                    F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell")))
    near = (F.col("_first") <= F.col("start") + scope) & (F.col("_last") >= F.col("start") - scope)
    return weak.join(cells, [*key, "cell", "role"]).where(near).select(*key, "kind", "start", "end").distinct()


KEY = ["_key", "_more"]


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A row is known by two hashes of its id and text, so null and repeated ids do no harm."""
    return docs.withColumns({"_key": F.xxhash64(id_col, F.coalesce(text_col, F.lit(""))),
                             "_more": F.xxhash64(F.lit(1), F.coalesce(text_col, F.lit("")), id_col)})


def _spans(keyed: DataFrame, text_col: str, scope: int) -> DataFrame:
    """The strong and linked spans (structs of start, rank, kind, end) of rows that have any."""
    shared_dir(keyed.sparkSession)
    parts = find_parts(keyed, KEY, text_col).checkpoint()
    strong = parts.where(F.col("kind").isin(*STRONG)).select(*KEY, "kind", "start", "end")
    rank = F.array_position(F.array(*map(F.lit, STRONG | WEAK)), F.col("kind"))
    spans = F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end")))
    return strong.unionByName(link_parts(parts, KEY, scope)).groupBy(*KEY).agg(spans.alias("found"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """``id_col``, the number of strong spans of each kind (``n_assign``, ``n_access``,
    ``n_hex``) and two lists of structs (start, rank, kind, end) in order: ``base`` (strong
    spans) and ``found`` (with linked weak ones). One row for each row of ``docs``.

    A null text has no secrets. Rows with the same id and text get the same result.
    """
    keyed = _keyed(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_id", "_text")
    none = F.array().cast("array<struct<start:bigint,rank:bigint,kind:string,end:bigint>>")
    joined = (keyed.select("_id", *KEY).join(_spans(keyed, "_text", scope), KEY, "left")
              .withColumn("found", F.coalesce("found", none))
              .withColumn("base", F.filter("found", lambda s: s["kind"].isin(*STRONG))))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in STRONG]
    return joined.select(F.col("_id").alias(id_col), *counts, "base", "found")


def written(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span of the text replaced by ``mask``; nothing else changes.
    Overlapping spans are masked as one, and a null text stays null. Other columns may have
    any name."""
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    keyed = _keyed(rows, "_id", "_text")
    found = _spans(keyed.select(*KEY, "_text"), "_text", SCOPE)
    text = F.col("_text")

    def masked(block: Column, number: Column) -> Column:
        first = number.cast("long") * BLOCK
        own = F.filter("found", lambda s: (s["end"] > first) & (s["start"] < first + BLOCK))

        # A span that began in an earlier block has its mask there.
        def step(done: Column, span: Column) -> Column:
            begins = span["start"] >= first + done["at"]
            kept = block.substr((done["at"] + 1).cast("int"), (span["start"] - first - done["at"]).cast("int"))
            return F.struct(F.when(begins, F.concat(done["text"], kept, F.lit(mask))).otherwise(done["text"]).alias("text"),
                            F.greatest(done["at"], span["end"] - first).alias("at"))

        start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
        return F.aggregate(own, start, step, lambda done: F.concat(
            done["text"], block.substr((done["at"] + 1).cast("int"), F.lit(BLOCK))))

    # Block by block, so that a long text with many spans is not copied for each of them.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    clean = F.array_join(F.transform(blocks, masked), "")
    redacted = F.when(F.col("found").isNull(), text).otherwise(clean)
    return keyed.join(found, KEY, "left").select(F.col("_row").withField(text_col, redacted).alias("_row")).select("_row.*")


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every document for secrets."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(written("base"), 256).alias("base_sha256"),
                        written("found").alias("spans"))
