"""Near-duplicate documents by HyperMinHash signatures and exact confirmation.

A document is the set of its word shingles. The signature splits the hash space into
buckets and keeps of each bucket's smallest hash only the number of leading zeros and the
four bits that follow: one byte a bucket. Documents that agree in all bytes of a band are
candidates; the share of equal bytes, less what equal bytes happen by chance, estimates
their similarity. In each band's bucket one document is compared with all others; those
that do not resemble it closely go on among themselves, until none is left. Loose groups of likely candidates are then compared on full sets.

No step lists all pairs of a group. Equal sets become one before anything else. A loose
group is compared in blocks of bounded size that share a few pivots, which joins most of a
large group at once; only documents outside the group's main part then meet every block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.components import components, with_least
from dugout.llm.spans import BYTE_VALUES, LOWER, SPACE, SpanHash, TextSlice, mix, slices
from dugout.session import fresh_path

BANDS, ROWS = 32, 6
BUCKETS = BANDS * ROWS
LOOSE = 0.5
# By how much an estimate may be off, with a wide margin.
MARGIN = 0.1
BLOCK_DOCS, BLOCK_SHINGLES, PIVOTS = 1024, 1 << 20, 16
SALTS = 64
_BUCKET_SALT = mix(np.arange(1, BUCKETS + 1, dtype=np.uint64))


def shingles(part: TextSlice, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. Letters A to Z count as small ones.
    A text with fewer words than a shingle is one shingle; one without words has none."""
    data = LOWER[part.bytes]
    starts, ends = part.runs(~SPACE[data])
    hashed = SpanHash(BYTE_VALUES[data])(starts, ends)
    cuts = np.searchsorted(part.row_of(starts), np.arange(part.rows + 1))
    joined = np.zeros(max(0, len(hashed) - words + 1), np.uint64)
    for k in range(words):
        joined = mix(joined + hashed[k: k + len(joined)] + np.uint64(1))
    found = []
    for a, b in zip(cuts, cuts[1:]):
        if b - a >= words or b == a:
            found.append(np.unique(joined[a: max(a, b - words + 1)]))
        else:
            one = np.zeros(1, np.uint64)
            for k in range(a, b):
                one = mix(one + hashed[k] + np.uint64(1))
            found.append(mix(one + np.uint64(b - a)))
    return found


def compress(values: np.ndarray) -> np.ndarray:
    """One byte for each 32-bit minimum: leading zeros (15 at most) and four bits after."""
    values = values | np.uint64(1)
    top = np.log2(values.astype(np.float64)).astype(np.uint64)
    return (np.minimum(31 - top, 15) * 16 + (((values << np.uint64(4)) >> top) & np.uint64(15))).astype(np.uint8)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The signature of a sorted set of hashes. A bucket that no hash falls into takes the
    minimum of all of them under a hash of its own, so that small sets compare alike."""
    spread = (hashes >> np.uint64(32)) * np.uint64(BUCKETS)
    bucket = (spread >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    least = np.zeros(BUCKETS, np.uint64)
    least[bucket[first]] = spread[first] & np.uint64(0xFFFFFFFF)
    empty = np.ones(BUCKETS, bool)
    empty[bucket[first]] = False
    salts = _BUCKET_SALT[empty]
    if len(salts):
        lows = np.full(len(salts), ~np.uint64(0))
        for a in range(0, len(hashes), 4096):
            np.minimum(lows, mix(hashes[a: a + 4096, None] ^ salts).min(0), out=lows)
        least[empty] = lows >> np.uint64(32)
    return compress(least)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """Each band's number and its bytes in one integer; together they hold the signature."""
    parts = np.zeros((BANDS, 8), np.uint8)
    parts[:, 1] = np.arange(BANDS)
    parts[:, 2:] = signature.reshape(BANDS, ROWS)
    return parts.view(">i8").ravel().astype(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of rows of band keys. Bytes of different minima agree
    by chance as often as both signatures use the same number of zeros, over 16."""
    a, b = (x.astype(">i8").view(np.uint8).reshape(len(x), BANDS, 8)[:, :, 2:].reshape(len(x), -1) for x in (a, b))
    chance = sum(((a >> 4) == z).mean(1) * ((b >> 4) == z).mean(1) for z in range(16)) / 16
    return ((a == b).mean(1) - chance) / (1 - chance)


def _sign(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column(1)):
                sets = shingles(part, words)
                sums = [[int(mix(s ^ np.uint64(salt)).sum().astype(np.int64)) if len(s) else None for s in sets] for salt in (0, 77)]
                keys = [band_keys(registers(s)) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, part.rows), batch.column(2).slice(start, part.rows), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(sums[0], pa.int64()), pa.array(sums[1], pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["_id", "_mark", "n", "s1", "s2", "bands"])

    return run


def _estimate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (batch.column(k).flatten().to_numpy().reshape(-1, BANDS) for k in (2, 3))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(similarity(a, b))], names=["a", "b", "score"])


def _among_themselves(sure: float):
    """Over rows sorted by bucket and part: the likely links within each part. Its first
    node is compared with the others, those less similar than ``sure`` go on without it, and
    so forth. Every such first node is also given as a link with itself. Nodes that links connect
    are given with the first of them only, so the links do not outgrow the nodes."""

    def links_of(table: pa.Table) -> pa.RecordBatch:
        key, part, node = (table.column(c).to_numpy() for c in ("key", "part", "node"))
        bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        left, heads, found = np.arange(len(node)), [], []
        while len(left):
            new = np.ones(len(left), bool)
            new[1:] = (np.diff(key[left]) != 0) | (np.diff(part[left]) != 0)
            head = left[new][np.cumsum(new) - 1]
            heads.append(left[new])
            left, head = left[~new], head[~new]
            score = similarity(bands[left], bands[head]) if len(left) else np.zeros(0)
            found.append((left[score >= LOOSE], head[score >= LOOSE]))
            left = left[score < sure]
        a, b = (np.concatenate(x) for x in zip(*found))
        root, before = np.arange(len(node)), None
        while before is None or (root != before).any():
            before = root.copy()
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, a, least)
            np.minimum.at(root, b, least)
            root = root[root]
        linked, alone = np.flatnonzero(root != np.arange(len(node))), np.concatenate(heads)
        a, b = np.concatenate([linked, alone]), np.concatenate([root[linked], alone])
        return pa.RecordBatch.from_arrays([pa.array(key[a]), pa.array(node[a]), pa.array(node[b])], names=["key", "a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                held = table if held is None else pa.concat_tables([held, table])
                key, part = held.column("key").to_numpy(), held.column("part").to_numpy()
                # The last part may go on in the next batch.
                whole = int(np.append(-1, np.flatnonzero((key != key[-1]) | (part != part[-1])))[-1]) + 1
                if whole:
                    yield links_of(held.slice(0, whole))
                    held = held.slice(whole)
        if held is not None:
            yield links_of(held)

    return run


def _bucket_links(rows: DataFrame, bands: DataFrame, sure: float) -> DataFrame:
    """The likely links (``a``, ``b``) among the nodes of each bucket; ``rows`` has the columns
    ``key`` and ``node``. Large buckets are searched in parts first; then the nodes that none
    resembled closely meet those of all other parts."""
    made = "key long, a long, b long"

    def dealt(rows: DataFrame) -> DataFrame:
        sized = with_least(rows, "key", "node").where("size > 1").select("key", "node", F.ceil(F.col("size") / BLOCK_DOCS).alias("parts"))
        return sized.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))

    def searched(rows: DataFrame) -> DataFrame:
        full = rows.select("key", "part", "node").join(bands, "node").select("key", "part", "node", "bands")
        return full.repartition("key", "part").sortWithinPartitions("key", "part", "node").mapInArrow(_among_themselves(sure), made)

    spark = rows.sparkSession
    first = dealt(rows)
    path = fresh_path(spark, "bucket_links")
    searched(first).write.parquet(path)
    found = spark.read.parquet(path)
    large = first.where("parts > 1").select("key").distinct()
    heads = dealt(found.where("a = b").join(large, "key", "left_semi").select("key", F.col("a").alias("node")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    pairs = heads.withColumn("other", other).withColumn(
        "part", F.least("part", "other") * F.col("parts") + F.greatest("part", "other"))
    return found.unionByName(searched(pairs)).where("a != b").select("a", "b")


def _sets(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column(2)):
                sets = [s.tobytes() for s in shingles(part, words)]
                yield pa.RecordBatch.from_arrays([*[c.slice(start, part.rows) for c in batch.columns[:2]], pa.array(sets, pa.binary())],
                                                 names=["node", "loose", "hashes"])

    return run


def links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that it is linked with directly or through others.
    Sets are linked if ``100 * intersection >= percent * union``."""
    sizes = np.array([len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = count[column] > 1
    place = np.cumsum(count > 1) - 1
    row, column = row[common], place[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for low in range(0, int((count > 1).sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        table = np.zeros((len(sets), width), np.float32)
        table[row[a:b], column[a:b] - low] = 1
        shared += table @ table.T
    union = sizes[:, None] + sizes[None, :] - shared
    linked = 100 * shared >= percent * union
    root = np.full(len(sets), -1)
    for k in range(len(sets)):
        if root[k] < 0:
            todo, root[k] = [k], k
            while todo:
                new = np.flatnonzero(linked[todo.pop()] & (root < 0))
                root[new] = k
                todo += new.tolist()
    return root


def _compare(percent: int):
    """Over rows sorted by group: the links within each group, a row for each linked node."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, nodes, sets = None, [], []
        a, b = [], []

        def close() -> None:
            if len(nodes) > 1:
                for k, r in enumerate(links(sets, percent).tolist()):
                    if k != r:
                        a.append(nodes[k])
                        b.append(nodes[r])

        for batch in batches:
            for *key, node, hashes in zip(*[c.to_pylist() for c in batch.columns]):
                if key != group:
                    close()
                    group, nodes, sets = key, [], []
                if not nodes or node != nodes[-1]:
                    nodes.append(node)
                    sets.append(np.frombuffer(hashes, np.uint64))
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
                a, b = [], []
        close()
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return run


def _confirm(groups: DataFrame, percent: int) -> DataFrame:
    """``groups`` has the columns ``loose``, ``part``, ``node`` and ``hashes``."""
    ordered = groups.select("loose", "part", "node", "hashes").repartition("loose", "part").sortWithinPartitions("loose", "part", "node")
    return ordered.mapInArrow(_compare(percent), "a long, b long")


def _with_group(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with what ``groups`` says of their loose group. Only split groups, which are
    large and few, are in ``groups``; the rows of each are dealt over many tasks."""
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("node", F.lit(3)), F.lit(SALTS)).cast("int"))
    copies = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, ["loose", "_salt"], how).drop("_salt")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` (the smallest id that links lead to, the
    row's own included) and ``kept`` (whether that is the row's own), one row for each row.

    Two documents are linked if their sets of shingles of ``words`` words have a Jaccard
    similarity of ``percent`` or more. Texts without words are linked with nothing. Ids
    are integers. Rows that repeat an id are judged by their own texts; those that repeat the
    text as well are all kept or none. A row without an id is never linked with others and
    always kept.
    """
    return _classes(docs, id_col, text_col, words, percent).drop("_mark")


def _classes(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """:func:`near_duplicates` with ``_mark``, a hash of the row's text."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"), F.xxhash64(text_col).alias("_mark"))
    path = fresh_path(spark, "signatures")
    texts.mapInArrow(_sign(words), "_id long, _mark long, n long, s1 long, s2 long, bands array<long>").write.parquet(path)
    signed = spark.read.parquet(path)

    # Equal sets are one node, named by the smallest id.
    nodes = signed.where("_id is not null and n > 0").groupBy("s1", "s2").agg(F.min("_id").alias("node"))
    bands = signed.join(nodes.select("node"), F.col("_id") == F.col("node")).select("node", "bands").dropDuplicates(["node"])
    keys = bands.select("node", F.explode("bands").alias("key"))
    path = fresh_path(spark, "buckets")
    (with_least(keys, "key", "node").where("size > 1 and node != least").select("key", "node", F.col("least").alias("head"), "size")
     .write.parquet(path))
    met = spark.read.parquet(path)
    # The head of a large bucket meets its rows in many tasks, each with its own copy.
    pairs = met.groupBy("node", "head").agg(F.max("size").alias("size")).select(
        "node", "head", F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK_DOCS)).alias("salt"))
    heads = pairs.select("head", "salt").distinct().join(bands.select(F.col("node").alias("head"), F.col("bands").alias("others")), "head")
    path = fresh_path(spark, "estimates")
    (pairs.join(bands, "node").join(heads, ["head", "salt"])
     .select(F.col("node").alias("a"), F.col("head").alias("b"), "bands", "others").mapInArrow(_estimate, "a long, b long, score double")
     .write.parquet(path))
    scored = spark.read.parquet(path)
    # What is linked with a node this similar to the head is itself likely to be linked with the head.
    sure = LOOSE + 1 - percent / 100 + MARGIN
    unsure = scored.where(F.col("score") < sure).select(F.col("a").alias("node"), F.col("b").alias("head"))
    rest = met.join(unsure, ["node", "head"]).select("key", "node")
    likely = scored.where(F.col("score") >= LOOSE).select("a", "b").unionByName(_bucket_links(rest, bands, sure))
    loose = components(likely).withColumnRenamed("component", "loose")

    path = fresh_path(spark, "shingles")
    (texts.join(loose, F.col("_id") == F.col("node")).select("node", "loose", "_text").mapInArrow(_sets(words), "node long, loose long, hashes binary")
     .write.parquet(path))
    members = spark.read.parquet(path)
    # Blocks of a loose group: as many as keep each within the bounds.
    docs_and_size = F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n") / BLOCK_SHINGLES)
    narrow = members.select("loose", "node", (F.length("hashes") / 8).alias("n"))
    blocks = narrow.groupBy("loose").agg(F.ceil(docs_and_size).alias("blocks")).where("blocks > 1")
    path = fresh_path(spark, "split_groups")
    _with_group(narrow, blocks).withColumn("part", F.pmod(F.xxhash64("node"), F.col("blocks"))).write.parquet(path)
    split = spark.read.parquet(path)
    turn = F.row_number().over(Window.partitionBy("loose").orderBy(F.xxhash64("node", F.lit(1)), "node"))
    pivots = split.withColumn("_turn", turn).where(F.col("_turn") <= PIVOTS)
    each_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = split.select("node", "part").unionByName(pivots.select("node", each_block.alias("part")))
    first = components(_confirm(members.join(dealt, "node", "left").withColumn("part", F.coalesce("part", F.lit(0))), percent))

    # In split groups, what is not in the main part meets all blocks.
    path = fresh_path(spark, "placed")
    split.join(first, "node", "left").withColumn("component", F.coalesce("component", "node")).write.parquet(path)
    placed = spark.read.parquet(path)
    parts = placed.groupBy("loose", "component").agg(F.count("*").alias("size"))
    main = parts.groupBy("loose").agg(F.max_by("component", F.struct("size", "component")).alias("main"))
    apart = _with_group(placed, main).where("component != main").select("loose", "blocks", "node", "n")
    chunks = apart.groupBy("loose").agg(F.ceil(docs_and_size).alias("chunks"))
    met = (_with_group(apart, chunks).withColumn("chunk", F.pmod(F.xxhash64("node", F.lit(2)), F.col("chunks"))).withColumn("block", each_block))
    rest = _with_group(placed, chunks).withColumnRenamed("part", "block").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    columns = ["node", (F.col("block") * F.col("chunks") + F.col("chunk")).alias("part")]
    second = _confirm(members.join(met.select(*columns).unionByName(rest.select(*columns)), "node"), percent)
    known = first.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    found = components(known.unionByName(second))

    named = nodes.join(found, "node", "left").select("s1", "s2", F.coalesce("component", "node").alias("component_id"))
    placed = signed.select("_id", "_mark", "n", "s1", "s2").join(named, ["s1", "s2"], "left")
    own = F.when(F.col("_id").isNotNull(), F.coalesce("component_id", "_id"))
    return placed.select(F.col("_id").alias(id_col), F.col("n").alias("n_shingles"), own.alias("component_id"),
                         F.coalesce(own == F.col("_id"), F.lit(True)).alias("kept"), "_mark")


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                         percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns unchanged."""
    found = _classes(docs, id_col, text_col, words, percent)
    dropped = found.where(~F.col("kept")).select(F.col(id_col).alias("_dropped"), F.col("_mark").alias("_dropped_mark")).distinct()
    return docs.join(dropped, (docs[id_col] == dropped["_dropped"]) & (F.xxhash64(docs[text_col]) == dropped["_dropped_mark"]), "left_anti")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share four in five of their pairs of neighbouring words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=2)
