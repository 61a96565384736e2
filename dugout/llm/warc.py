"""WARC archives: a sharded writer that gives the same files for the same rows, and a reader.

Records are sorted by id and cut into shards, ranges of ids with about the same number of
payload bytes. Ids are drawn by their hash as possible cuts, so these depend on the rows
alone, not on how they are spread. A shard rolls its file when enough compressed bytes are
written, writes under a temporary name and renames the file
when it is complete. The manifest table is written last, by Spark, once all tasks have
ended; readers open only the files that it lists, so files of lost or repeated tasks
never count.
"""

from __future__ import annotations

import hashlib
import posixpath
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.session import fresh_path, shared_dir

ROLL_BYTES = 64 << 20
# Payload bytes of a shard; more where there would be too many shards. Possible cuts for each.
SHARD_BYTES, MAX_SHARDS, CUTS = 8 << 20, 10_000, 8
SHARED_FROM = 100
DATE = "2000-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, compressed_bytes long, first_id string, last_id string"


def _urn(record: str | None) -> str:
    return "<urn:record>" if record is None else f"<urn:record:{quote(record, safe='')}>"


def _from_urn(urn: str | None) -> str | None:
    return unquote(urn[12:-1]) if urn and urn.startswith("<urn:record:") else None


def record_bytes(record: str | None, url: str | None, payload: bytes, date: str, digest: str, first: str | None) -> bytes:
    """One record. With ``first`` it is a revisit of that record and leaves the payload out."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if first is None:
        block += payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {_urn(record)}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
             f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}")
    if first is not None:
        lines += [f"WARC-Refers-To: {_urn(first)}", f"WARC-Profile: {REVISIT}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _range_of(edges: list):
    """A column function: how many of the sorted ``edges`` are not above an id; 0 for null."""

    @F.arrow_udf("int")
    def number(ids: pa.Array) -> pa.Array:
        return pa.array([0 if i is None else bisect_right(edges, i) for i in ids.to_pylist()], pa.int32())

    return number


def shard_edges(rows: DataFrame) -> list:
    """The first ids of all shards but the first, for ``rows`` with ``_id`` and ``_payload``."""
    sizes = rows.select("_id", F.length("_payload").cast("long").alias("_bytes"))
    count, total = sizes.agg(F.count(F.lit(1)), F.sum("_bytes")).first()
    if not total:
        return []
    target = max(SHARD_BYTES, total // MAX_SHARDS)
    every = max(1, count * target // (total * CUTS))
    drawn = sizes.where((F.pmod(F.xxhash64("_id", F.lit(5)), F.lit(every)) == 0) & F.col("_id").isNotNull())
    cuts = sorted(r["_id"] for r in drawn.select("_id").distinct().collect())
    parts = {r[0]: r[1] for r in sizes.groupBy(_range_of(cuts)("_id").alias("part")).agg(F.sum("_bytes")).collect()}
    edges, before = [], parts.get(0, 0)
    for part, first in enumerate(cuts, 1):
        if before >= target:
            edges.append(first)
            before = 0
        before += parts.get(part, 0)
    return edges


class _Roller:
    """Writes records to numbered files below ``folder``, a new one from ``roll`` bytes on."""

    def __init__(self, folder: str, shard: int, attempt: int, roll: int):
        self.store, self.base = fs.FileSystem.from_uri(folder)
        self.folder, self.shard, self.attempt, self.roll = folder, shard, attempt, roll
        self.number, self.out = 0, None

    def add(self, record: str | None, data: bytes) -> None:
        if self.out is None:
            self.name = f"part-{self.shard:05d}-{self.number:05d}.warc.gz"
            self.temporary = posixpath.join(self.base, f".{self.name}.{self.attempt}")
            self.store.create_dir(self.base, recursive=True)
            self.out, self.size, self.records, self.first = self.store.open_output_stream(self.temporary, compression=None), 0, 0, record
        packer = zlib.compressobj(5, zlib.DEFLATED, 31)
        member = packer.compress(data) + packer.flush()
        self.out.write(member)
        self.size, self.records, self.last = self.size + len(member), self.records + 1, record

    def close(self) -> tuple:
        """Give the file its final name. An earlier attempt may have made the same file."""
        self.out.close()
        self.out, final = None, posixpath.join(self.base, self.name)
        if self.store.get_file_info(final).type == fs.FileType.NotFound:
            self.store.move(self.temporary, final)
        else:
            self.store.delete_file(self.temporary)
        self.number += 1
        return f"{self.folder}/{self.name}", self.records, self.size, self.first, self.last


def write_warc(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
               shared_from: int = SHARED_FROM, roll_bytes: int = ROLL_BYTES, date: str = DATE) -> DataFrame:
    """Write one record for each row below ``folder``, a location that all workers reach,
    and return the manifest as written there.

    Of rows with equal payloads of ``shared_from`` bytes or more, the smallest id is a
    response and the others revisit it; smaller payloads are always responses. A null
    payload is empty. Rows that repeat that smallest id are responses too; a null id is never referred
    to. Other columns are left out. An empty table gives an empty manifest.
    """
    rows = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"),
                        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("_payload"))
    large = rows.where(F.length("_payload") >= shared_from).select("_id", F.sha2("_payload", 256).alias("_digest"))
    copied = large.groupBy("_digest").agg(F.min("_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    # Written before the join, so that Spark can split the rows of a very common page.
    shared_dir(pages.sparkSession)
    copied = copied.checkpoint()
    marks = (large.join(copied, "_digest").where(~F.col("_id").eqNullSafe(F.col("_first")) & F.col("_first").isNotNull())
             .select("_id", F.lit(0).alias("_order"), "_digest", F.col("_first").cast("string").alias("_first")).distinct())
    # A mark sorts just before the rows with its id, so payloads are shuffled only once.
    records = rows.withColumn("_order", F.lit(1)).unionByName(marks, allowMissingColumns=True)
    edges = shard_edges(rows)
    records = records.withColumn("_shard", _range_of(edges)("_id"))
    ordered = records.repartition(len(edges) + 1, "_shard").sortWithinPartitions("_shard", "_id", "_order", "_url", "_payload")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = TaskContext.get().taskAttemptId()
        roller, done, current, firsts = None, [], None, {}
        for batch in batches:
            columns = [batch.column(batch.schema.get_field_index(c)) for c in ("_name", "_order", "_url", "_digest", "_first", "_shard")]
            payloads = batch.column(batch.schema.get_field_index("_payload"))
            for k, (record, order, url, digest, first, shard) in enumerate(zip(*[c.to_pylist() for c in columns])):
                if roller is None or shard != roller.shard:
                    if roller is not None and roller.out is not None:
                        done.append(roller.close())
                    roller = _Roller(f"{folder}/data", shard, attempt, roll_bytes)
                if record != current:
                    current, firsts = record, {}
                if order == 0:
                    firsts[digest] = first
                    continue
                payload = payloads[k].as_py()
                digest = hashlib.sha256(payload).hexdigest()
                roller.add(record, record_bytes(record, url, payload, date, digest, firsts.get(digest)))
                if roller.size >= roll_bytes:
                    done.append(roller.close())
        if roller is not None and roller.out is not None:
            done.append(roller.close())
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)],
                                             names=["file", "records", "compressed_bytes", "first_id", "last_id"])

    files = ordered.select(F.col("_id").cast("string").alias("_name"), "_order", "_url", "_payload", "_digest", "_first", "_shard")
    files.mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _members(store: fs.FileSystem, path: str) -> Iterator[bytes]:
    """The records of a file one by one."""
    with store.open_input_stream(path, compression=None) as source:
        unpacker, parts = zlib.decompressobj(31), []
        while data := source.read(1 << 20):
            while data:
                parts.append(unpacker.decompress(data))
                data = unpacker.unused_data
                if unpacker.eof:
                    yield b"".join(parts)
                    unpacker, parts = zlib.decompressobj(31), []
        if any(parts):
            raise ValueError(f"{path} ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def read_warc(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the files in a manifest: ``record_id``, ``url``, ``record_type``,
    ``refers_to``, ``payload_bytes``, ``payload_digest`` and, unless ``payloads`` is false,
    ``payload`` (null for revisits). Ids are text.

    Each response's digest is computed anew; one that differs from its header stops the job.
    """
    names = ["record_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 4 + [pa.int64(), pa.string()] + [pa.binary()] * payloads
        found, held = [], 0

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)],
                                              names=names + ["payload"] * payloads)

        for batch in batches:
            for file in batch.column(0).to_pylist():
                store, path = fs.FileSystem.from_uri(file)
                for record in _members(store, path):
                    head, block = record.split(b"\r\n\r\n", 1)
                    warc = _fields(head)
                    http, payload = block[: int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
                    whole = warc["WARC-Type"] == "response"
                    if whole and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"a payload in {file} does not match its digest")
                    url = warc.get("WARC-Target-URI")
                    found.append((_from_urn(warc["WARC-Record-ID"]), None if url is None else unquote(url), warc["WARC-Type"],
                                  _from_urn(warc.get("WARC-Refers-To")), int(_fields(http)["Content-Length"]), digest)
                                 + ((payload if whole else None),) * payloads)
                    held += len(payload) * payloads + 200
                    if held > 4 << 20:
                        yield rows()
                        found, held = [], 0
        if found:
            yield rows()

    ddl = ("record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"
           + ", payload binary" * payloads)
    spread = manifest.select("file").repartition(max(1, manifest.sparkSession.sparkContext.defaultParallelism), "file")
    return spread.mapInArrow(run, ddl)


def archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page below the shared folder and list the records as read back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    manifest = write_warc(pages, fresh_path(spark, "warc"))
    kind = pages.schema["page_id"].dataType
    return read_warc(manifest, payloads=False).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))
