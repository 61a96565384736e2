"""Packing token sequences of a fixed capacity by harmonic classes.

A piece of text with a length in ``(capacity/(k+1), capacity/k]`` belongs to class ``k``,
and ``k`` pieces of one class always fit one sequence. Each task fills its classes on its
own: no counts or bins are shared between workers. What a closed sequence still has free
is topped up with the beginning of the next long document, so texts of up to half a
sequence are rarely cut and only the last sequence of a task needs padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.bpe import ByteBPE, vocabulary
from dugout.llm.pretokens import Pretokens, WordTable, gather
from dugout.llm.spans import slices

CAPACITY = 1024


class Tokens:
    """Token ids of slices of texts, each text followed by ``end_id``."""

    def __init__(self, vocab: str, end_id: int):
        bpe = ByteBPE(vocab)
        ranked = [i for i in bpe.pieces if i not in bpe.made_of and len(bpe.pieces[i]) == 1]
        ranked += sorted(bpe.made_of, key=lambda i: bpe.made_of[i][2])
        merge = tiktoken.Encoding("words", pat_str=r"[\s\S]+", special_tokens={},
                                  mergeable_ranks={bpe.pieces[i]: r for r, i in enumerate(ranked)}).encode_ordinary
        self.special, self.end_id = bpe.special, end_id
        self.words = WordTable(lambda words: [[self.special[w]] if w in self.special else [ranked[r] for r in merge(w)]
                                              for w in words])

    def __call__(self, part) -> tuple[np.ndarray, np.ndarray]:
        tokens = Pretokens(part, tuple(self.special))
        starts, lengths = self.words.look_up(tokens)
        rows = np.bincount(tokens.rows, lengths, part.rows).astype(np.int64)
        cuts = np.concatenate([[0], np.cumsum(rows)])
        ids = np.insert(gather(self.words.values, starts, lengths), cuts[1:], self.end_id)
        return ids.astype("<u4"), cuts + np.arange(len(cuts))


_tokens: dict[tuple[int, int], Tokens] = {}


@dataclass
class Piece:
    """``ids`` are tokens ``start`` and following of a document with ``total`` tokens."""

    doc: object
    start: int
    ids: np.ndarray
    total: int

    def cut(self, n: int) -> tuple[Piece, Piece | None]:
        if n >= len(self.ids):
            return self, None
        return Piece(self.doc, self.start, self.ids[:n], self.total), Piece(self.doc, self.start + n, self.ids[n:], self.total)


@dataclass
class HarmonicPacker:
    """Fills sequences from documents one by one; holds a bounded number of open ones.

    ``most_waiting`` closed sequences may wait for a long document; beyond that, the next
    document of any length fills them.
    """

    capacity: int = CAPACITY
    classes: int = 32
    most_waiting: int = 64
    filled: list[list[Piece]] = field(default_factory=list)
    open: dict[int, list[Piece]] = field(default_factory=dict)
    waiting: deque[tuple[list[Piece], int]] = field(default_factory=deque)

    def add(self, piece: Piece | None) -> None:
        if 2 * len(piece.ids) > self.capacity or len(self.waiting) > self.most_waiting:
            piece = self._top_up(piece)
        while piece and len(piece.ids) >= self.capacity:
            whole, piece = piece.cut(self.capacity)
            self.filled.append([whole])
        if piece:
            self._place(piece)

    def _top_up(self, piece: Piece | None) -> Piece | None:
        while piece and self.waiting:
            sequence, free = self.waiting.popleft()
            head, piece = piece.cut(free)
            sequence.append(head)
            self._close(sequence, free - len(head.ids))
        return piece

    def _close(self, sequence: list[Piece], free: int) -> None:
        if free:
            self.waiting.appendleft((sequence, free))
        else:
            self.filled.append(sequence)

    def _place(self, piece: Piece) -> None:
        kind = min(self.capacity // len(piece.ids), self.classes)
        sequence = self.open.setdefault(kind, [])
        sequence.append(piece)
        if len(sequence) == kind:
            del self.open[kind]
            free = self.capacity - sum(len(p.ids) for p in sequence)
            if free:
                self.waiting.append((sequence, free))
            else:
                self.filled.append(sequence)

    def finish(self) -> None:
        """Join what is left; one sequence at most stays short."""
        rest = [p for kind in sorted(self.open) for p in self.open[kind]]
        self.open = {}
        last: list[Piece] = []
        while rest or len(self.waiting) > 1:
            if not rest:
                rest = self.waiting.pop()[0]
            piece = self._top_up(rest.pop())
            while piece:
                head, piece = piece.cut(self.capacity - sum(len(p.ids) for p in last))
                last.append(head)
                if sum(len(p.ids) for p in last) == self.capacity:
                    self.filled.append(last)
                    last = []
        if last and self.waiting:
            rest, self.waiting = self.waiting.pop()[0], deque()
            for piece in rest:
                while piece:
                    head, piece = piece.cut(self.capacity - sum(len(p.ids) for p in last))
                    last.append(head)
                    if sum(len(p.ids) for p in last) == self.capacity:
                        self.filled.append(last)
                        last = []
        self.filled += [s for s, _ in self.waiting] + [last] * bool(last)
        self.waiting.clear()


def pack(docs: DataFrame, vocab: str, *, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
         end_id: int = 0) -> DataFrame:
    """Tokenise every text, end it with ``end_id`` and pack all of them.

    One row a piece: ``id_col``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens`` (all of the document's), ``sequence_id``, ``offset`` (place in that
    sequence) and ``token_ids`` (little-endian unsigned 32-bit ids). Every token lies in
    exactly one piece. A null text counts as empty and still has its end token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocab)
    ddl = (f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, start long, length long, doc_tokens long, "
           "sequence_id long, offset long, token_ids binary")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (hash(shared.value), end_id)
        tokens = _tokens.get(key) or _tokens.setdefault(key, Tokens(shared.value, end_id))
        packer = HarmonicPacker(capacity)
        number = TaskContext.get().partitionId() << 33
        kind = None

        def rows() -> pa.RecordBatch:
            nonlocal number
            found = []
            for sequence in packer.filled:
                offset = 0
                for p in sequence:
                    found.append((p.doc, p.start, len(p.ids), p.total, number, offset, p.ids.tobytes()))
                    offset += len(p.ids)
                number += 1
            packer.filled = []
            columns = list(zip(*found))
            kinds = [kind, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              names=[id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])

        for batch in batches:
            kind = batch.column(0).type
            for first, part in slices(batch.column(1)):
                ids, cuts = tokens(part)
                for doc, a, b in zip(batch.column(0).slice(first, part.rows).to_pylist(), cuts, cuts[1:]):
                    packer.add(Piece(doc, 0, ids[a:b], int(b - a)))
                if packer.filled:
                    yield rows()
        packer.finish()
        if packer.filled:
            yield rows()

    return docs.select(id_col, text_col).mapInArrow(run, ddl)


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document; each piece's ids are given by their checksum."""
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
