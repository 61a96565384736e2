"""Byte-level BPE encoding by longest matches with backtracking, and table decoding.

A sequence of tokens is what the merge rules make of a word exactly if every two
neighbours are compatible: merging them separately or together gives the same two
tokens. So a word is covered from left to right with the longest token that matches, as
an Aho-Corasick automaton finds it, and a token that does not fit its neighbour is
replaced by the next shorter one. Each place in the word is left at most once, which
keeps the time linear in its length.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from dugout.llm.pretokens import Pretokens, WordTable, gather
from dugout.llm.spans import TextSlice, annotate

NEVER = 1 << 60


def byte_characters() -> dict[str, int]:
    """The printable characters that vocabulary files write for the 256 bytes: bytes that
    print stand for themselves, the others for the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteBPE:
    """A vocabulary with its merge rules. ``text`` is the content of a ``tokenizer.json``."""

    def __init__(self, text: str):
        setup = json.loads(text)
        byte_of = byte_characters()
        names = setup["model"]["vocab"]
        ids = {bytes(byte_of[c] for c in name): i for name, i in names.items() if all(c in byte_of for c in name)}
        self.special = {t["content"]: t["id"] for t in setup.get("added_tokens", [])}
        self.pieces = {i: b for b, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.ids = ids
        self.rank: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(setup["model"]["merges"]):
            left, right = (names[x] for x in (pair.split(" ") if isinstance(pair, str) else pair))
            self.rank[left, right] = rank
            whole = ids[self.pieces[left] + self.pieces[right]]
            self.made_of.setdefault(whole, (left, right, rank))
        self.longest = max(map(len, ids), default=1)
        self.automaton = ahocorasick.Automaton()
        for piece, i in ids.items():
            if i in self.made_of or len(piece) == 1:
                self.automaton.add_word(piece.decode("latin-1"), i)
        self.automaton.make_automaton()
        self._edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._shorter: dict[int, int | None] = {}
        self._heads: dict[str, int] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The symbols that stand at one edge (0 left, 1 right) of a token while it is
        merged, each with the rank of the merge that ends it."""
        found = self._edges.get((token, side))
        if found is None:
            found, at, until = [], token, NEVER
            while True:
                found.append((at, until))
                if at not in self.made_of:
                    break
                until, at = self.made_of[at][2], self.made_of[at][side]
            found = self._edges[token, side] = found[::-1]
        return found

    def fits(self, left: int, right: int) -> bool:
        """Whether the two stay as they are when they stand side by side."""
        known = self._fits.get((left, right))
        if known is None:
            known = self._fits[left, right] = self._meet(self._edge(left, 1), self._edge(right, 0))
        return known

    def _meet(self, ends: list[tuple[int, int]], heads: list[tuple[int, int]]) -> bool:
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], heads[j]
            rank = self.rank.get((a, b), NEVER)
            # Of equal merges the leftmost goes first: that inside the left token, then this.
            if rank < a_until and rank <= b_until and rank < NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        if token not in self._shorter:
            piece = self.pieces[token]
            self._shorter[token] = next((self.ids[piece[:n]] for n in range(len(piece) - 1, 0, -1)
                                         if piece[:n] in self.ids), None)
        return self._shorter[token]

    def encode_word(self, word: str) -> list[int]:
        if word in self.special:
            return [self.special[word]]
        piece = word.encode().decode("latin-1")
        tokens = [i for _, i in self.automaton.iter_long(piece)]
        fits, known = self.fits, self._fits
        for k, pair in enumerate(zip(tokens, tokens[1:]), 1):
            if not (known[pair] if pair in known else fits(*pair)):
                return self._backtrack(piece, tokens[:k], tokens[k])
        return tokens

    def _longest(self, piece: str, at: int) -> int:
        # No token is longer, so a long word is not copied at every place.
        rest = piece[at: at + self.longest]
        found = self._heads.get(rest)
        if found is None:
            found = next(self.automaton.iter_long(rest))[1]
            if len(rest) < 16:
                self._heads[rest] = found
        return found

    def _backtrack(self, piece: str, tokens: list[int], token: int) -> list[int]:
        """Cover ``piece`` after the fitting ``tokens``; ``token`` matches there."""
        dead: set[int] = set()
        at = sum(len(self.pieces[t]) for t in tokens)
        while at < len(piece):
            end = at + len(self.pieces[token])
            if end not in dead and (not tokens or self.fits(tokens[-1], token)):
                tokens.append(token)
                at = end
                if at < len(piece):
                    token = self._longest(piece, at)
                continue
            follow = self.shorter(token)
            while follow is None:
                dead.add(at)
                token = tokens.pop()
                at -= len(self.pieces[token])
                follow = self.shorter(token)
            token = follow
        return tokens

    def encode_words(self, words: list[str]) -> list[list[int]]:
        if len(self._fits) > 2_000_000:
            self._fits.clear()
        if len(self._heads) > 500_000:
            self._heads.clear()
        return [self.encode_word(w) for w in words]


class OffsetTable:
    """Strings by number, in one array; looks up a whole sequence of numbers at once."""

    def __init__(self, strings: dict[int, bytes]):
        lengths = np.zeros(max(strings, default=0) + 1, np.int64)
        for i, s in strings.items():
            lengths[i] = len(s)
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        self.data = np.frombuffer(b"".join(strings[i] for i in sorted(strings)), np.uint8)

    def __call__(self, ids: np.ndarray, cuts: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The strings one after another, and where ``cuts`` in ``ids`` fall in them."""
        lengths = self.lengths[ids]
        return (gather(self.data, self.starts[ids], lengths).tobytes(),
                np.concatenate([[0], np.cumsum(lengths)])[cuts])


@dataclass
class Codec:
    """Encodes slices of texts; keeps the words seen by this process."""

    bpe: ByteBPE
    words: WordTable
    text_of: OffsetTable
    decimal: OffsetTable

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a slice, and where each row's start (and the last one's end)."""
        tokens = Pretokens(part, tuple(self.bpe.special))
        starts, lengths = self.words.look_up(tokens)
        rows = np.bincount(tokens.rows, lengths, part.rows).astype(np.int64)
        return gather(self.words.values, starts, lengths), np.concatenate([[0], np.cumsum(rows)])


_codecs: dict[str, Codec] = {}


def codec(text: str) -> Codec:
    """The codec of a vocabulary, made once in each process."""
    key = hashlib.sha256(text.encode()).hexdigest()
    if key not in _codecs:
        bpe = ByteBPE(text)
        _codecs[key] = Codec(bpe, WordTable(bpe.encode_words), OffsetTable(bpe.pieces),
                             OffsetTable({i: b"%d," % i for i in bpe.pieces}))
    return _codecs[key]


def vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a vocabulary file, read where the job is started."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_digests(part: TextSlice, own: Codec) -> dict[str, list]:
    ids, cuts = own.encode(part)
    decimals, decimal_cuts = own.decimal(ids, cuts)
    data, data_cuts = own.text_of(ids, cuts)
    digests = []
    for a, b in zip(data_cuts, data_cuts[1:]):
        digests.append(hashlib.sha256(data[a:b].decode("utf-8", "replace").encode()).hexdigest())
    return {
        "n_tokens": np.diff(cuts),
        "ids_sha256": [hashlib.sha256(decimals[a: max(a, b - 1)]).hexdigest() for a, b in zip(decimal_cuts, decimal_cuts[1:])],
        "decoded_sha256": digests,
    }


def token_digests(docs: DataFrame, vocab: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the text decoded from the ids), one row for each row.

    A null text counts as empty. ``vocab`` is the content of the vocabulary file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocab)
    made = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    return annotate(docs, lambda part: encode_digests(part, codec(shared.value)), made, id_col, text_col)


def encode(docs: DataFrame, vocab: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text as ``array<int>`` in ``ids_col``, which
    replaces a column of that name. A null text gives an empty array."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import ArrayType, IntegerType

    shared = docs.sparkSession.sparkContext.broadcast(vocab)

    @F.pandas_udf(ArrayType(IntegerType()))
    def ids_of(texts):
        import pandas as pd
        import pyarrow as pa

        from dugout.llm.spans import slices

        found = []
        for _, part in slices(pa.array(texts, pa.string(), from_pandas=True)):
            ids, cuts = codec(shared.value).encode(part)
            found += np.split(ids, cuts[1:-1])
        return pd.Series(found, index=texts.index, dtype=object)

    return docs.withColumn(ids_col, ids_of(F.col(text_col)))


def decode(rows: DataFrame, vocab: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``rows`` with the text of the ids in ``ids_col``; null ids give an empty text. Bytes
    that are no valid UTF-8, as when a sequence was cut, become U+FFFD."""
    from pyspark.sql import functions as F

    shared = rows.sparkSession.sparkContext.broadcast(vocab)

    @F.pandas_udf("string")
    def text_of(ids):
        import pandas as pd

        lists = [np.zeros(0, np.int64) if x is None else np.asarray(x, np.int64) for x in ids]
        cuts = np.cumsum([0, *map(len, lists)])
        data, at = codec(shared.value).text_of(np.concatenate([np.zeros(0, np.int64), *lists]), cuts)
        return pd.Series([data[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])], index=ids.index, dtype=object)

    return rows.withColumn(text_col, text_of(F.col(ids_col)))


def encoding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests let the result be compared cheaply."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary())
