"""Stretches of a text that repeat the same words over and over, and collapsing them.

The words of a slice of texts are sorted into one suffix array. Between neighbouring
suffixes that begin alike lie the longest-common-prefix intervals. If a place and the one
as many words on as the interval's common prefix is long are both in the interval, but in
different children of it, these words stand there twice in a row and do not go on. Only
the places of the smaller child are tried, so ``n`` words take ``n log n`` steps. Every
repetition ends in just one such pair for each of its periods; turning the pair back, word
by word, leads to where the repetition begins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.spans import BYTE_VALUES, SPACE, SpanHash, TextSlice, slices

# Places tried at once.
CHUNK = 1 << 20
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def suffix_array(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of ``words`` in the order of what follows them within their text (a place's
    ``text`` is the number of its text, in rising order), the place of each in that order, and
    how many words each shares with the one before. Texts are sorted one after another."""
    n = len(words)
    end = np.searchsorted(text, text, "right")
    key = text * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(key, kind="stable")
    head = np.diff(key[order], prepend=-1) != 0
    rank = np.empty(n + 1, np.int64)
    rank[n], rank[order] = -1, np.maximum.accumulate(np.where(head, np.arange(n), 0))
    # ranks[k] is equal for two places if the next 2 ** k words are.
    ranks, width = [rank.astype(np.int32)], 1
    while len(open_ := np.flatnonzero(~(head & np.append(head[1:], True)))):
        place = order[open_]
        after = place + width
        key = rank[place] * (n + 1) + np.where(after < end[place], rank[np.minimum(after, n)] + 1, 0)
        turn = np.argsort(key, kind="stable")
        key, order[open_] = key[turn], place[turn]
        head[open_] = np.diff(key, prepend=-1) != 0
        rank[order[open_]] = np.maximum.accumulate(np.where(head[open_], open_, 0))
        ranks.append(rank.astype(np.int32))
        width *= 2
    shared = np.zeros(n, np.int64)
    pair = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    a, b = order[pair - 1], order[pair]
    for k in reversed(range(len(ranks))):
        step = (ranks[k][a] == ranks[k][b]).astype(np.int64) << k
        a, b = a + step, b + step
    shared[pair] = a - order[pair - 1]
    return order, rank[:n], shared


def _last_below(values: np.ndarray, at: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """For each place in ``at`` the last one before it whose value is below its ``bound``;
    there has to be one. Minima of ever larger blocks tell which blocks to skip."""
    levels = [values]
    while len(levels[-1]) > 1:
        wide = np.append(levels[-1], np.iinfo(np.int64).max) if len(levels[-1]) % 2 else levels[-1]
        levels[-1] = wide
        levels.append(np.minimum(wide[::2], wide[1::2]))
    who, node, met = np.arange(len(at)), at, []
    for low in levels:
        hit = (node % 2 == 1) & (low[node - 1] < bound[who])
        met.append((who[hit], node[hit] - 1))
        who, node = who[~hit], node[~hit] // 2
        if not len(who):
            break
    who, node = met[-1]
    for low, (own, place) in zip(reversed(levels[: len(met) - 1]), reversed(met[:-1])):
        node = 2 * node + (low[2 * node + 1] < bound[who])
        who, node = np.append(who, own), np.append(node, place)
    found = np.empty(len(at), np.int64)
    found[who] = node
    return found


def squares(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``end`` and ``period`` of every pair of equal neighbouring stretches whose repetition
    does not go on after it."""
    order, place, shared = suffix_array(words, text)
    n = len(order)
    node = np.flatnonzero(shared)
    depth = shared[node]
    edge = np.append(shared, -1)
    edge[0] = -1
    # The node parts [first, node) from [node, last): two children of its interval, or one
    # child and all that follow it.
    first = _last_below(edge, node, depth + 1)
    last = n - _last_below(edge[::-1].copy(), n - node, depth)
    small = np.minimum(node - first, last - node)
    left = node - first <= last - node
    ends, periods = [], []
    total = np.cumsum(small)
    cuts = np.unique(np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, CHUNK)))
    for a, b in zip(cuts, np.append(cuts[1:], len(node))):
        size = small[a:b]
        which = np.repeat(np.arange(a, b), size)
        own = order[np.where(left, first, node)[which] + np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)]
        low, high = np.where(left, node, first)[which], np.where(left, last, node)[which]
        for step in (depth[which], -depth[which]):
            other = own + step
            inside = (other >= 0) & (other < n)
            at = place[np.where(inside, other, 0)]
            hit = np.flatnonzero(inside & (at >= low) & (at < high))
            ends.append(np.maximum(own[hit], other[hit]) + depth[which[hit]])
            periods.append(depth[which[hit]])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *ends]), np.concatenate([none, *periods])


def _begin(words: np.ndarray, low: int, start: int, period: int) -> int:
    """How far back from ``start`` every word equals the one ``period`` later."""
    step = 64
    while start > low:
        a = max(low, start - step)
        other = np.flatnonzero(words[a:start] != words[a + period: start + period])
        if len(other):
            return a + int(other[-1]) + 1
        start, step = a, step * 2
    return start


def find_runs(words: np.ndarray, text: np.ndarray, min_length: int, min_times: int) -> np.ndarray:
    """``start``, ``length`` and ``period`` (columns) of the longest possible stretches of
    ``min_length`` words or more in which the same ``period`` words stand at least
    ``min_times`` (two or more) times; the smallest such period counts."""
    end, period = squares(words, text)
    low = np.searchsorted(text, text[end - 1]) if len(end) else end
    least = end - np.maximum(min_length, min_times * period)
    fits = np.flatnonzero(least >= low)
    fits = fits[words[least[fits]] == words[least[fits] + period[fits]]]
    fits = fits[np.lexsort((period[fits], end[fits]))]
    runs, last, here = [], -1, []
    for e, p, first, far in zip(*[c[fits].tolist() for c in (end, period, low, least)]):
        if e != last:
            last, here = e, []
        # Two or more rounds of a smaller period are no period of their own.
        if any(p % q == 0 and e - 2 * p >= start for q, start in here):
            continue
        start = _begin(words, first, e - 2 * p, p)
        here.append((p, start))
        if start <= far:
            runs.append((start, e - start, p))
    return np.array(sorted(runs, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def _scan(part: TextSlice, min_length: int, min_times: int) -> tuple[list[list[dict]], list[str]]:
    """For each text its runs and what is left of it when they are collapsed."""
    start, end = part.runs(~SPACE[part.bytes])
    text = part.row_of(start)
    _, words = np.unique(SpanHash(BYTE_VALUES[part.bytes])(start, end), return_inverse=True)
    runs = find_runs(words, text, min_length, min_times)
    cuts = np.searchsorted(text, np.arange(part.rows + 1))
    owner = text[runs[:, 0]]
    first = np.searchsorted(owner, np.arange(part.rows + 1))
    again = np.zeros(len(words) + 1, np.int64)
    np.add.at(again, runs[:, 0] + runs[:, 2], 1)
    np.add.at(again, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(again[:-1]) == 0
    runs[:, 0] -= cuts[owner]
    # Kept words, each with one space after it, copied by one mask over all bytes.
    flags = np.zeros(len(part.bytes) + 1, np.int8)
    flags[start[kept]] += 1
    np.add.at(flags, end[kept], -1)
    inside = np.cumsum(flags[:-1], dtype=np.int8).astype(bool)
    lengths = (end - start)[kept] + 1
    joined = np.full(int(lengths.sum()), 32, np.uint8)
    letters = np.ones(len(joined), bool)
    letters[np.cumsum(lengths) - 1] = False
    joined[letters] = part.bytes[inside]
    ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(kept))[cuts]]
    whole = joined.tobytes()
    texts = [whole[a: max(a, b - 1)].decode() for a, b in zip(ends.tolist(), ends[1:].tolist())]
    found = [[{"start": s, "length": n, "period": p} for s, n, p in runs[a:b].tolist()] for a, b in zip(first, first[1:])]
    return found, texts


def repeated_runs(docs: DataFrame, *, min_length: int = 6, min_times: int = 4, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id_col``, ``runs`` and ``collapsed``, one row for each row of ``docs``.

    A run is a stretch of at least ``min_length`` words that repeats its first ``period``
    words ``min_times`` times or more and goes on in neither direction; ``start`` counts words
    from 0. Runs come in order of start and period and may overlap. ``collapsed`` has the
    words that no run repeats, joined by single spaces. A null text has no words.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(1)):
                runs, texts = _scan(part, min_length, min_times)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, part.rows), pa.array(runs, kind), pa.array(texts, pa.string())],
                                                 names=[id_col, "runs", "collapsed"])

    made = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, runs {RUNS}, collapsed string"
    return docs.select(id_col, text_col).mapInArrow(run, made)


def repetition_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document the number of its runs, the one that repeats its words most often,
    and digests of all runs and of the collapsed text."""

    def oftener(a: Column, b: Column) -> Column:
        own, other = a["length"] * b["period"], b["length"] * a["period"]
        return (F.when(own != other, F.signum((other - own).cast("double"))).when(a["start"] != b["start"], F.signum((a["start"] - b["start"]).cast("double")))
                .otherwise(F.signum((a["period"] - b["period"]).cast("double")))).cast("int")

    found = repeated_runs(docs, id_col=id_col, text_col=text_col).withColumn("top", F.get(F.array_sort("runs", oftener), F.lit(0)))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(id_col, F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                        F.floor(F.col("top.length") * 1000 / F.col("top.period")).cast("long").alias("exponent_milli"),
                        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
