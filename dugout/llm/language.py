"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts (up to three bytes back) holds how often each
byte followed. A byte's probability comes from the longest context seen in training; a
byte new to a context pays that context's escape probability and is predicted from the
next shorter one, among the bytes not excluded already. The language whose frozen
statistics give a text the shortest code is predicted.

Because the statistics are frozen, the code length of every byte in every context of the
tree is computed once. Scoring a text is then two table lookups for each byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.spans import TextSlice, annotate, filter_texts, slices

UNKNOWN = "und"
# Letters keep one symbol each whatever their case, every byte of a non-ASCII character
# keeps its own, and all other ASCII bytes are one gap symbol, 0.
SYMBOL = np.zeros(256, np.int64)
SYMBOL[97:123] = SYMBOL[65:91] = np.arange(1, 27)
SYMBOL[128:] = np.arange(27, 155)
SIZE = 155
ASCII_LETTER = (SYMBOL > 0) & (np.arange(256) < 128)
# The part of the labelled sample that sets the limits, from how many texts on, how far above
# nearly all of it a limit lies, and how much more a text of one byte may need.
HELD_OUT, HOLD_OUT_FROM, MARGIN, SLACK = 0.2, 20, 1.35, 4.0


def contexts(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """For each byte its symbol and the number of the three symbols before it; a text
    starts after gaps."""
    symbol = SYMBOL[part.bytes]
    before, context = symbol, np.zeros(len(symbol), np.int64)
    heads = part.cuts[:-1][part.cuts[:-1] < len(symbol)]
    for k in range(3):
        before = np.concatenate([[0], before[:-1]]) if len(before) else before
        before[heads] = 0
        context += before * SIZE**k
    return symbol, context


class ContextTree:
    """The statistics of one language. ``node`` finds the longest known context of three
    symbols; ``bits`` holds, for each context and next symbol, the code length."""

    def __init__(self, gram: np.ndarray, count: np.ndarray, max_contexts: int):
        """``gram`` numbers four symbols in a row, of which the last was predicted. Of the
        contexts of three symbols the ``max_contexts`` most frequent are kept."""
        weight = np.bincount(gram // SIZE, count, SIZE**3)
        deep = np.argsort(-weight, kind="stable")[:max_contexts]
        deep = np.sort(deep[weight[deep] > 0])
        pairs = np.unique(deep % SIZE**2)
        nodes = [np.zeros(1, np.int64), np.arange(SIZE), pairs, deep]
        first = np.cumsum([0, *map(len, nodes)])
        self.node = np.tile(first[1] + nodes[1], SIZE**2).astype(np.uint16 if first[-1] < 1 << 16 else np.int32)
        by_pair = self.node.reshape(SIZE, SIZE**2)
        by_pair[:, pairs] = first[2] + np.arange(len(pairs))
        self.node[deep] = first[3] + np.arange(len(deep))

        bits, shorter, parents = [], np.full((1, SIZE), 1 / SIZE), np.zeros(1, np.int64)
        for order, known in enumerate(nodes):
            place = np.minimum(np.searchsorted(known, gram // SIZE % SIZE**order), len(known) - 1)
            hit = known[place] == gram // SIZE % SIZE**order if len(known) else np.zeros(len(gram), bool)
            seen = np.zeros((len(known), SIZE))
            np.add.at(seen, (place[hit], gram[hit] % SIZE), count[hit])
            if order:
                parents = np.searchsorted(nodes[order - 1], known % SIZE ** (order - 1))
            back = shorter[parents]
            total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
            rest = np.where(seen > 0, 0, back)
            left = rest.sum(1, keepdims=True)
            # Where every symbol was seen there is nothing to escape to.
            escape = np.where(left > 0, kinds / np.maximum(total + kinds, 1), 0)
            chance = np.where(seen > 0, seen / np.maximum(total, 1) * (1 - escape), rest / np.maximum(left, 1e-300) * escape)
            shorter = np.where(total > 0, chance, back)
            bits.append(-np.log2(shorter))
        self.bits = np.concatenate(bits).astype(np.float32).ravel()

    def lengths(self, part: TextSlice, symbol: np.ndarray, context: np.ndarray) -> np.ndarray:
        """The code length of each text."""
        found = np.zeros(part.rows)
        full = np.flatnonzero(part.cuts[1:] > part.cuts[:-1])
        if len(full):
            found[full] = np.add.reduceat(self.bits[self.node[context].astype(np.int64) * SIZE + symbol], part.cuts[full], dtype=np.float64)
        return found


@dataclass
class LanguageModel:
    """One tree for each language. Texts of a language need up to about ``limits`` bits a byte."""

    languages: list[str]
    trees: list[ContextTree]
    limits: np.ndarray

    def predict(self, part: TextSlice) -> dict[str, np.ndarray]:
        """The likeliest language of each text, its share of the probability, the ``bits`` a byte
        that the text needs in it, and whether that is usual for the language."""
        symbol, context = contexts(part)
        lengths = np.stack([t.lengths(part, symbol, context) for t in self.trees], axis=1) if self.trees else np.zeros((part.rows, 1))
        best = lengths.argmin(1)
        score = 1 / np.exp2(np.maximum(lengths.min(1, keepdims=True) - lengths, -1000)).sum(1)
        letters = part.per_row(ASCII_LETTER[part.bytes]) > 0
        for i in np.flatnonzero(~letters & (part.cuts[1:] > part.cuts[:-1])):
            text = part.bytes[part.cuts[i]: part.cuts[i + 1]].tobytes().decode("utf-8", "replace")
            letters[i] = any(map(str.isalpha, text))
        names = np.array([*self.languages, UNKNOWN], dtype=object)
        known = letters & bool(self.languages)
        size = np.maximum(np.diff(part.cuts), 1)
        bits = lengths.min(1) / size
        # The average over a short text varies more.
        usual = known & (bits <= np.append(self.limits, 0)[np.where(known, best, -1)] + SLACK / np.sqrt(size))
        return {"lang_pred": names[np.where(known, best, len(self.languages))], "score": np.where(known, score, 0.0), "bits": bits, "usual": usual}


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language = batch.column(0).to_numpy(zero_copy_only=False)
        for start, part in slices(batch.column(1)):
            symbol, context = contexts(part)
            own = language[start: start + part.rows][part.row_of(np.arange(len(symbol)))] if len(symbol) else symbol
            key, count = np.unique((own * SIZE**3 + context) * SIZE + symbol, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(count)], names=["gram", "n"])


def fit_language(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", *, rows_per_language: int = 2_500,
                 max_grams: int = 200_000, max_contexts: int = 8_000, seed: int = 3) -> LanguageModel:
    """Learn every non-null language of ``docs`` from a sample of about
    ``rows_per_language`` whole texts each.

    The counts are summed on the cluster; the driver receives the ``max_grams`` most
    frequent grams of each language, and its tree keeps its ``max_contexts`` most frequent
    contexts, so a rare language loses nothing to a common one. A fifth of the sample is
    left out of the counts and tells how many bits a byte the texts of a language need; a
    language with fewer than ``HOLD_OUT_FROM`` texts has no such limit. A table without labelled
    texts gives a model that answers ``und``.
    """
    docs = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = sorted((r[0], r[1]) for r in docs.groupBy(lang_col).count().collect())
    if not sizes:
        return LanguageModel([], [], np.zeros(0))
    languages = [name for name, _ in sizes]
    number = F.create_map(*[F.lit(x) for i, name in enumerate(languages) for x in (name, i)])
    share = F.create_map(*[F.lit(x) for name, n in sizes for x in (name, min(1.0, rows_per_language / n))])
    held = F.create_map(*[F.lit(x) for name, n in sizes for x in (name, HELD_OUT if n >= HOLD_OUT_FROM else 0.0)])

    def draw(salt: int) -> Column:
        return F.pmod(F.xxhash64(F.col(text_col), F.lit(salt)), F.lit(1 << 20)) / F.lit(float(1 << 20))

    picked = docs.where(draw(seed) < share[F.col(lang_col)])
    out = draw(seed + 1) < held[F.col(lang_col)]
    grams = (picked.where(~out).select(number[F.col(lang_col)].cast("long"), text_col).mapInArrow(_count_grams, "gram long, n long")
             .groupBy("gram").agg(F.sum("n").alias("n")).withColumn("language", F.floor(F.col("gram") / SIZE**4)))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
    table = grams.withColumn("rank", rank).where(F.col("rank") <= max_grams).select("language", "gram", "n").toPandas()
    own = {k: (g["gram"].to_numpy(np.int64) % SIZE**4, g["n"].to_numpy(np.int64)) for k, g in table.groupby("language")}
    none = np.zeros(0, np.int64)
    trees = [ContextTree(*own.get(k, (none, none)), max_contexts) for k in range(len(languages))]
    model = LanguageModel(languages, trees, np.full(len(languages), np.inf))
    judged = identify(picked.where(out), model, lang_col, text_col, more={"bits": "double"}).where(F.col(lang_col) == F.col("lang_pred"))
    for r in judged.groupBy(lang_col).agg(F.percentile("bits", 0.99).alias("bits")).collect():
        model.limits[languages.index(r[0])] = r["bits"] * MARGIN
    return model


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
             more: dict[str, str] | None = None) -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (the language's share of the probability),
    one row for each row of ``docs``. A null text and one without letters get ``und``, 0.
    ``more`` names further columns of :meth:`LanguageModel.predict` with their types.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, lambda part: shared.value.predict(part), {"lang_pred": "string", "score": "double"} | (more or {}), id_col, text_col)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` in a language that the model recognises with ``min_score`` or
    more, with all their columns unchanged. Texts that need many more bits than others of
    that language, such as random letters or a language never learned, are dropped too.
    A language with only some dozens of texts has a loose limit, which such texts may pass."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def known(part: TextSlice) -> np.ndarray:
        found = shared.value.predict(part)
        return found["usual"] & (found["score"] >= min_score)

    return filter_texts(docs, known, text_col)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document. A quarter of the documents, chosen by a
    checksum of their ids, is held out of training so that accuracy can be measured."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language(docs.where(~held_out))
    return identify(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
