"""Token counts under a unigram model, solved once for each shared prefix.

A text's tokens are those of its most probable segmentation, each token's probability
falling with its rank in the vocabulary (Zipf's law). Distinct pre-tokens are put in
alphabetical order, which walks their trie depth first: the best score of every prefix is
kept on a stack, and a word only solves the bytes in which it differs from the one before.
"""

from __future__ import annotations

import hashlib
import math
from os.path import commonprefix

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from dugout.llm.bpe import ByteBPE, vocabulary
from dugout.llm.pretokens import Pretokens, WordTable
from dugout.llm.spans import TextSlice, annotate


class UnigramCounter:
    """Counts the tokens of words. ``scores`` gives each piece's log-probability; every
    single byte must have one."""

    def __init__(self, scores: dict[bytes, float]):
        self.scores = {piece.decode("latin-1"): s for piece, s in scores.items()}
        self.longest = max(map(len, self.scores))

    def counts(self, words: list[str]) -> list[list[int]]:
        """The number of tokens of each word; of equally probable ones, the fewest."""
        pieces = [w.encode().decode("latin-1") for w in words]
        found: list[list[int]] = [[0]] * len(words)
        best = [(0.0, 0)]  # for each prefix of the word before: score, and tokens below zero
        before = ""
        for k in sorted(range(len(pieces)), key=pieces.__getitem__):
            word = pieces[k]
            del best[len(commonprefix((before, word))) + 1:]
            for end in range(len(best), len(word) + 1):
                top = (-math.inf, 0)
                for start in range(max(0, end - self.longest), end):
                    score = self.scores.get(word[start:end])
                    if score is not None:
                        option = (best[start][0] + score, best[start][1] - 1)
                        if option > top:
                            top = option
                best.append(top)
            found[k] = [-best[-1][1]]
            before = word
        return found


def zipf_scores(vocab: str) -> dict[bytes, float]:
    """Log-probabilities in inverse proportion to rank, in the vocabulary's order."""
    bpe = ByteBPE(vocab)
    total = math.log(sum(1 / (r + 1) for r in range(len(bpe.ids))))
    return {piece: -math.log(r + 1) - total for r, (piece, _) in enumerate(sorted(bpe.ids.items(), key=lambda x: x[1]))}


_tables: dict[str, WordTable] = {}


def _count(part: TextSlice, vocab: str) -> dict[str, np.ndarray]:
    key = hashlib.sha256(vocab.encode()).hexdigest()
    if key not in _tables:
        _tables[key] = WordTable(UnigramCounter(zipf_scores(vocab)).counts)
    table = _tables[key]
    tokens = Pretokens(part)
    starts, _ = table.look_up(tokens)
    return {"n_pretokens": np.bincount(tokens.rows, minlength=part.rows),
            "n_tokens": np.bincount(tokens.rows, table.values[starts], part.rows).astype(np.int64)}


def count_tokens(docs: DataFrame, vocab: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_pretokens`` and ``n_tokens``, one row for each row of ``docs``; a null
    or empty text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocab)
    return annotate(docs, lambda part: _count(part, shared.value), {"n_pretokens": "long", "n_tokens": "long"}, id_col, text_col)


def token_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary())
