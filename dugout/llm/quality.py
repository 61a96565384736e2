"""Quality rules: statistics of each text, fixed limits, and an isolation forest.

Every text gets counts that quality rules use (words, symbols, repeated lines, repeated
three-word windows). Two fixed limits reject texts outright. The rest is judged by an
isolation forest over rates derived from the counts: a text that few random splits set
apart from the others is anomalous. The score from which a text is rejected comes from
labelled documents: the forest may reject at most a small share of those labelled good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.spans import BYTE_VALUES, SPACE, SpanHash, TextSlice, annotate, filter_texts, mix

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_chars"]
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), np.arange(65, 91))
BINS = 1000


def scan_stats(part: TextSlice) -> dict[str, np.ndarray]:
    """The rule statistics of each text of a slice."""
    data, rows = part.bytes, part.rows
    word = ~SPACE[data]
    character = (data & 0xC0) != 0x80
    starts, ends = part.runs(word)
    row = part.row_of(starts)
    hashed = SpanHash(BYTE_VALUES[data])
    salt = mix(np.arange(rows, dtype=np.uint64) + np.uint64(7))

    # Three-word windows: every word of a window that occurs again in its text counts once.
    words = hashed(starts, ends)
    repeated = np.zeros(len(words), bool)
    if len(words) > 2:
        inside = row[2:] == row[:-2]
        at = np.flatnonzero(inside)
        window = words[at] * np.uint64(3) + mix(words[at + 1]) * np.uint64(5) + mix(mix(words[at + 2])) + salt[row[at]]
        _, place, count = np.unique(window, return_inverse=True, return_counts=True)
        again = at[count[place] > 1]
        for k in range(3):
            repeated[again + k] = True

    # Lines: from a text's start or a newline to the next newline or the text's end.
    newline = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([part.cuts[:-1], newline + 1]))
    line_ends = np.sort(np.concatenate([part.cuts[1:], newline]))
    line_row = np.sort(np.concatenate([np.arange(rows), part.row_of(newline)]))
    in_words = np.concatenate([[0], np.cumsum(word)])
    full = in_words[line_ends] > in_words[line_starts]
    lines = hashed(line_starts[full], line_ends[full]) + salt[line_row[full]]
    _, first = np.unique(lines, return_index=True)
    n_lines = np.bincount(line_row[full], minlength=rows)
    return {
        "n_words": np.bincount(row, minlength=rows),
        "word_chars": part.per_row(word & character),
        "n_symbols": part.per_row(SYMBOL[data]),
        "n_dup_lines": n_lines - np.bincount(line_row[full][first], minlength=rows),
        "n_repeat_words": np.bincount(row[repeated], minlength=rows),
        "n_lines": n_lines,
        "n_upper": part.per_row(UPPER[data]),
        "n_chars": part.per_row(character),
    }


def features(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Rates that do not grow with a text's length, one row a text."""
    words, chars, lines = (np.maximum(stats[c], 1).astype(np.float64) for c in ("n_words", "n_chars", "n_lines"))
    return np.column_stack([
        np.minimum(stats["word_chars"] / words, 40), stats["n_symbols"] / words, stats["n_dup_lines"] / lines,
        stats["n_repeat_words"] / words, stats["n_upper"] / chars,
    ])


@dataclass
class IsolationForest:
    """Random split trees over a bounded sample; short paths mean easily isolated rows.

    Nodes lie in flat arrays, a tree to a row. A leaf points to itself and holds the mean
    path that its remaining rows would add.
    """

    column: np.ndarray
    split: np.ndarray
    child: np.ndarray
    path: np.ndarray
    depth: int
    usual: float

    @staticmethod
    def _mean_path(n: np.ndarray | int) -> np.ndarray:
        n = np.maximum(np.asarray(n, np.float64), 1)
        return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int, sample: int, seed: int) -> IsolationForest:
        rng = np.random.default_rng(seed)
        size = min(sample, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
        nodes = 2 ** (depth + 1)
        column = np.zeros((trees, nodes), np.int64)
        split = np.zeros((trees, nodes))
        child = np.tile(np.arange(nodes), (trees, 1))
        path = np.zeros((trees, nodes))
        for t in range(trees):
            open_nodes = [(0, rows[rng.choice(len(rows), size, replace=False)], 0)]
            free = 1
            while open_nodes:
                node, here, level = open_nodes.pop()
                low, high = (here.min(0), here.max(0)) if len(here) else (np.zeros(1), np.zeros(1))
                varied = np.flatnonzero(high > low)
                if level == depth or not len(varied):
                    path[t, node] = level + cls._mean_path(len(here))
                    continue
                c = rng.choice(varied)
                column[t, node], split[t, node], child[t, node] = c, rng.uniform(low[c], high[c]), free
                left = here[:, c] < split[t, node]
                open_nodes += [(free, here[left], level + 1), (free + 1, here[~left], level + 1)]
                free += 2
        return cls(column, split, child, path, depth, float(cls._mean_path(size)) or 1.0)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; higher is more anomalous."""
        total = np.zeros(len(rows))
        at = np.arange(len(rows))
        for column, split, child, path in zip(self.column, self.split, self.child, self.path):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                below = child[node]
                node = np.where(below == node, node, below + (rows[at, column[node]] >= split[node]))
            total += path[node]
        return 2.0 ** (-total / len(self.path) / self.usual)


@dataclass
class QualityModel:
    """What judges texts: the forest and the score from which it rejects."""

    forest: IsolationForest | None
    limit: float
    min_words: int = 50
    max_repeat_percent: int = 50

    def judge(self, part: TextSlice) -> dict[str, np.ndarray]:
        stats = scan_stats(part)
        failed = (stats["n_words"] < self.min_words) | (
            100 * stats["n_repeat_words"] > self.max_repeat_percent * stats["n_words"])
        score = self.forest.score(features(stats)) if self.forest else np.zeros(part.rows)
        return {**stats, "base_failed": failed, "anomaly": score, "kept": ~failed & (score < self.limit)}


def text_stats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the rule statistics of each row's text (a null text counts as empty)."""
    return annotate(docs, scan_stats, dict.fromkeys(STATS, "long"), id_col, text_col)


def fit_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                sample_rows: int = 20_000, trees: int = 100, tree_rows: int = 256,
                max_good_rejected: float = 0.005, seed: int = 11) -> QualityModel:
    """Fit the forest on a sample of about ``sample_rows`` documents and set its limit from
    every labelled one.

    ``labels`` holds ``id_col`` and ``quality`` (1 good, 0 bad). The limit is the score that
    separates the two best while rejecting at most ``max_good_rejected`` of the good rows
    that pass the fixed limits; without labelled good rows the forest rejects nothing.
    An empty table gives a model without a forest.
    """
    rows = docs.count()
    if not rows:
        return QualityModel(None, 2.0)
    share = min(1.0, sample_rows / rows)
    picked = docs.where(F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    sample = text_stats(picked, id_col, text_col).toPandas()
    if sample.empty:
        return QualityModel(None, 2.0)
    sample = sample.sort_values([id_col, *STATS], na_position="first")
    forest = IsolationForest.fit(features({c: sample[c].to_numpy() for c in STATS}), trees, tree_rows, seed)
    model = QualityModel(forest, 2.0)

    good = labels.where(F.col(id_col).isNotNull() & F.col("quality").isNotNull()).groupBy(id_col).agg(
        F.min("quality").alias("quality"))
    scored = judged(docs.select(id_col, text_col), model, id_col, text_col).where("not base_failed")
    counts = (scored.join(good, id_col).groupBy(F.floor(F.col("anomaly") * BINS).cast("int").alias("bin"))
              .agg(F.sum((F.col("quality") == 1).cast("long")), F.sum((F.col("quality") == 0).cast("long"))).collect())
    table = np.zeros((BINS + 2, 2))
    for b, n_good, n_bad in counts:
        table[b] = n_good, n_bad
    if table[:, 0].sum():
        above = table[::-1].cumsum(0)[::-1] / np.maximum(table.sum(0), 1)  # share at or over each bin's lower edge
        gain = np.where(above[:, 0] <= max_good_rejected, above[:, 1] - above[:, 0], -1.0)
        best = int(np.flatnonzero(gain == gain.max())[-1])
        model.limit = best / BINS if gain[best] > 0 else 2.0
    return model


def judged(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the statistics, ``base_failed`` (a fixed limit rejects the text),
    ``anomaly`` (0 to 1) and ``kept``, one row for each row of ``docs``.

    A null or empty text has no words and is rejected. Repeated rows are judged alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    made = dict.fromkeys(STATS, "long") | {"base_failed": "boolean", "anomaly": "double", "kept": "boolean"}
    return annotate(docs, lambda part: shared.value.judge(part), made, id_col, text_col)


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(docs, lambda part: shared.value.judge(part)["kept"], text_col)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of ``<folder>/documents.parquet`` with limits set from
    ``labels.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judged(docs, model).select("doc_id", *STATS[:5], "base_failed", "kept", "anomaly")
