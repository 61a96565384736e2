"""License scans: template markup compiled to automata over words.

A template's optional regions become branches that skip them and its replaceable regions
become steps that accept any word. A text carries the licence if its words lead the
automaton from start to end, so every mandatory word has to be there, in order. Next to
this, short phrases that name a licence are found wherever their words stand together.
"""

from __future__ import annotations

import functools
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from dugout.llm.license_templates import NAMES, PHRASES, all_templates
from dugout.llm.spans import BYTE_VALUES, LOWER, SpanHash, TextSlice, annotate

# Digits, letters and every byte of non-ASCII characters make words.
WORD = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
ANY = None


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return SpanHash(BYTE_VALUES[data])(starts, ends)


def _words(text: str) -> list[int]:
    data = LOWER[np.frombuffer(text.encode(), np.uint8)]
    edge = np.flatnonzero(np.diff(np.concatenate([[0], WORD[data], [0]])))
    return word_hashes(data, edge[::2], edge[1::2]).tolist()


class Automaton:
    """Accepts the word sequences that a template allows. A state is a place in the
    template; ``skips`` are the places that can follow it without reading a word."""

    def __init__(self, template: str):
        self.steps: list[int | None] = []
        skips: dict[int, list[int]] = {}
        opened: list[int] = []
        for item in re.split(r"(<<.*?>>)", template):
            if item == "<<beginOptional>>":
                opened.append(len(self.steps))
            elif item == "<<endOptional>>":
                skips.setdefault(opened.pop(), []).append(len(self.steps))
            elif item.startswith("<<var;"):
                least, most = map(int, item[6:-2].split("-"))
                end = len(self.steps) + most
                for k in range(least, most):
                    skips.setdefault(len(self.steps) + k, []).append(end)
                self.steps += [ANY] * most
            else:
                self.steps += _words(item)
        if opened:
            raise ValueError("an optional region of the template is not closed")
        self.end = len(self.steps)
        self.reach = []
        for state in range(self.end + 1):
            seen, todo = set(), [state]
            while todo:
                at = todo.pop()
                if at not in seen:
                    seen.add(at)
                    todo += skips.get(at, [])
            self.reach.append(frozenset(seen))
        self.heads = {self.steps[s] for s in self.reach[0] if s < self.end}
        if ANY in self.heads or self.end in self.reach[0]:
            raise ValueError("a template has to begin with mandatory words")

    def match(self, words: np.ndarray, at: int, stop: int) -> int:
        """The end of the longest match that begins at word ``at``, or -1."""
        states, found = self.reach[0], -1
        while states:
            if self.end in states:
                found = at
            if at == stop:
                break
            word = int(words[at])
            states = {r for s in states if s < self.end and self.steps[s] in (word, ANY) for r in self.reach[s + 1]}
            at += 1
        return found


@functools.cache
def _compiled(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, Automaton]]:
    return [(label, Automaton(wording)) for label, wording in templates]


def _places(words: np.ndarray, row: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Where the words of ``phrase`` stand consecutively in one row."""
    n = max(0, len(words) - len(phrase) + 1)
    hit = row[:n] == row[len(phrase) - 1:]
    for k, word in enumerate(phrase):
        hit &= words[k: k + n] == np.uint64(word)
    return np.flatnonzero(hit)


def scan_licenses(templates: tuple[tuple[str, str], ...], part: TextSlice) -> dict[str, object]:
    data, rows = LOWER[part.bytes], part.rows
    starts, ends = part.runs(WORD[data])
    row = part.row_of(starts)
    words = word_hashes(data, starts, ends)
    n_words = np.bincount(row, minlength=rows)
    begin = np.cumsum(n_words) - n_words

    n_base = np.zeros(rows, np.int64)
    first, last = np.full(rows, np.iinfo(np.int64).max), np.full(rows, -1)
    base: list[set[str]] = [set() for _ in range(rows)]
    for phrase, label in PHRASES.items():
        at = _places(words, row, _words(phrase))
        np.add.at(n_base, row[at], 1)
        np.minimum.at(first, row[at], at - begin[row[at]])
        np.maximum.at(last, row[at], at - begin[row[at]])
        for r in set(row[at].tolist()):
            base[r].add(label)
    named = [set(x) for x in base]
    for name, label in NAMES.items():
        for r in set(row[_places(words, row, _words(name))].tolist()):
            named[r].add(label)

    more: list[set[str]] = [set() for _ in range(rows)]
    for label, automaton in _compiled(templates):
        for at in np.flatnonzero(np.isin(words, np.array(list(automaton.heads), np.uint64))).tolist():
            r = int(row[at])
            if label not in more[r] and automaton.match(words, at, int(begin[r] + n_words[r])) >= 0:
                more[r].add(label)
    none = n_base == 0
    return {
        "n_words": n_words, "n_base": n_base,
        "first_word": np.ma.masked_array(first, none), "last_word": np.ma.masked_array(last, none),
        "base_labels": [",".join(sorted(x)) for x in base],
        "labels": [",".join(sorted(x | y)) for x, y in zip(named, more)],
        "score": [1.0 if y else 0.5 if x else 0.0 for x, y in zip(named, more)],
    }


def license_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What each row's whole text says about its licence, one row for each row of ``docs``.

    ``n_base`` counts the places of licence phrases, ``first_word`` and ``last_word`` are the
    first and last of them (null without one), ``base_labels`` their labels. ``labels`` adds
    those of names standing alone and of matching templates. ``score`` is 1 with a template,
    0.5 with phrases or names only, else 0. A null text counts as empty.
    """
    made = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
            "base_labels": "string", "labels": "string", "score": "double"}
    return annotate(docs, functools.partial(scan_licenses, all_templates()), made, id_col, text_col)


def license_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every document for licence notices."""
    return license_labels(spark.read.parquet(f"{folder}/documents.parquet"))
