"""Repeated runs against brute force, on words made up for the tests."""

import random
import time

import numpy as np
import pytest

from dugout.llm import repetition


def brute_force(words, min_length, min_times):
    """Every longest stretch for each period; of equal stretches the smallest period."""
    found = {}
    for p in range(1, len(words)):
        i = 0
        while i < len(words) - p:
            j = i
            while j < len(words) - p and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(min_length, min_times * p):
                found.setdefault((i, j + p), p)
            i = max(j, i + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


@pytest.mark.parametrize("min_length, min_times", [(2, 2), (3, 3), (6, 4)])
def test_runs_match_brute_force(min_length, min_times):
    rng = random.Random(min_length)
    for _ in range(300):
        texts = [[rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(40))] for _ in range(3)]
        words, text = np.array(sum(texts, []), np.int64), np.repeat(np.arange(3), [len(t) for t in texts])
        offsets = np.cumsum([0] + [len(t) for t in texts])
        expected = [(s + o, n, p) for t, o in zip(texts, offsets) for s, n, p in brute_force(t, min_length, min_times)]
        assert [tuple(r) for r in repetition.find_runs(words, text, min_length, min_times).tolist()] == expected


def test_one_word_repeated_takes_no_quadratic_time():
    began = time.perf_counter()
    runs = repetition.find_runs(np.zeros(400_000, np.int64), np.zeros(400_000, np.int64), 6, 4)
    assert runs.tolist() == [[0, 400_000, 1]] and time.perf_counter() - began < 20


def test_texts_are_collapsed(spark):
    texts = {1: None, 2: "", 3: " \n", 4: "one two", 5: "go " * 6 + "é ü", 6: "x a b a b\na b  a b c", 7: "go " * 5, 8: "w " * 70_000,
             9: "A a A a A a"}
    rows = [(k, t, "x") for k, t in texts.items()] + [(4, texts[4], "x"), (None, texts[5], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = repetition.repeated_runs(docs)
    assert found.columns == ["doc_id", "runs", "collapsed"] and found.count() == len(rows)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    assert got == {1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([], "one two"), 5: ([(0, 6, 1)], "go é ü"), None: ([(0, 6, 1)], "go é ü"),
                   6: ([(1, 8, 2)], "x a b c"), 7: ([], "go go go go go"), 8: ([(0, 70_000, 1)], "w"), 9: ([], "A a A a A a")}
    assert repetition.repeated_runs(docs.limit(0)).count() == 0


def test_report_names_the_run_with_most_rounds(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 9 + "d " * 9), (2, "plain")], "doc_id long, text string")
    rows = {r.doc_id: tuple(r)[1:6] for r in repetition.repetition_report(docs).collect()}
    assert rows == {1: (3, 8, 9, 1, 9000), 2: (0, None, None, None, None)}
