"""Shared lines against brute force, on rows made up for the tests."""

import collections
import random
import re

import pytest

from dugout.llm import shared_lines

SPACES = " \t\n\x0b\x0c\r"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACES))


def brute_force(texts, documents):
    found = collections.Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    lines = [(t or "").split("\n") for t in texts]
    kept = [[line for line in own if found[key(line)] < documents] for own in lines]
    return [(len(a), len(a) - len(b), "\n".join(b)) for a, b in zip(lines, kept)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    common = ["Home | About", "  all RIGHTS reserved\t", "É tout", "", "x" * 3000]
    made = ["\n".join(rng.choice(common) if rng.random() < 0.4 else f"line {rng.randrange(60)}" for _ in range(rng.randrange(1, 30)))
            for _ in range(80)]
    long = "\n".join(["all rights reserved", *(f"row {i}" for i in range(50_000))])
    return [None, "", "\n", " \n\t\n", "\n\n\n", made[0], made[0], long, *made]


@pytest.mark.parametrize("documents", [1, 2, 10])
def test_matches_brute_force(spark, texts, documents):
    # Repeated and null ids, and columns named like the helpers of the operator.
    rows = [(None if i % 9 == 0 else i // 2, t, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text int, row string").repartition(5)
    found = shared_lines.without_shared_lines(docs, documents=documents).select("row._text", "n_lines", "n_dropped", "kept").collect()
    assert sorted(tuple(r) for r in found) == [(i, *e) for i, e in enumerate(brute_force(texts, documents))]


def test_only_the_text_changes(spark):
    docs = spark.createDataFrame([(1, "a\nMenu", 5), (2, "menu \nb", 6), (3, None, 7)], "doc_id long, text string, kept int")
    out = shared_lines.drop_shared_lines(docs, documents=2)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [(1, "a", 5), (2, "b", 6), (3, None, 7)]


def test_short_keys_stay_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(i, "ok\n--") for i in range(3)], "doc_id long, text string")
    assert {r.text for r in shared_lines.drop_shared_lines(docs, documents=2, min_length=3).collect()} == {"ok\n--"}
    assert shared_lines.drop_shared_lines(docs.limit(0)).count() == 0
