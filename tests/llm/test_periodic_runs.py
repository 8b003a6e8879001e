"""Periodic runs against a search of every lag."""

import random

import numpy as np

from marketlake.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words, min_words=12, min_repeats=2):
    found = {}
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(min_words, min_repeats * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e, q) for (s, e), q in found.items())


def looped_words(draw):
    """Random words, some stretches of which repeat."""
    n, kinds = draw.choice([0, 1, 5, 12, 30, 80, 200]), draw.choice([1, 2, 2, 3, 5, 50])
    words = [draw.randrange(kinds) for _ in range(n)]
    for _ in range(draw.randint(0, 3) if n > 4 else 0):
        a = draw.randrange(n)
        p = draw.randint(1, max(1, (n - a) // 2))
        for i in range(a, draw.randint(a, n)):
            words[i] = words[a + (i - a) % p]
    return words


def test_equals_search_of_every_lag():
    draw = random.Random(8)
    for limits in [(12, 2)] * 300 + [(6, 3), (5, 2), (30, 2), (4, 4)] * 40:
        docs = [looped_words(draw) for _ in range(draw.randint(1, 5))]
        lengths = np.array([len(words) for words in docs])
        found = find_runs(np.array(sum(docs, []), np.int64), lengths, *limits)
        expected, begin = [], 0
        for words in docs:
            expected += [(s + begin, e + begin, q) for s, e, q in plain_runs(words, *limits)]
            begin += len(words)
        assert [tuple(run) for run in found.tolist()] == sorted(expected, key=lambda r: (r[0], r[2]))


def test_one_word_very_often():
    found = find_runs(np.zeros(1_000_000, np.int64), np.array([1_000_000]))
    assert found.tolist() == [[0, 1_000_000, 1]]


def test_texts(spark):
    rows = [(1, "so " + "on and " * 8 + "off"), (2, None), (3, " \n\t"), (4, "too short a text"), (4, "too short a text"),
            (None, "x y  " * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 AS runs", "8 AS n_words")
    found = {(r["doc_id"], r["n_words"], tuple(map(tuple, r["runs"])), r["collapsed"])
             for r in periodic_runs(docs, batch_words=10).collect()}
    assert found == {(1, 18, ((1, 16, 2),), "so on and off"), (2, 0, (), ""), (3, 0, (), ""),
                     (4, 4, (), "too short a text"), (None, 40, ((0, 40, 1),), "x y")}
    assert periodic_runs(docs).count() == 6
    assert periodic_runs(docs.where("false")).count() == 0
