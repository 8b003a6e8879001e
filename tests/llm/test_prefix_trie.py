"""The prefix trie against one built in plain Python."""

import random
from collections import defaultdict

import pytest

from marketlake.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_nodes(paths):
    """The expected nodes for ``paths``, the turns of each conversation by id."""
    members = defaultdict(list)
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        below = [totals[p] for p in members if p and p[:-1] == path]
        saved = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        totals[path] = (len(below), sum(b[1] for b in below) or 1, saved + sum(b[2] for b in below))
    return {(members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), *totals[p]) for p in members}


@pytest.mark.parametrize("limits", [{}, {"shards": 4, "queue_items": 3}])
def test_equals_plain_trie(spark, monkeypatch, limits):
    monkeypatch.setattr(trie, "BLOCK_TURNS", 5)  # longer conversations are hashed in blocks
    draw = random.Random(3)
    # Made-up chat turns: many conversations share openings, some are equal, one has no turns.
    paths = {c: tuple((draw.choice(["user", "tool"]), draw.choice(["a", "bé"])) for _ in range(draw.choice([1, 2, 3, 14])))
             for c in range(10, 70)}
    paths |= {70 + c: paths[12] for c in range(20)}
    rows = [(c, t, *turn) for c, path in paths.items() for t, turn in enumerate(path)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(5,), (12,), (None,)], "conv_id long")
    nodes, ends = trie.prefix_trie(turns, ids, **limits)
    expected = plain_nodes(paths | {5: ()})
    assert {tuple(r) for r in nodes.collect()} == expected
    by_path = {}
    for c, path in sorted(paths.items()):
        by_path.setdefault(path, min(x for x, p in paths.items() if p[:len(path)] == path))
    assert {tuple(r) for r in ends.collect()} == {(c, by_path[p], len(p)) for c, p in paths.items()} | {(5, 5, 0)}


def test_odd_turns(spark):
    # Made-up turns: null numbers come first, nulls equal empty texts, repeats are turns of their own.
    rows = [(1, 0, "user", "hi"), (1, None, None, None), (2, None, "", ""), (2, 3, "user", "hi"), (2, 3, "user", "hi"),
            (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS depth", "2 AS a", "3 AS n_convs")
    nodes, _ = trie.prefix_trie(turns)
    empty = ("", "")
    assert {tuple(r) for r in nodes.collect()} == plain_nodes(
        {1: (empty, ("user", "hi")), 2: (empty, ("user", "hi"), ("user", "hi"))})
    nodes, ends = trie.prefix_trie(turns.where("false"))
    assert nodes.count() == ends.count() == 0


def test_queue_spills_in_order():
    queue = trie.SpillingQueue(max_items=7)
    draw = random.Random(1)
    waiting = defaultdict(list)
    for key in range(300):
        assert sorted(queue.pop((key,))) == sorted(waiting.pop(key, []))
        for _ in range(draw.randint(0, 4)):
            to, value = key + draw.randint(1, 40), (draw.random(),)
            queue.push((to,), value)
            waiting[to].append(value)
    assert queue.runs
