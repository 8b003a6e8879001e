"""Connected components and SimHash groups against a plain search."""

import random

import pytest

from marketlake.llm.components import connected_components
from marketlake.llm.simhash import drop_near_duplicates, simhash_report, text_fingerprint


def plain_components(nodes, linked):
    """The smallest reachable node of each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("shape", ["random", "path", "star"])
def test_components(spark, shape):
    draw = random.Random(5)
    edges = {"random": [(draw.randrange(200), draw.randrange(200)) for _ in range(150)],
             "path": [(i, i + 1) for i in range(60)],
             "star": [(150, i) for i in range(150)] * 2}[shape]
    links = [(a, b) for a, b in edges if a != b]
    expected = plain_components({n for e in links for n in e}, links)
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == expected
    assert len(found) == len(expected)


def test_component_ids(docs):
    draw = random.Random(9)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        words = draw.choices(vocabulary, k=300)
        for _ in range(6):
            texts.append(" ".join(words))
            words[draw.randrange(300)] = "changed"  # each copy is one word from the one before
    texts += ["", None, " \n", texts[0]]
    rows = list(enumerate(texts, 100))
    draw.shuffle(rows)
    marks = {i: text_fingerprint((t or "").encode()) for i, t in rows}
    linked = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 2]
    expected = plain_components(marks, linked)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_report(docs(rows)).collect()} == {
        i: (f"{marks[i]:016x}", expected[i]) for i in marks}
    assert len(set(expected.values())) < len(marks) - 10
    assert {r["doc_id"] for r in drop_near_duplicates(docs(rows)).collect()} == set(expected.values())
