"""Line rules on lines written for them, and the verdict against plain Python."""

import re
import time

import pytest
from pyspark.sql import functions as F

from marketlake.llm.quality_rules import clean_documents, line_passes, measured

PROSE = [
    "The river rose slowly, and by noon the lower fields were under water.",
    "Am Abend gingen sie wieder nach Hause.",
    "Elle a dit que oui!",
    "short line",
    "He said C++ and F# were both fine.",
    "We use cookies " + "and many other words in a long sentence about baking them " * 3 + "at home.",
]
FAILING = {
    "decorated": "*** SALE *** now ###",
    "few letters": "12 34 56 78 - 90",
    "no sentence mark": "word " * 45,
    "menu": "Home | Products | News | Contact",
    "breadcrumb": "Home > Garden > Tools",
    "said over and over": "buy buy buy buy buy now",
    "English notice": "Copyright 2020. All rights reserved.",
    "German notice": "Alle Rechte vorbehalten.",
    "French button": "Lire la suite",
    "Spanish policy": "Política de Privacidad",
}


@pytest.fixture(scope="module")
def verdicts(spark):
    lines = [*PROSE, *FAILING.values()]
    rows = spark.createDataFrame([(line,) for line in lines], "line string").select("line", line_passes(F.col("line")))
    return dict(map(tuple, rows.collect()))


@pytest.mark.parametrize("line", PROSE)
def test_prose_passes(verdicts, line):
    assert verdicts[line]


@pytest.mark.parametrize("rule", FAILING)
def test_rule_fails_its_line(verdicts, rule):
    assert not verdicts[FAILING[rule]]


def test_verdict(docs):
    good = " ".join(f"Sentence number {i} says something else about w{i}." for i in range(10))
    notice = "Click here to read more."
    texts = [good, good + "\n" + notice, "\n".join([good[:120]] + [notice] * 12), "too short", None, "\n".join([good] * 3)]
    rows = {r["doc"]["doc_id"]: r for r in measured(docs(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        repeated = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (rows[i]["n_words"], rows[i]["n_repeat_words"], rows[i]["base_failed"]) == (len(words), len(repeated), failed)
    assert [rows[i]["kept"] for i in range(6)] == [True, True, False, False, False, False]
    cleaned = {r["doc_id"]: r["text"] for r in clean_documents(docs(list(enumerate(texts)))).collect()}
    assert cleaned == {0: good, 1: good}


@pytest.mark.parametrize("character", ["=", "x", " ", "|", "x ", "= "])
def test_long_lines_take_seconds(docs, character):
    line = character * (1_000_000 // len(character)) + "a"
    start = time.monotonic()
    assert clean_documents(docs([(1, line)])).count() == 0
    assert time.monotonic() - start < 60


def test_measures_are_computed_once(docs):
    plan = clean_documents(docs([(1, "a")]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(") == measured(docs([(1, "a")]))._jdf.queryExecution().optimizedPlan().toString().count("aggregate(")
