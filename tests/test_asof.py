"""As-of joins against a search of all versions."""

import datetime as dt
import random

import pytest

from marketlake.operators.asof import as_of_join


def day(n):
    return n and dt.datetime(2023, 1, n)


@pytest.mark.parametrize("hot_rows, fraction", [(5_000_000, 0.001), (1, 1.0)])  # the second spreads every key over tasks
def test_equals_search_of_versions(spark, hot_rows, fraction):
    draw = random.Random(6)
    rows = [(i, draw.choice(["a", "a", "a", "b", "c", None]), draw.choice([None, *range(1, 20)])) for i in range(400)]
    rows += rows[:20]
    versions = sorted({(draw.choice(["a", "a", "b", "d"]), draw.choice([None, *range(1, 20)])) for _ in range(30)}, key=str)
    versions = [(k, since, n if n % 5 else None) for n, (k, since) in enumerate(versions)]
    left = spark.createDataFrame([(i, k, day(t)) for i, k, t in rows], "id int, key string, bought timestamp_ntz")
    right = spark.createDataFrame([(k, day(s), n) for k, s, n in versions], "key string, since timestamp_ntz, n int")

    def held(key, time):
        known = [(s or 0, n) for k, s, n in versions if k == key and (s or 0) <= time] if time else []
        return max(known, key=lambda v: v[0])[1] if known else None

    found = as_of_join(left.repartition(4), right, "key", "bought", "since", hot_rows, fraction)
    assert found.columns == ["id", "key", "bought", "n"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((i, k, day(t), held(k, t))) for i, k, t in rows)
