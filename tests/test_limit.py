"""The ordered limit with and without a sampled cut-off."""

import pytest

from marketlake.operators.sampling import limit_rows


@pytest.fixture(scope="module")
def keyed(spark):
    # 4,000 rows, every key four times, and three rows without a key.
    rows = [(f"{(i * 7919) % 1000:04d}", i) for i in range(4000)] + [(None, -1 - i) for i in range(3)]
    return spark.createDataFrame(rows, "key string, value int").repartition(4).cache()


@pytest.mark.parametrize("n", [1, 50, 1500, 3999, 10_000])
def test_first_rows_by_key(keyed, n):
    everything = sorted((r.key or "" for r in keyed.collect()))
    got = limit_rows(keyed, n, "key", sample_rows=400).collect()
    assert [r.key or "" for r in got] == everything[:n]
    assert len({r.value for r in got}) == len(got)


def test_few_rows_reach_the_sort(keyed):
    plan = limit_rows(keyed, 50, "key", sample_rows=400)._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in plan and "<=" in plan


def test_no_rows(keyed):
    assert limit_rows(keyed.where("false"), 5, "key").count() == 0
