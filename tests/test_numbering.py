"""Row numbering and indexing: the hot-group path against a plain window."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.operators import sampling
from marketlake.operators.sampling import exact_quantiles, global_index
from marketlake.operators.windows import number_rows

START, SECOND = datetime(2023, 1, 1), timedelta(seconds=1)


def test_hot_group_numbering_matches_window(spark):
    # One made-up order holds most lines; a few others are small; repeats included.
    rows = [("hot", i % 37, f"p{i % 11}") for i in range(600)]
    rows += [("a", 2, "x"), ("a", 1, "y"), ("a", 1, "y"), ("b", None, "z"), ("b", 1, None)]
    df = spark.createDataFrame(rows, "g string, n int, p string").repartition(5)
    order = [F.col("n").asc_nulls_last(), F.col("p").asc_nulls_last()]
    got = number_rows(df, ["g"], order, "rn", hot_rows=100, sample_fraction=1.0)
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    per_group = got.groupBy("g").agg(F.min("rn"), F.max("rn"), F.count("*"),
                                     F.count_distinct("rn")).collect()
    for r in per_group:
        assert r[1] == 1 and r[2] == r[3] == r[4]


def test_global_index_is_consecutive_in_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).cast("string").alias("k"))
    got = global_index(df.repartition(6), [F.col("k").asc()], "i").collect()
    ordered = sorted(got, key=lambda r: r.i)
    assert [r.i for r in ordered] == list(range(1000))
    assert [r.k for r in ordered] == sorted(r.k for r in got)


@pytest.mark.parametrize("rows", [0, 1, 3, 5000])
def test_exact_quantiles_match_the_sorted_values(spark, rows):
    # Made-up values: all different, nearly all equal, and a third of them NULL.
    values = [(Decimal(i * 7919 % 5003) / 100, 2 if i % 50 == 0 else 1, None if i % 3 else START + i * SECOND)
              for i in range(rows)]
    df = spark.createDataFrame(values, "price decimal(21,5), orders bigint, time timestamp_ntz").repartition(5)
    places = [-(-k * rows // 5) - 1 for k in range(1, 5)] if rows else []
    got = exact_quantiles(df, df.columns, 5)
    for i, (column, parsed) in enumerate(zip(df.columns, (Decimal, int, datetime.fromisoformat))):
        present = sorted(row[i] for row in values if row[i] is not None)
        ordered = [None] * (rows - len(present)) + present
        assert [v if v is None else parsed(v) for v in got[column]] == [ordered[p] for p in places]


def test_exact_quantiles_are_right_whatever_the_cuts(spark, monkeypatch):
    monkeypatch.setattr(sampling, "CUT_DISTANCE", 0.0)
    monkeypatch.setattr(sampling, "SKETCH_ACCURACY", 3)
    df = spark.createDataFrame([(i * 7919 % 5003 if i % 9 else None,) for i in range(5000)], "k int").repartition(5)
    ordered = [None] * 556 + sorted(r.k for r in df.collect() if r.k is not None)
    assert exact_quantiles(df, ["k"], 5)["k"] == [str(ordered[k * 1000 - 1]) if k * 1000 > 556 else None
                                                  for k in range(1, 5)]


def test_exact_quantiles_sort_few_rows(spark, monkeypatch):
    sorted_rows = []

    def counted(df, *args):
        sorted_rows.append(df.count())
        return global_index(df, *args)

    monkeypatch.setattr(sampling, "global_index", counted)
    df = spark.range(20_000).select("id", F.lit(1).alias("same"))
    assert exact_quantiles(df, ["id", "same"], 5) == {"id": ["3999", "7999", "11999", "15999"], "same": ["1"] * 4}
    assert len(sorted_rows) == 1 and sorted_rows[0] < 1000
