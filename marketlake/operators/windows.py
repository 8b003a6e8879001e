"""Numbering rows within groups, safe for groups of any size.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a group to
one task. That is right for ordinary groups and wrong for a group holding a large
share of the table. ``number_rows`` numbers ordinary groups with the window, and
groups above ``hot_rows`` by a range-partitioned sort instead: each task numbers its slice of
the hot group and adds the number of that group's rows held by earlier tasks.
Hot groups are found from a sample (see ``operators.skew``); the numbering is exact
whichever path a group takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.sampling import checkpointed
from marketlake.operators.skew import HOT_KEY_SAMPLE, hot_keys

DEFAULT_HOT_ROWS = 2_000_000


def number_rows(df: DataFrame, by: list[str], order: list[Column], name: str = "row_number",
                hot_rows: int = DEFAULT_HOT_ROWS,
                sample_fraction: float = HOT_KEY_SAMPLE) -> DataFrame:
    """Add ``name`` = 1..n within each group of ``by`` in ``order``.

    ``order`` should be a total order up to exact repeats; tied rows are then
    interchangeable and any numbering of them gives the same result.
    """
    window = Window.partitionBy(*by).orderBy(*order)
    hot = hot_keys(df, by, hot_rows, sample_fraction)
    if hot is None:
        return df.withColumn(name, F.row_number().over(window))
    hot_keys_b = F.broadcast(hot)
    ordinary = (df.join(hot_keys_b, by, "left_anti")
                .withColumn(name, F.row_number().over(window)))
    heavy = _number_by_range(df.join(hot_keys_b, by, "left_semi"), by, order, name)
    return ordinary.unionByName(heavy)


def _number_by_range(df: DataFrame, by: list[str], order: list[Column], name: str) -> DataFrame:
    columns = df.columns
    keys = [F.col(c) for c in by] + list(order)
    part = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
            .withColumn("__pid", F.spark_partition_id())
            .withColumn("__local", F.monotonically_increasing_id()
                        - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    # Materialise once so partition ids and positions stay fixed if a task reruns.
    part = checkpointed(part)
    stats = part.groupBy("__pid", *by).agg(F.count(F.lit(1)).alias("__n"),
                                           F.min("__local").alias("__first"))
    before = Window.partitionBy(*by).orderBy("__pid").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    # One row per (task, hot group): bounded by partitions x hot keys.
    joined = part.join(F.broadcast(stats.select("__pid", *by, "__offset", "__first")),
                       ["__pid", *by])
    number = (F.col("__offset") + F.col("__local") - F.col("__first") + 1).cast("int")
    return joined.select(*columns, number.alias(name))
