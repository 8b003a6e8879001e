"""As-of joins: to each row the version of its key that held at the row's time.

Rows and versions are sorted together by key and time, and each row takes over the last
version before it. No row meets more than that one version, however many a key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.sampling import checkpointed
from marketlake.operators.skew import HOT_KEY_ROWS, HOT_KEY_SAMPLE, hot_keys


def as_of_join(rows: DataFrame, versions: DataFrame, by: str, at: str, since: str,
               hot_rows: int = HOT_KEY_ROWS, sample_fraction: float = HOT_KEY_SAMPLE) -> DataFrame:
    """``rows`` with the columns of the latest version whose ``since`` is not after ``at``.

    A NULL ``since`` means since ever. A version that starts at the very time of a row counts.
    Of versions with the same key and time the greatest holds. Rows without a time, or before
    their first version, get NULLs; NULL keys match nothing. No row is lost or doubled.

    Keys that hold very many rows are sorted over several tasks instead of in one.
    """
    columns = [c for c in versions.columns if c not in (by, since)]
    timed = F.col(by).isNotNull() & F.col(at).isNotNull()
    versions = versions.where(F.col(by).isNotNull())
    both = (rows.where(timed).select(by, F.col(at).alias("__at"), F.struct(*rows.columns).alias("__row"))
            .unionByName(versions.select(by, F.col(since).alias("__at"), F.struct(*columns).alias("__version")),
                         allowMissingColumns=True))
    # Versions come before the rows of the same time.
    order = [F.col("__at").asc_nulls_first(), F.col("__row").isNotNull(), F.col("__version")]
    hot = hot_keys(both, [by], hot_rows, sample_fraction)
    if hot is None:
        found = both.withColumn("__held", _last("__version", [by], order))
    else:
        keys = F.broadcast(hot)  # as few as the sample's threshold allows
        found = (both.join(keys, by, "left_anti").withColumn("__held", _last("__version", [by], order))
                 .unionByName(_over_tasks(both.join(keys, by, "left_semi"), by, order)))
    joined = found.where(F.col("__row").isNotNull()).select(
        "__row.*", *[F.col(f"__held.{c}").alias(c) for c in columns])
    return joined.unionByName(rows.where(~timed), allowMissingColumns=True)


def _last(value: str, by: list[str], order: list[Column]) -> Column:
    so_far = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(value, ignorenulls=True).over(so_far)


def _over_tasks(both: DataFrame, by: str, order: list[Column]) -> DataFrame:
    """The same for keys that span tasks: each task carries versions through its slice, and a
    slice that starts without one takes the last version of the tasks before it."""
    part = checkpointed(both.repartitionByRange(by, *order).withColumn("__task", F.spark_partition_id()))
    within = part.withColumn("__held", _last("__version", ["__task", by], order))
    # One row per task and hot key.
    place = F.when(F.col("__version").isNotNull(), F.struct(F.col("__at").isNotNull(), "__at", "__version"))
    closing = part.groupBy("__task", by).agg(F.max(place).alias("__last"))
    before = Window.partitionBy(by).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    opening = closing.select("__task", by, F.last("__last.__version", ignorenulls=True).over(before).alias("__opening"))
    return (within.join(F.broadcast(opening), ["__task", by], "left")
            .withColumn("__held", F.coalesce("__held", "__opening")).drop("__task", "__opening"))
