"""Ordered limits, consecutive indexes and repeatable sampling with replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.rules import DEFAULT_SEED, seeded_hash
from marketlake.operators.joins import bounded_broadcast

# Keys that the cut-off of an ordered limit is taken from, about.
CUTOFF_SAMPLE_ROWS = 10_000

# The cuts around a quantile lie this share of the rows away from it. They come from a sketch
# that is off by about one in SKETCH_ACCURACY rows, so the quantile is between them.
CUT_DISTANCE = 0.002
SKETCH_ACCURACY = 1_000


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder and cut its
    lineage, so later reads see exactly the same rows even if tasks rerun."""
    return df.checkpoint(eager=True)


def limit_rows(df: DataFrame, n: int, key: str, sample_rows: int = CUTOFF_SAMPLE_ROWS) -> DataFrame:
    """The first ``n`` rows by ``key``, NULLs first.

    Every task would send its own first ``n`` rows to the final sort. Where the frame is much
    larger than ``n``, rows beyond a cut-off taken from a sample of the keys are therefore
    left out first. The sample only saves work: a cut-off that leaves fewer than ``n`` rows
    is not used.
    """
    total = df.count()
    if total > max(2 * n, sample_rows):
        keys = sorted(row[0] for row in df.select(key).where(F.col(key).isNotNull())
                      .sample(sample_rows / total, seed=DEFAULT_SEED).collect())
        expected = n * sample_rows / total
        place = int(expected + 4 * expected ** 0.5) + 1
        if place < len(keys):
            first = df.where(F.col(key).isNull() | (F.col(key) <= F.lit(keys[place])))
            if first.count() >= n:
                df = first
    return df.orderBy(key).limit(n)


def global_index(df: DataFrame, order: list[Column], name: str = "index") -> DataFrame:
    """Add ``name`` = 0..n-1 over the whole frame in ``order``.

    Rows are range-partitioned and sorted, each task numbers its own rows, and a
    task's offset is the number of rows in earlier tasks. The offsets table has one
    row per partition, so it is broadcast; no task ever holds more than its slice.
    """
    columns = df.columns
    part = (df.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("__pid", F.spark_partition_id())
            .withColumn("__local", F.monotonically_increasing_id()
                        - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    part = checkpointed(part)
    counts = part.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    joined = part.join(F.broadcast(offsets.select("__pid", "__offset")), "__pid")
    return joined.select(*columns, (F.col("__offset") + F.col("__local")).alias(name))


def exact_quantiles(df: DataFrame, columns: list[str], parts: int) -> dict[str, list[str | None]]:
    """Per column, the values that end the first ``parts - 1`` of ``parts`` equal shares of the
    rows in its order, as text: of ``n`` rows those at places ``ceil(k * n / parts)``. NULLs come
    first; a frame without rows has no values. The columns are numbers, dates or times.

    Only rows near these places are sorted. Approximate quantiles cut the values into ranges,
    and exact row counts tell which ranges hold the places. Values equal to a cut are a range of
    their own, so frequent values need no sort. The cuts only save work: any cuts give the same
    result.
    """
    shares = [k / parts + side for k in range(1, parts) for side in (-CUT_DISTANCE, CUT_DISTANCE)]
    sketches = df.agg(*[F.percentile_approx(c, shares, SKETCH_ACCURACY).cast("array<string>").alias(c)
                        for c in columns]).first()
    cuts = {c: list(dict.fromkeys(sketches[c] or [])) for c in columns}
    ranges = {c: _range_number(df, c, cuts[c]) for c in columns}
    counts = (df.select(*[ranges[c].alias(c) for c in columns]).groupingSets([[c] for c in columns], *columns)
              .agg(F.count(F.lit(1)).alias("__rows")).collect())
    return {c: _quantiles(df, c, parts, cuts[c], ranges[c],
                          sorted((r[c], r["__rows"]) for r in counts if r[c] is not None)) for c in columns}


def _range_number(df: DataFrame, column: str, cuts: list[str]) -> Column:
    """-1 for NULL, ``2 * i + 1`` for values equal to cut ``i`` of the ascending ``cuts``, and
    the even numbers between for the values between cuts."""
    value, kind = F.col(column), df.schema[column].dataType
    number = F.when(value.isNull(), -1)
    for i, cut in enumerate(cuts):
        limit = F.lit(cut).cast(kind)
        number = number.when(value < limit, 2 * i).when(value == limit, 2 * i + 1)
    return number.otherwise(2 * len(cuts))


def _quantiles(df: DataFrame, column: str, parts: int, cuts: list[str], range_number: Column,
               counts: list[tuple[int, int]]) -> list[str | None]:
    n = sum(rows for _, rows in counts)
    places = [-(-k * n // parts) - 1 for k in range(1, parts)] if n else []
    known = {-1: None} | {2 * i + 1: cut for i, cut in enumerate(cuts)}
    values, to_sort, before, kept = {}, {}, 0, 0
    for number, rows in counts:
        inside = [p for p in places if before <= p < before + rows]
        if number in known:
            values |= dict.fromkeys(inside, known[number])
        elif inside:
            to_sort[number] = {p - before + kept: p for p in inside}
            kept += rows
        before += rows
    if to_sort:
        near = df.where(range_number.isin(list(to_sort))).select(column)
        wanted = {index: p for found in to_sort.values() for index, p in found.items()}
        ordered = global_index(near, [F.col(column)], "__place").where(F.col("__place").isin(list(wanted)))
        values |= {wanted[r["__place"]]: r[column]
                   for r in ordered.select("__place", F.col(column).cast("string")).collect()}
    return [values[p] for p in places]


def sample_assign(rows: DataFrame, key: str, donors: DataFrame, donor_order: list[Column],
                  donor_columns: list[str], tag: str = "donor",
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Give each row of ``rows`` one donor, drawn uniformly with replacement.

    Donors are numbered 0..D-1 in ``donor_order``; row ``k`` takes donor
    ``h(tag, k) mod D``, where ``h`` is the seeded md5 draw. The donor's columns
    are copied together. The draw depends only on the key, so reruns and
    repartitioning give the same assignment.
    """
    indexed = global_index(donors.select(*donor_columns, *[c for c in donors.columns
                                                           if c not in donor_columns]),
                           donor_order, "__donor")
    total = indexed.agg(F.count(F.lit(1)).alias("d")).collect()[0]["d"]
    if total == 0:
        return rows.select(key, *[F.lit(None).cast(donors.schema[c].dataType).alias(c)
                                  for c in donor_columns]).limit(0)
    draws = rows.select(key, (seeded_hash(tag, key, seed) % F.lit(total)).alias("__donor"))
    # New rows are usually few next to the donors: broadcast them (after a size check)
    # so the donor table is streamed, not shuffled.
    return bounded_broadcast(draws).join(indexed.select("__donor", *donor_columns),
                                         "__donor").select(key, *donor_columns)
