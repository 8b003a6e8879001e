"""Orders laid out so that filters on time and filters on place both skip files.

Sorting by one column spreads the values of the other over all files. A Z-order curve takes the
bits of both in turn, so each file covers a short span of time and a small range of zip prefixes,
and Parquet's statistics rule out most files for a filter on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.folder import SourceFolder
from marketlake.sources.lake import Lake

STEP_BITS = 8  # each column is cut into 2**8 steps that hold about as many rows each
ROWS_PER_FILE, MIN_FILES = 5_000_000, 16


def step_of(column: Column, bounds: Column, bits: int = STEP_BITS) -> Column:
    """How many of the ``2**bits - 1`` sorted ``bounds`` are smaller, by binary search; 0 for NULL."""
    def halve(found: Column, width: Column) -> Column:
        return F.when(F.get(bounds, found + width - 1) < column, found + width).otherwise(found)

    return F.reduce(F.array(*[F.lit(1 << bit) for bit in reversed(range(bits))]), F.lit(0), halve)


def z_order(columns: list[Column], bits: int = STEP_BITS) -> Column:
    """The place on the curve of whole numbers below ``2**bits``."""
    place = F.lit(0).cast("long")
    for bit in range(bits):
        for i, column in enumerate(columns):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(column.cast("long"), bit).bitwiseAND(1), bit * len(columns) + i))
    return place


def store_clustered_orders(lake: Lake, orders: DataFrame, customers: DataFrame, table: str = "orders_clustered",
                           rows_per_file: int = ROWS_PER_FILE, min_files: int = MIN_FILES) -> None:
    """Write the orders with their customer's zip prefix along the curve of time and zip prefix.

    Orders without a time or a known customer are kept, and lie with the smallest values.
    """
    places = customers.groupBy("customer_id").agg(F.min("customer_zip_code_prefix").alias("customer_zip_code_prefix"))
    rows = orders.join(places, "customer_id", "left").select(*orders.columns, "customer_zip_code_prefix")
    measures = [F.unix_timestamp(F.col("order_purchase_timestamp").cast("timestamp")), F.col("customer_zip_code_prefix")]
    shares = [step / 2 ** STEP_BITS for step in range(1, 2 ** STEP_BITS)]
    # The bounds are a few hundred numbers, so they travel with the plan.
    n, *bounds = rows.agg(F.count(F.lit(1)), *[F.percentile_approx(m, shares) for m in measures]).first()
    steps = [step_of(m, F.array(*map(F.lit, b))) if b else F.lit(0) for m, b in zip(measures, bounds, strict=True)]
    files = max(min_files, -(-n // rows_per_file))
    placed = rows.withColumn("__place", z_order(steps))
    lake.overwrite(table, placed.repartitionByRange(files, "__place").sortWithinPartitions("__place").drop("__place"))


def file_ranges(orders: DataFrame) -> DataFrame:
    """Per file of a stored table: its rows and the ranges by which filters can skip it."""
    return (orders.groupBy(F.col("_metadata.file_name").alias("file_name"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("order_purchase_timestamp").alias("first_purchase"),
                 F.max("order_purchase_timestamp").alias("last_purchase"),
                 F.min("customer_zip_code_prefix").alias("lowest_zip"),
                 F.max("customer_zip_code_prefix").alias("highest_zip")))


def orders_clustered_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the orders along the curve and report what each file covers."""
    src, lake = SourceFolder(spark, source_dir), Lake.from_session(spark)
    store_clustered_orders(lake, src.orders(), src.customers())
    return file_ranges(lake.read("orders_clustered"))
