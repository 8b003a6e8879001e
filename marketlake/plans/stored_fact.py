"""The sales fact as a stored table, kept current month by month.

Dashboards read the stored fact instead of joining orders, lines, customers, products and
sellers anew. A refresh computes one digest per purchase month of the fresh fact and of the
stored one, and replaces only the months whose digests differ. So late orders and changed
statuses arrive wherever they belong, and the months that nothing touched keep their files.

A digest is a count and two sums over the hashes of the rows. It doesn't depend on the order of
rows but on how often each occurs, and it is summed up within each task, so comparing the
months shuffles a few numbers per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.rules import month_start
from marketlake.operators.sampling import checkpointed
from marketlake.plans.facts import FACT_COLUMNS
from marketlake.sources.lake import Lake

MONTH = "purchase_month"


def rows_digest(columns: list[str]) -> list[Column]:
    """Aggregates that differ when two sets of rows do, whatever the order of rows."""
    # A hash passes over NULLs, so which columns are NULL is hashed as well.
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return [F.sum(F.xxhash64(F.lit(salt), *values).cast("decimal(20,0)")).alias(f"digest_{salt}")
            for salt in (1, 2)]


def with_purchase_month(fact: DataFrame) -> DataFrame:
    return fact.select(*FACT_COLUMNS, month_start("order_purchase_timestamp").alias(MONTH))


def store_sales_fact(lake: Lake, fact: DataFrame, table: str = "sales_fact") -> None:
    """Replace the stored fact as a whole, partitioned by purchase month."""
    lake.overwrite(table, with_purchase_month(fact), partition_by=[MONTH])


def refresh_sales_fact(lake: Lake, fact: DataFrame, table: str = "sales_fact") -> DataFrame:
    """Bring the stored fact in line with ``fact`` and report each month: its rows before and
    after, its revenue, and whether it was rewritten. Orders without a purchase time form a
    month of their own, NULL.

    The changed months are written by one dynamic partition overwrite. A run that stops on the
    way leaves months that still differ, and the next run writes those. With nothing changed,
    nothing is written.
    """
    if not lake.exists(table):
        store_sales_fact(lake, fact.limit(0), table)
    digests = [F.count(F.lit(1)).alias("rows"), F.sum("price").cast("decimal(20,5)").alias("revenue"),
               *rows_digest(FACT_COLUMNS)]
    after = with_purchase_month(fact)
    new, old = after.groupBy(MONTH).agg(*digests).alias("new"), lake.read(table).groupBy(MONTH).agg(*digests).alias("old")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in ("rows", "digest_1", "digest_2")]
    # One row per calendar month.
    report = checkpointed(
        new.join(old, F.col(f"new.{MONTH}").eqNullSafe(F.col(f"old.{MONTH}")), "full").select(
            F.coalesce(f"new.{MONTH}", f"old.{MONTH}").alias("month"),
            F.coalesce("old.rows", F.lit(0)).alias("rows_before"),
            F.coalesce("new.rows", F.lit(0)).alias("rows_after"),
            F.col("new.revenue").alias("revenue_after"),
            (~(same[0] & same[1] & same[2])).alias("rewritten")))
    changed = report.where("rewritten").select("month", "rows_after").collect()
    written = [row["month"] for row in changed if row["rows_after"]]
    if written:
        dated = [month for month in written if month is not None]
        in_changed = F.col(MONTH).isin(dated) if dated else F.lit(False)
        if None in written:
            in_changed = in_changed | F.col(MONTH).isNull()
        lake.overwrite_partitions(table, after.where(in_changed))
    lake.drop_partitions(table, MONTH, [row["month"] for row in changed if not row["rows_after"]])
    return report
