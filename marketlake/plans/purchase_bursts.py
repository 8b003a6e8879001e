"""Purchases that belong together: a person's orders with short gaps form one burst."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.customer_insights import purchases
from marketlake.sources.folder import SourceFolder

GAP_DAYS = 30


def purchase_bursts(orders: DataFrame, customers: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """One row per person and burst: its first and last purchase and its number of orders.

    The next order joins a burst if it comes at most ``gap_days`` times 24 hours after the last.
    """
    # A session ends before its gap is over, so the gap is the shortest time beyond the limit.
    session = F.session_window("order_purchase_timestamp", f"{gap_days} days 1 microsecond")
    return (purchases(orders, customers).groupBy("customer_unique_id", session)
            .agg(F.min("order_purchase_timestamp").alias("first_purchase"),
                 F.max("order_purchase_timestamp").alias("last_purchase"), F.count(F.lit(1)).alias("orders"))
            .drop("session_window"))


def purchase_bursts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    return purchase_bursts(src.orders(), src.customers())


# Check SQL (DuckDB).
PURCHASE_BURSTS_SQL = f"""
WITH p AS (
  SELECT customer_unique_id, order_purchase_timestamp AS t,
         lag(t) OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp) AS before
  FROM mp_orders JOIN mp_customers USING (customer_id)
  WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
b AS (SELECT *, count(*) FILTER (before IS NULL OR t > before + INTERVAL {GAP_DAYS} DAY)
                  OVER (PARTITION BY customer_unique_id ORDER BY t) AS burst FROM p)
SELECT customer_unique_id, min(t) AS first_purchase, max(t) AS last_purchase, count(*) AS orders
FROM b GROUP BY customer_unique_id, burst
"""
