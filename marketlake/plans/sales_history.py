"""Sales with the customer as they were at the purchase, so that later moves don't rewrite
past sales by place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.asof import as_of_join
from marketlake.plans.customer_insights import CUSTOMER_HISTORY_SQL, customer_history
from marketlake.sources.folder import SourceFolder


def sales_with_customer_as_of(items: DataFrame, orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each line of a known order with the version of the customer's record that held when the
    order was bought; NULLs if none did, or without a purchase time. No line is lost or doubled.

    Orders take over their version before the lines join, so the customers' versions meet one
    row per order.
    """
    versions = history.select("customer_id", "valid_from", F.col("version").alias("customer_version"),
                              "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    dated = as_of_join(orders.select("order_id", "customer_id", "order_purchase_timestamp"), versions,
                       "customer_id", "order_purchase_timestamp", "valid_from")
    lines = items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    return lines.join(dated, "order_id")


def sales_with_customer_as_of_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    return sales_with_customer_as_of(src.order_items(), src.orders(),
                                     customer_history(src.customers(), src.customer_feed()))


# Check SQL (DuckDB, tables registered under their file names).
SALES_WITH_CUSTOMER_AS_OF_SQL = f"""
WITH history AS ({CUSTOMER_HISTORY_SQL})
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value, o.customer_id,
       o.order_purchase_timestamp, h.version AS customer_version, h.customer_unique_id,
       h.customer_zip_code_prefix, h.customer_city, h.customer_state
FROM mp_order_items i JOIN mp_orders o ON i.order_id = o.order_id
LEFT JOIN history h ON h.customer_id = o.customer_id AND o.order_purchase_timestamp IS NOT NULL
  AND (h.valid_from IS NULL OR h.valid_from <= o.order_purchase_timestamp)
  AND (h.valid_to IS NULL OR o.order_purchase_timestamp < h.valid_to)
"""
