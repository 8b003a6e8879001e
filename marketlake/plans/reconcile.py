"""Reconciling the lake orders table with the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import model
from marketlake.sources.folder import SourceFolder


def reconcile_lake_orders(lake_orders: DataFrame, source_orders: DataFrame) -> DataFrame:
    """Orders missing from the lake, unknown to the source, repeated in the lake or
    stale (a lake row differing from the source row, NULL equal to NULL).

    Both tables are tagged and unioned, then grouped once by order_id. Whether all
    versions of an order agree is the comparison of the smallest and largest row,
    so no join and no per-order list is needed, and an order with very many lake
    rows is combined per task like any other.
    """
    cols = model.ORDERS.column_names
    row = F.struct(*[F.col(c) for c in cols])
    both = (lake_orders.select("order_id", row.alias("r"), F.lit(False).alias("src"))
            .unionByName(source_orders.select("order_id", row.alias("r"),
                                              F.lit(True).alias("src"))))
    g = both.groupBy("order_id").agg(
        F.max("src").alias("in_source"),
        F.count_if(~F.col("src")).alias("lake_rows"),
        F.min("r").alias("lo"), F.max("r").alias("hi"))
    differs = F.col("in_source") & (F.col("lake_rows") > 0) & ~F.col("lo").eqNullSafe(F.col("hi"))
    out = g.select("order_id", "in_source", "lake_rows", differs.alias("differs"))
    return out.filter(~(F.col("in_source") & (F.col("lake_rows") == 1) & ~F.col("differs")))


def reconcile_lake_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    return reconcile_lake_orders(src.lake_orders(), src.orders())


RECONCILE_LAKE_ORDERS_SQL = """
WITH l AS (SELECT order_id, count(*) AS lake_rows FROM mp_lake_orders GROUP BY order_id),
d AS (
  SELECT DISTINCT lo.order_id FROM mp_lake_orders lo JOIN mp_orders o ON lo.order_id = o.order_id
  WHERE lo.customer_id IS DISTINCT FROM o.customer_id
     OR lo.order_status IS DISTINCT FROM o.order_status
     OR lo.order_purchase_timestamp IS DISTINCT FROM o.order_purchase_timestamp
     OR lo.order_approved_at IS DISTINCT FROM o.order_approved_at
     OR lo.order_delivered_carrier_date IS DISTINCT FROM o.order_delivered_carrier_date
     OR lo.order_delivered_customer_date IS DISTINCT FROM o.order_delivered_customer_date
     OR lo.order_estimated_delivery_date IS DISTINCT FROM o.order_estimated_delivery_date),
ids AS (SELECT order_id FROM mp_orders UNION SELECT order_id FROM mp_lake_orders)
SELECT ids.order_id, o.order_id IS NOT NULL AS in_source, coalesce(l.lake_rows, 0) AS lake_rows,
       d.order_id IS NOT NULL AS differs
FROM ids LEFT JOIN mp_orders o ON ids.order_id = o.order_id
LEFT JOIN l ON ids.order_id = l.order_id
LEFT JOIN d ON ids.order_id = d.order_id
WHERE NOT (o.order_id IS NOT NULL AND coalesce(l.lake_rows, 0) = 1 AND d.order_id IS NULL)
ORDER BY 1
"""
