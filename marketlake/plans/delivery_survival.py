"""How long orders stay undelivered, open ones included.

Mean delivery times look only at orders that have arrived, so they are too short while many are
on their way. The Kaplan-Meier estimate counts an open order among those at risk for as long as
it has been watched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.rules import calendar_days_between
from marketlake.sources.folder import SourceFolder

NEVER_DELIVERED = ["canceled", "unavailable"]


def delivery_survival(orders: DataFrame) -> DataFrame:
    """Per number of ``days`` after which some order was delivered: orders ``at_risk`` (delivered
    or last seen after that many days or more), ``delivered`` after exactly that many, and the
    share of orders that stay undelivered for longer.

    Open orders were last seen at the latest purchase or delivery time of all orders.
    """
    bought, arrived = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    last_seen = orders.select(F.greatest(F.max(bought), F.max(arrived)).alias("last_seen"))
    watched = orders.where(bought.isNotNull() & ~F.coalesce(F.col("order_status").isin(NEVER_DELIVERED), F.lit(False)))
    days = F.greatest(calendar_days_between(bought, F.coalesce(arrived, last_seen.scalar())), F.lit(0))
    # One row per number of days, so the windows over all of them stay small.
    per_day = (watched.select(days.cast("int").alias("days"), arrived.alias("arrived")).groupBy("days")
               .agg(F.count(F.lit(1)).alias("leaving"), F.count("arrived").alias("delivered")))
    later = Window.orderBy(F.desc("days"))
    at_risk = per_day.withColumn("at_risk", F.sum("leaving").over(later)).where("delivered > 0")
    return at_risk.select("days", "at_risk", "delivered", F.product(1 - F.col("delivered") / F.col("at_risk"))
                          .over(Window.orderBy("days")).alias("undelivered_share"))


def delivery_survival_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_survival(SourceFolder(spark, source_dir).orders())


# Check SQL (DuckDB, tables registered under their file names).
DELIVERY_SURVIVAL_SQL = """
WITH seen AS (SELECT greatest(max(order_purchase_timestamp), max(order_delivered_customer_date)) AS t FROM mp_orders),
o AS (
  SELECT greatest(0, date_diff('day', CAST(order_purchase_timestamp AS DATE),
                               CAST(coalesce(order_delivered_customer_date, t) AS DATE))) AS days,
         order_delivered_customer_date IS NOT NULL AS arrived
  FROM mp_orders, seen
  WHERE order_purchase_timestamp IS NOT NULL
    AND (order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable'))),
d AS (SELECT days, (SELECT count(*) FROM o p WHERE p.days >= o.days) AS at_risk, count(*) AS delivered
      FROM o WHERE arrived GROUP BY days)
SELECT CAST(days AS INTEGER) AS days, at_risk, delivered,
       (SELECT product(1 - CAST(e.delivered AS DOUBLE) / e.at_risk) FROM d e WHERE e.days <= d.days) AS undelivered_share
FROM d
"""
