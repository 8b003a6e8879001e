"""A repeatable sample of orders per state in which valuable orders are likelier.

Auditors check a fixed number of orders per state. Each order draws a number from a hash of its
id and waits that long at a rate given by its value; the first ones to come are the sample. This
equals drawing one order after the other, each time in proportion to the values that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.rules import DEFAULT_SEED
from marketlake.sources.folder import SourceFolder

ORDERS_PER_STATE = 20
DRAW_BITS = 52  # as many as a double holds


def waiting_time(key: str, weight: Column, seed: int = DEFAULT_SEED) -> Column:
    """An exponentially distributed time with rate ``weight``, the same for equal keys."""
    digest = F.md5(F.concat(F.lit(f"{seed}|sample|"), F.col(key)))
    draw = F.conv(F.substring(digest, 1, DRAW_BITS // 4), 16, 10).cast("double")
    return -F.ln((draw + 0.5) / 2 ** DRAW_BITS) / weight


def weighted_order_sample(orders: DataFrame, items: DataFrame, customers: DataFrame,
                          n: int = ORDERS_PER_STATE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Up to ``n`` orders of each customer state with their value, price plus freight.

    Orders without a value above 0 are never drawn. The draws depend on the ids only, so runs
    and partitionings agree.
    """
    values = (items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("order_value"))
              .where("order_value > 0"))
    states = (orders.select("order_id", "customer_id").join(customers.select("customer_id", "customer_state"), "customer_id")
              .where("customer_state is not null").select("order_id", "customer_state").distinct())
    waiting = values.join(states, "order_id").withColumn(
        "waiting", waiting_time("order_id", F.col("order_value").cast("double"), seed))
    # Each task keeps only its own first n of a state before the shuffle.
    first = F.row_number().over(Window.partitionBy("customer_state").orderBy("waiting", "order_id"))
    return (waiting.withColumn("place", first).where(F.col("place") <= n)
            .select("customer_state", "order_id", "order_value"))


def weighted_order_sample_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    return weighted_order_sample(src.orders(), src.order_items(), src.customers())


# Check SQL (DuckDB).
WEIGHTED_ORDER_SAMPLE_SQL = f"""
WITH v AS (SELECT order_id, sum(price + freight_value) AS order_value FROM mp_order_items
           GROUP BY order_id HAVING sum(price + freight_value) > 0),
s AS (SELECT DISTINCT order_id, customer_state FROM mp_orders JOIN mp_customers USING (customer_id)
      WHERE customer_state IS NOT NULL)
SELECT customer_state, order_id, order_value FROM v JOIN s USING (order_id)
QUALIFY row_number() OVER (PARTITION BY customer_state ORDER BY
  -ln((CAST('0x' || substr(md5('{DEFAULT_SEED}|sample|' || order_id), 1, 13) AS BIGINT) + 0.5::DOUBLE) / 2::DOUBLE ** 52)
  / CAST(order_value AS DOUBLE), order_id) <= {ORDERS_PER_STATE}
"""
