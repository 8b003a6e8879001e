"""Customers over time: versions of their records, retention and value scores.

A person is a ``customer_unique_id``, which may have several customer records. Purchases
are orders of any status with a purchase time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.rules import month_start
from marketlake.operators.sampling import checkpointed, exact_quantiles
from marketlake.plans.refresh import CUSTOMER_FIELDS
from marketlake.sources.folder import SourceFolder
from marketlake.sources.lake import Lake

SCORES = 5


def customer_history(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of each customer record, numbered by time, and when it held.

    The first version is the row in ``customers``, whose start is unknown (NULL). Of feed
    rows that arrived at the same time the greatest counts, NULLs lowest. A version that
    changes nothing is dropped.
    """
    record = F.struct(*CUSTOMER_FIELDS)
    start = F.lit(None).cast("timestamp_ntz").alias("arrived_at")
    versions = (customers.select("customer_id", *CUSTOMER_FIELDS, start)
                .unionByName(feed.select("customer_id", *CUSTOMER_FIELDS, "arrived_at"))
                .groupBy("customer_id", "arrived_at").agg(F.max(record).alias("record")))
    by_time = Window.partitionBy("customer_id").orderBy(F.col("arrived_at").asc_nulls_first())
    changed = (versions.withColumn("before", F.lag("record").over(by_time))
               .where(~F.col("record").eqNullSafe(F.col("before"))))
    return (changed.withColumn("version", F.row_number().over(by_time))
            .withColumn("valid_to", F.lead("arrived_at").over(by_time))
            .select("customer_id", "record.*", "version", F.col("arrived_at").alias("valid_from"),
                    "valid_to", F.col("valid_to").isNull().alias("is_current")))


def purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``customer_unique_id, order_id, order_purchase_timestamp`` of every purchase."""
    people = (customers.where(F.col("customer_unique_id").isNotNull())
              .select("customer_id", "customer_unique_id"))
    return (orders.where(F.col("order_purchase_timestamp").isNotNull())
            .select("customer_id", "order_id", "order_purchase_timestamp")
            .join(people, "customer_id").drop("customer_id"))


def purchase_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase: how many of its people bought in each month since."""
    months = F.collect_set(month_start("order_purchase_timestamp"))  # bounded by the calendar
    people = purchases(orders, customers).groupBy("customer_unique_id").agg(months.alias("months"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (people.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("people")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("people"))).over(Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("people").cast("double") / F.col("cohort_size")))


def _score(people: DataFrame, column: str, quintiles: list[str | None]) -> Column:
    """1 plus the whole part of ``SCORES * s / n``, where ``s`` of the ``n`` people have a
    smaller value.

    ``s`` reaches k/5 of the people exactly when the value that ends the first k fifths of the
    sorted values is smaller, so the scores follow from four values.
    """
    kind = people.schema[column].dataType
    return sum(((F.col(column) > F.lit(value).cast(kind)).cast("int") for value in quintiles), F.lit(1))


def customer_value_scores(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Latest purchase, number of orders and spend per person, each scored from 1 to 5."""
    totals = items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("total"))
    people = checkpointed(
        purchases(orders, customers).join(totals, "order_id", "left").groupBy("customer_unique_id")
        .agg(F.max("order_purchase_timestamp").alias("last_purchase"),
             F.count(F.lit(1)).alias("orders"),
             F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(21,5)").alias("spend")))
    scores = {"last_purchase": "recency_score", "orders": "frequency_score", "spend": "spend_score"}
    quintiles = exact_quantiles(people, list(scores), SCORES)
    return people.select("*", *[_score(people, column, quintiles[column]).alias(score)
                                for column, score in scores.items()])


def customer_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer history to the lake and return it."""
    src, lake = SourceFolder(spark, source_dir), Lake.from_session(spark)
    lake.overwrite("customer_history", customer_history(src.customers(), src.customer_feed()))
    return lake.read("customer_history")


def purchase_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    return purchase_cohorts(src.orders(), src.customers())


def customer_value_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    return customer_value_scores(src.orders(), src.customers(), src.order_items())


# -- check SQL (DuckDB, tables registered under their file names) -----------

CUSTOMER_HISTORY_SQL = """
WITH arrivals AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
         NULL::TIMESTAMP AS arrived_at FROM mp_customers
  UNION ALL
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
         arrived_at FROM mp_customer_feed),
versions AS (
  SELECT * FROM arrivals
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, arrived_at
    ORDER BY customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST,
             customer_city DESC NULLS LAST, customer_state DESC NULLS LAST) = 1),
changed AS (
  SELECT * FROM versions
  WINDOW t AS (PARTITION BY customer_id ORDER BY arrived_at NULLS FIRST)
  QUALIFY row_number() OVER t = 1
    OR customer_unique_id IS DISTINCT FROM lag(customer_unique_id) OVER t
    OR customer_zip_code_prefix IS DISTINCT FROM lag(customer_zip_code_prefix) OVER t
    OR customer_city IS DISTINCT FROM lag(customer_city) OVER t
    OR customer_state IS DISTINCT FROM lag(customer_state) OVER t)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       row_number() OVER t AS version, arrived_at AS valid_from, lead(arrived_at) OVER t AS valid_to,
       lead(arrived_at) OVER t IS NULL AS is_current
FROM changed WINDOW t AS (PARTITION BY customer_id ORDER BY arrived_at NULLS FIRST)
"""

_PURCHASES_CTE = """
WITH buys AS (
  SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS bought
  FROM mp_orders o JOIN mp_customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL)
"""

PURCHASE_COHORTS_SQL = _PURCHASES_CTE + """
, firsts AS (SELECT customer_unique_id, date_trunc('month', min(bought)) AS cohort
             FROM buys GROUP BY customer_unique_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month,
       date_diff('month', cohort, date_trunc('month', bought)) AS months_since,
       count(DISTINCT customer_unique_id) AS people, any_value(cohort_size) AS cohort_size,
       CAST(count(DISTINCT customer_unique_id) AS DOUBLE) / any_value(cohort_size) AS retention
FROM buys JOIN firsts USING (customer_unique_id) JOIN sizes USING (cohort)
GROUP BY 1, 2
"""

CUSTOMER_VALUE_SCORES_SQL = _PURCHASES_CTE + """
, totals AS (SELECT order_id, sum(price + freight_value) AS total FROM mp_order_items GROUP BY order_id),
people AS (
  SELECT customer_unique_id, max(bought) AS last_purchase, count(*) AS orders,
         CAST(coalesce(sum(total), 0) AS DECIMAL(21,5)) AS spend
  FROM buys LEFT JOIN totals USING (order_id) GROUP BY customer_unique_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS spend_score
FROM people
"""
