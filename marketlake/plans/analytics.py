"""Sales and delivery analytics shown on the marketplace dashboard.

Every metric is a grouped aggregation that combines partially on the map side,
so a hot seller, product or state reaches the shuffle as one partial row per
task. Top-k reports sort only their own small result (``orderBy().limit(k)``
plans as a per-task top-k). Trends compute ``lag`` over the already aggregated
periods, one row per day or month.

Definitions: revenue is the sum of ``price``; an order's value includes freight;
all order statuses count; ties in a ranking break on the group key in byte order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.rules import calendar_days_between, month_start
from marketlake.plans.facts import SALES_FACT_CTE, sales_fact_from
from marketlake.sources.folder import SourceFolder

DELIVERED = "delivered"


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with their 1-based rank."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def _value(price: str = "price", freight: str = "freight_value") -> Column:
    """Price plus freight; NULL when either is NULL, so a sum skips the line."""
    return F.col(price) + F.col(freight)


# -- rankings ---------------------------------------------------------------

def top_states(fact: DataFrame, k: int = 10) -> DataFrame:
    """Customer states by revenue."""
    g = (fact.filter(F.col("customer_state").isNotNull())
         .groupBy("customer_state")
         .agg(F.sum("price").alias("revenue"), F.count_distinct("order_id").alias("orders")))
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_state").asc()]
    return _ranked(g, order, k).select(F.col("rank").cast("int"), "customer_state",
                                       "revenue", "orders")


def top_cities(fact: DataFrame, k: int = 10) -> DataFrame:
    """Cities by revenue, keyed on (state, city) since city names repeat."""
    g = (fact.filter(F.col("customer_state").isNotNull() & F.col("customer_city").isNotNull())
         .groupBy("customer_state", "customer_city")
         .agg(F.sum("price").alias("revenue"), F.count_distinct("order_id").alias("orders")))
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_state").asc(),
             F.col("customer_city").asc()]
    return _ranked(g, order, k).select(F.col("rank").cast("int"), "customer_state",
                                       "customer_city", "revenue", "orders")


def top_sellers(fact: DataFrame, k: int = 10) -> DataFrame:
    """Sellers by revenue, with their state, lines and orders."""
    # A seller has one state; as a grouping key it needs no aggregation of text.
    g = (fact.groupBy("seller_id", "seller_state")
         .agg(F.sum("price").alias("revenue"),
              F.count(F.lit(1)).alias("items"),
              F.count_distinct("order_id").alias("orders")))
    order = [F.col("revenue").desc_nulls_last(), F.col("seller_id").asc()]
    return _ranked(g, order, k).select(F.col("rank").cast("int"), "seller_id", "seller_state",
                                       "revenue", "items", "orders")


def popular_categories(fact: DataFrame, k: int = 10) -> DataFrame:
    """English categories by lines sold, with order count and revenue."""
    g = (fact.groupBy("product_category_in_english")
         .agg(F.count(F.lit(1)).alias("items"),
              F.count_distinct("order_id").alias("orders"),
              F.sum("price").alias("revenue")))
    order = [F.col("items").desc(), F.col("product_category_in_english").asc()]
    return _ranked(g, order, k).select(F.col("rank").cast("int"),
                                       "product_category_in_english", "items", "orders",
                                       "revenue")


def approx_top_sellers_by_items(fact: DataFrame, k: int = 10) -> DataFrame:
    """The sellers with the most order lines.

    The per-seller counts are exact: a grouped count combines on the map side, so
    the shuffle carries one row per seller per task, which is no more than a
    heavy-hitter sketch per task would, and the estimates carry no error.
    """
    g = fact.groupBy("seller_id").agg(F.count(F.lit(1)).alias("items"))
    return g.orderBy(F.col("items").desc(), F.col("seller_id").asc()).limit(k)


# -- trends -----------------------------------------------------------------

def sales_trend(fact: DataFrame, grain: str = "month") -> DataFrame:
    """Orders and revenue per purchase period, with the change from the previous
    period that had sales (periods without sales get no row)."""
    if grain == "month":
        period = month_start("order_purchase_timestamp").alias("month")
    elif grain == "day":
        period = F.to_date("order_purchase_timestamp").alias("day")
    else:
        raise ValueError(f"unknown grain {grain!r}")
    name = "month" if grain == "month" else "day"
    g = (fact.filter(F.col("order_purchase_timestamp").isNotNull())
         .groupBy(period)
         .agg(F.count_distinct("order_id").alias("orders"), F.sum("price").alias("revenue")))
    prev = F.lag("revenue").over(Window.orderBy(name))
    return (g.withColumn("prev_revenue", prev)
            .withColumn("revenue_change", F.col("revenue") - F.col("prev_revenue"))
            .select(name, "orders", "revenue", "prev_revenue", "revenue_change"))


def seller_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Lines and revenue per seller per purchase month."""
    return (fact.filter(F.col("order_purchase_timestamp").isNotNull())
            .groupBy("seller_id", month_start("order_purchase_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue")))


def category_revenue_by_state(fact: DataFrame) -> DataFrame:
    """Lines, orders and revenue per customer state and English category."""
    return (fact.filter(F.col("customer_state").isNotNull())
            .groupBy("customer_state", "product_category_in_english")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum("price").alias("revenue")))


# -- cards and shares -------------------------------------------------------

def kpi_summary(fact: DataFrame) -> DataFrame:
    """Card totals: orders, people (distinct customer_unique_id), sellers, lines,
    revenue and freight.

    Each distinct count needs a copy of the rows. Lines are therefore summed per order, person
    and seller first, which keeps the partitioning by order that the fact's join left.
    """
    grouped = fact.groupBy("order_id", "customer_unique_id", "seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"))
    return grouped.agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
        F.count_distinct("seller_id").alias("sellers"),
        F.coalesce(F.sum("items"), F.lit(0)).alias("items"),
        F.sum("revenue").cast("decimal(20,5)").alias("revenue"),
        F.sum("freight").cast("decimal(20,5)").alias("freight"),
    )


def average_order_value(fact: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Mean order value (price plus freight) over orders with a usable line.

    Lines are first summed per order, then the order values are averaged, so the
    second aggregation sees one row per order.
    """
    by = list(by)
    per_order = (fact.groupBy("order_id", *by).agg(F.sum(_value()).alias("value"))
                 .filter(F.col("value").isNotNull()))
    for c in by:
        per_order = per_order.filter(F.col(c).isNotNull())
    grouped = per_order.groupBy(*by) if by else per_order
    agg = grouped.agg(F.count(F.lit(1)).alias("orders"),
                      F.sum("value").cast("decimal(21,5)").alias("total_value"))
    return agg.select(*by, "orders", "total_value",
                      F.try_divide(F.col("total_value").cast("double"), F.col("orders"))
                      .alias("mean_value"))


def approx_distinct_buyers_by_state(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people (customer_unique_id) per customer state, by
    HyperLogLog++ with relative standard deviation ``rsd``."""
    return (fact.filter(F.col("customer_state").isNotNull()
                        & F.col("customer_unique_id").isNotNull())
            .groupBy("customer_state")
            .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("bigint")
                 .alias("buyers")))


def share_of_total(grouped: DataFrame, measure: str, name: str = "share") -> DataFrame:
    """Add each group's share of the total of ``measure`` (NULL when the total is 0
    or NULL). ``grouped`` is an aggregated result, one row per pie slice, so the
    total over it is a small single-partition window."""
    total = F.sum(measure).over(Window.partitionBy()).cast("double")
    return grouped.withColumn(name, F.when(total != 0, F.col(measure).cast("double") / total))


def order_status_share(orders: DataFrame) -> DataFrame:
    """Orders per stored status (NULL is one group) and their share of all orders."""
    g = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    return share_of_total(g, "orders")


def payment_type_share(payments: DataFrame) -> DataFrame:
    """Legs and payment value per payment type and the share of all value."""
    g = (payments.groupBy("payment_type")
         .agg(F.count(F.lit(1)).alias("legs"), F.sum("payment_value").alias("value")))
    return share_of_total(g, "value")


# -- delivery ---------------------------------------------------------------

def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders stored as exactly 'delivered' with purchase and delivery times, and
    the calendar days between them."""
    return (orders.filter((F.col("order_status") == DELIVERED)
                          & F.col("order_purchase_timestamp").isNotNull()
                          & F.col("order_delivered_customer_date").isNotNull())
            .withColumn("days", calendar_days_between("order_purchase_timestamp",
                                                      "order_delivered_customer_date")))


def delivery_times(orders: DataFrame, customers: DataFrame | None = None,
                   by: list[str] | tuple = ()) -> DataFrame:
    """Mean and median calendar days from purchase to delivery.

    The median is exact: it keeps a count per distinct number of days, which is a
    few hundred values whatever the number of orders.
    """
    d = delivered_orders(orders)
    by = list(by)
    if by:
        d = d.join(customers.select("customer_id", *by), "customer_id")
        for c in by:
            d = d.filter(F.col(c).isNotNull())
    grouped = d.groupBy(*by) if by else d
    return grouped.agg(F.count(F.lit(1)).alias("orders"),
                       F.avg("days").alias("mean_days"),
                       F.median("days").cast("double").alias("median_days"))


def approx_delivery_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of delivery days (rank error at
    most 1/accuracy of the delivered orders)."""
    q = F.percentile_approx("days", [0.25, 0.5, 0.75, 0.9], accuracy)
    d = delivered_orders(orders).agg(q.alias("q"))
    return d.select(*[F.col("q")[i].cast("int").alias(n)
                      for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def late_delivery_rate(orders: DataFrame) -> DataFrame:
    """Share of delivered orders that arrived after their estimate, per purchase
    month."""
    d = orders.filter((F.col("order_status") == DELIVERED)
                      & F.col("order_purchase_timestamp").isNotNull()
                      & F.col("order_delivered_customer_date").isNotNull()
                      & F.col("order_estimated_delivery_date").isNotNull())
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    g = (d.groupBy(month_start("order_purchase_timestamp").alias("month"))
         .agg(F.count(F.lit(1)).alias("delivered_orders"),
              F.count_if(late).alias("late_orders")))
    return g.withColumn("late_share",
                        F.col("late_orders").cast("double") / F.col("delivered_orders"))


def seller_delivery_performance(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Seller scorecard: per seller, its delivered orders, their mean calendar days
    from purchase to delivery, and how many arrived after the estimate. Orders without an
    estimate are left out, as in the late-delivery rate.

    An order counts once per seller however many of the seller's lines it holds:
    (seller, order) pairs are made distinct first, then joined to the delivered
    orders on order_id and grouped by seller with partial aggregation.
    """
    pairs = fact.select("seller_id", "order_id").distinct()
    estimated = orders.filter(F.col("order_estimated_delivery_date").isNotNull())
    d = delivered_orders(estimated).select(
        "order_id", "days",
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
        .alias("late"))
    g = (pairs.join(d, "order_id")
         .groupBy("seller_id")
         .agg(F.count(F.lit(1)).alias("delivered_orders"), F.avg("days").alias("mean_days"),
              F.count_if("late").alias("late_orders")))
    return g.withColumn("late_share",
                        F.col("late_orders").cast("double") / F.col("delivered_orders"))


def repeat_buyers_by_state(fact: DataFrame) -> DataFrame:
    """Retention card: per customer state, the people (customer_unique_id) who bought
    and how many of them bought in more than one order."""
    people = (fact.filter(F.col("customer_state").isNotNull()
                          & F.col("customer_unique_id").isNotNull())
              .groupBy("customer_state", "customer_unique_id")
              .agg(F.count_distinct("order_id").alias("orders")))
    g = people.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_buyers"))
    return g.withColumn("repeat_share", F.col("repeat_buyers").cast("double") / F.col("buyers"))


# -- orders and payments ----------------------------------------------------

def order_totals(items: DataFrame) -> DataFrame:
    """Per order: its lines and the sum of price plus freight (NULL when no line
    has both)."""
    return items.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_rows"),
                                         F.sum(_value()).alias("total"))


def payment_mismatch(items: DataFrame, payments: DataFrame,
                     tolerance: str = "0.01") -> DataFrame:
    """Orders whose payments and line totals differ by more than ``tolerance`` or
    where either total is missing.

    Both sides are summed per order first; the two aggregates are hash-partitioned
    on order_id alike, so the full outer join between them adds no shuffle.
    """
    it = items.groupBy("order_id").agg(F.sum(_value()).alias("items_total"))
    pt = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid_total"))
    j = it.join(pt, "order_id", "full_outer")
    diff = F.col("paid_total") - F.col("items_total")
    keep = (F.col("items_total").isNull() | F.col("paid_total").isNull()
            | (F.abs(diff) > F.lit(tolerance).cast("decimal(10,5)")))
    return j.filter(keep).select("order_id", "items_total", "paid_total",
                                 diff.alias("difference"))


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders that no order line names."""
    return (orders.join(items.select("order_id"), "order_id", "left_anti")
            .select("order_id", "order_status", "order_purchase_timestamp"))


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Per zip prefix: samples, distinct coordinate texts, and mean coordinates over
    the rows whose latitude and longitude both parse as numbers.

    A prefix holding a large share of the samples is combined per task before the
    shuffle; the distinct count is planned as a two-step aggregation that first
    spreads rows by (prefix, coordinates).
    """
    from marketlake.functions.rules import parses_as_number
    lat = parses_as_number("geolocation_lat")
    lng = parses_as_number("geolocation_lng")
    both = lat.isNotNull() & lng.isNotNull()
    return (geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.count_distinct("geolocation_lat", "geolocation_lng").alias("distinct_points"),
                 F.avg(F.when(both, lat)).alias("mean_lat"),
                 F.avg(F.when(both, lng)).alias("mean_lng")))


# -- jobs over a source folder ----------------------------------------------

def _fact(spark, source_dir: str) -> DataFrame:
    return sales_fact_from(SourceFolder(spark, source_dir))


def top_states_job(spark, source_dir: str, k: int = 10) -> DataFrame:
    return top_states(_fact(spark, source_dir), k)


def top_cities_job(spark, source_dir: str, k: int = 10) -> DataFrame:
    return top_cities(_fact(spark, source_dir), k)


def top_sellers_job(spark, source_dir: str, k: int = 10) -> DataFrame:
    return top_sellers(_fact(spark, source_dir), k)


def popular_categories_job(spark, source_dir: str, k: int = 10) -> DataFrame:
    return popular_categories(_fact(spark, source_dir), k)


def approx_top_sellers_by_items_job(spark, source_dir: str, k: int = 10) -> DataFrame:
    return approx_top_sellers_by_items(_fact(spark, source_dir), k)


def sales_trend_monthly_job(spark, source_dir: str) -> DataFrame:
    return sales_trend(_fact(spark, source_dir), "month")


def sales_trend_daily_job(spark, source_dir: str) -> DataFrame:
    return sales_trend(_fact(spark, source_dir), "day")


def seller_monthly_revenue_job(spark, source_dir: str) -> DataFrame:
    return seller_monthly_revenue(_fact(spark, source_dir))


def category_revenue_by_state_job(spark, source_dir: str) -> DataFrame:
    return category_revenue_by_state(_fact(spark, source_dir))


def kpi_summary_job(spark, source_dir: str) -> DataFrame:
    return kpi_summary(_fact(spark, source_dir))


def average_order_value_job(spark, source_dir: str) -> DataFrame:
    return average_order_value(_fact(spark, source_dir))


def average_order_value_by_state_job(spark, source_dir: str) -> DataFrame:
    return average_order_value(_fact(spark, source_dir), ["customer_state"])


def approx_distinct_buyers_by_state_job(spark, source_dir: str) -> DataFrame:
    return approx_distinct_buyers_by_state(_fact(spark, source_dir))


def seller_delivery_performance_job(spark, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    return seller_delivery_performance(sales_fact_from(src), src.orders())


def repeat_buyers_by_state_job(spark, source_dir: str) -> DataFrame:
    return repeat_buyers_by_state(_fact(spark, source_dir))


def order_status_share_job(spark, source_dir: str) -> DataFrame:
    return order_status_share(SourceFolder(spark, source_dir).orders())


def payment_type_share_job(spark, source_dir: str) -> DataFrame:
    return payment_type_share(SourceFolder(spark, source_dir).order_payments())


def delivery_times_job(spark, source_dir: str) -> DataFrame:
    return delivery_times(SourceFolder(spark, source_dir).orders())


def delivery_times_by_state_job(spark, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    return delivery_times(src.orders(), src.customers(), ["customer_state"])


def approx_delivery_quantiles_job(spark, source_dir: str) -> DataFrame:
    return approx_delivery_quantiles(SourceFolder(spark, source_dir).orders())


def late_delivery_rate_job(spark, source_dir: str) -> DataFrame:
    return late_delivery_rate(SourceFolder(spark, source_dir).orders())


def order_totals_job(spark, source_dir: str) -> DataFrame:
    return order_totals(SourceFolder(spark, source_dir).order_items())


def payment_mismatch_job(spark, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    return payment_mismatch(src.order_items(), src.order_payments())


def orders_without_items_job(spark, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    return orders_without_items(src.orders(), src.order_items())


def zip_centroids_job(spark, source_dir: str) -> DataFrame:
    return zip_centroids(SourceFolder(spark, source_dir).geolocation())


# -- check SQL (DuckDB, tables registered under their file names) -----------

TOP_STATES_SQL = SALES_FACT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_state) AS INTEGER)
         AS rank, customer_state, revenue, orders
FROM (SELECT customer_state, CAST(sum(price) AS DECIMAL(20,5)) AS revenue,
             count(DISTINCT order_id) AS orders
      FROM fact WHERE customer_state IS NOT NULL GROUP BY customer_state)
ORDER BY rank LIMIT 10
"""

TOP_CITIES_SQL = SALES_FACT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_state, customer_city)
         AS INTEGER) AS rank, customer_state, customer_city, revenue, orders
FROM (SELECT customer_state, customer_city, CAST(sum(price) AS DECIMAL(20,5)) AS revenue,
             count(DISTINCT order_id) AS orders
      FROM fact WHERE customer_state IS NOT NULL AND customer_city IS NOT NULL
      GROUP BY customer_state, customer_city)
ORDER BY rank LIMIT 10
"""

TOP_SELLERS_SQL = SALES_FACT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, seller_id) AS INTEGER) AS rank,
       seller_id, seller_state, revenue, items, orders
FROM (SELECT seller_id, max(seller_state) AS seller_state,
             CAST(sum(price) AS DECIMAL(20,5)) AS revenue, count(*) AS items,
             count(DISTINCT order_id) AS orders
      FROM fact GROUP BY seller_id)
ORDER BY rank LIMIT 10
"""

POPULAR_CATEGORIES_SQL = SALES_FACT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY items DESC, product_category_in_english) AS INTEGER)
         AS rank, product_category_in_english, items, orders, revenue
FROM (SELECT product_category_in_english, count(*) AS items,
             count(DISTINCT order_id) AS orders, CAST(sum(price) AS DECIMAL(20,5)) AS revenue
      FROM fact GROUP BY product_category_in_english)
ORDER BY rank LIMIT 10
"""

SALES_TREND_MONTHLY_SQL = SALES_FACT_CTE + """
SELECT month, orders, revenue, lag(revenue) OVER (ORDER BY month) AS prev_revenue,
       CAST(revenue - lag(revenue) OVER (ORDER BY month) AS DECIMAL(21,5)) AS revenue_change
FROM (SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             count(DISTINCT order_id) AS orders, CAST(sum(price) AS DECIMAL(20,5)) AS revenue
      FROM fact WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)
ORDER BY month
"""

SALES_TREND_DAILY_SQL = SALES_FACT_CTE + """
SELECT day, orders, revenue, lag(revenue) OVER (ORDER BY day) AS prev_revenue,
       CAST(revenue - lag(revenue) OVER (ORDER BY day) AS DECIMAL(21,5)) AS revenue_change
FROM (SELECT CAST(order_purchase_timestamp AS DATE) AS day,
             count(DISTINCT order_id) AS orders, CAST(sum(price) AS DECIMAL(20,5)) AS revenue
      FROM fact WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)
ORDER BY day
"""

SELLER_MONTHLY_REVENUE_SQL = SALES_FACT_CTE + """
SELECT seller_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       count(*) AS items, CAST(sum(price) AS DECIMAL(20,5)) AS revenue
FROM fact WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

CATEGORY_REVENUE_BY_STATE_SQL = SALES_FACT_CTE + """
SELECT customer_state, product_category_in_english, count(*) AS items,
       count(DISTINCT order_id) AS orders, CAST(sum(price) AS DECIMAL(20,5)) AS revenue
FROM fact WHERE customer_state IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

KPI_SUMMARY_SQL = SALES_FACT_CTE + """
SELECT count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS customers,
       count(DISTINCT seller_id) AS sellers, count(*) AS items,
       CAST(sum(price) AS DECIMAL(20,5)) AS revenue,
       CAST(sum(freight_value) AS DECIMAL(20,5)) AS freight
FROM fact
"""

AVERAGE_ORDER_VALUE_SQL = SALES_FACT_CTE + """
, per_order AS (SELECT order_id, sum(price + freight_value) AS value FROM fact GROUP BY order_id)
SELECT count(*) AS orders, CAST(sum(value) AS DECIMAL(21,5)) AS total_value,
       CAST(sum(value) AS DOUBLE) / count(*) AS mean_value
FROM per_order WHERE value IS NOT NULL
"""

AVERAGE_ORDER_VALUE_BY_STATE_SQL = SALES_FACT_CTE + """
, per_order AS (SELECT order_id, customer_state, sum(price + freight_value) AS value
                FROM fact GROUP BY order_id, customer_state)
SELECT customer_state, count(*) AS orders, CAST(sum(value) AS DECIMAL(21,5)) AS total_value,
       CAST(sum(value) AS DOUBLE) / count(*) AS mean_value
FROM per_order WHERE value IS NOT NULL AND customer_state IS NOT NULL
GROUP BY customer_state ORDER BY customer_state
"""

SELLER_DELIVERY_PERFORMANCE_SQL = SALES_FACT_CTE + """
, pairs AS (SELECT DISTINCT seller_id, order_id FROM fact),
d AS (
  SELECT order_id,
         date_diff('day', CAST(order_purchase_timestamp AS DATE),
                   CAST(order_delivered_customer_date AS DATE)) AS days,
         order_delivered_customer_date > order_estimated_delivery_date AS late
  FROM mp_orders
  WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL)
SELECT seller_id, count(*) AS delivered_orders, avg(days) AS mean_days,
       count(*) FILTER (WHERE late) AS late_orders,
       CAST(count(*) FILTER (WHERE late) AS DOUBLE) / count(*) AS late_share
FROM pairs JOIN d ON pairs.order_id = d.order_id
GROUP BY seller_id ORDER BY seller_id
"""

REPEAT_BUYERS_BY_STATE_SQL = SALES_FACT_CTE + """
, people AS (
  SELECT customer_state, customer_unique_id, count(DISTINCT order_id) AS orders
  FROM fact WHERE customer_state IS NOT NULL AND customer_unique_id IS NOT NULL
  GROUP BY 1, 2)
SELECT customer_state, count(*) AS buyers, count(*) FILTER (WHERE orders >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE orders >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM people GROUP BY customer_state ORDER BY customer_state
"""

ORDER_STATUS_SHARE_SQL = """
SELECT order_status, count(*) AS orders,
       count(*) / sum(count(*)) OVER () AS share
FROM mp_orders GROUP BY order_status ORDER BY order_status
"""

PAYMENT_TYPE_SHARE_SQL = """
SELECT payment_type, count(*) AS legs, CAST(sum(payment_value) AS DECIMAL(20,5)) AS value,
       CASE WHEN sum(sum(payment_value)) OVER () <> 0
            THEN CAST(sum(payment_value) AS DOUBLE) / CAST(sum(sum(payment_value)) OVER () AS DOUBLE)
       END AS share
FROM mp_order_payments GROUP BY payment_type ORDER BY payment_type
"""

_DELIVERED_CTE = """
WITH d AS (
  SELECT *, date_diff('day', CAST(order_purchase_timestamp AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS days
  FROM mp_orders
  WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    AND order_delivered_customer_date IS NOT NULL
)
"""

DELIVERY_TIMES_SQL = _DELIVERED_CTE + """
SELECT count(*) AS orders, avg(days) AS mean_days,
       CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days
FROM d
"""

DELIVERY_TIMES_BY_STATE_SQL = _DELIVERED_CTE + """
SELECT c.customer_state, count(*) AS orders, avg(days) AS mean_days,
       CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days
FROM d JOIN mp_customers c ON d.customer_id = c.customer_id
WHERE c.customer_state IS NOT NULL
GROUP BY c.customer_state ORDER BY c.customer_state
"""

LATE_DELIVERY_RATE_SQL = """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       count(*) AS delivered_orders,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)
         AS late_orders,
       CAST(count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)
            AS DOUBLE) / count(*) AS late_share
FROM mp_orders
WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
  AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

ORDER_TOTALS_SQL = """
SELECT order_id, count(*) AS item_rows, CAST(sum(price + freight_value) AS DECIMAL(21,5)) AS total
FROM mp_order_items GROUP BY order_id ORDER BY order_id
"""

PAYMENT_MISMATCH_SQL = """
WITH it AS (SELECT order_id, sum(price + freight_value) AS items_total
            FROM mp_order_items GROUP BY order_id),
     pt AS (SELECT order_id, sum(payment_value) AS paid_total
            FROM mp_order_payments GROUP BY order_id)
SELECT coalesce(it.order_id, pt.order_id) AS order_id,
       CAST(items_total AS DECIMAL(21,5)) AS items_total,
       CAST(paid_total AS DECIMAL(20,5)) AS paid_total,
       CAST(paid_total - items_total AS DECIMAL(22,5)) AS difference
FROM it FULL OUTER JOIN pt ON it.order_id = pt.order_id
WHERE items_total IS NULL OR paid_total IS NULL OR abs(paid_total - items_total) > 0.01
ORDER BY 1
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, order_status, order_purchase_timestamp
FROM mp_orders o
WHERE NOT EXISTS (SELECT 1 FROM mp_order_items i WHERE i.order_id = o.order_id)
ORDER BY order_id
"""

ZIP_CENTROIDS_SQL = """
WITH g AS (
  SELECT *, TRY_CAST(geolocation_lat AS DOUBLE) AS lat, TRY_CAST(geolocation_lng AS DOUBLE) AS lng
  FROM mp_geolocation
)
SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS samples,
       count(DISTINCT CASE WHEN geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
                           THEN (geolocation_lat, geolocation_lng) END) AS distinct_points,
       avg(CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN lat END) AS mean_lat,
       avg(CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN lng END) AS mean_lng
FROM g GROUP BY 1 ORDER BY 1
"""
