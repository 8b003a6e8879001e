"""When a seller's business changed: the month that best splits its revenue in two levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.plans.analytics import seller_monthly_revenue
from marketlake.plans.facts import SALES_FACT_CTE, sales_fact_from
from marketlake.sources.folder import SourceFolder


def seller_change_points(monthly: DataFrame) -> DataFrame:
    """Per seller of ``monthly(seller_id, month, revenue)`` the month from which its mean monthly
    revenue differs most clearly from before, with both means.

    A seller's months run from its first sale to the last month of all sellers, and months
    without sales count as 0, so a seller that stopped shows as a fall. The month chosen leaves
    the smallest squared deviations from the two means; of equals, the earliest counts. Sellers
    with one month or constant revenue have no row.
    """
    last = monthly.agg(F.max("month").alias("last"))
    spans = monthly.groupBy("seller_id").agg(F.min("month").alias("first")).withColumn("last", last.scalar())
    months = spans.select("seller_id", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    series = months.join(monthly, ["seller_id", "month"], "left").withColumn(
        "revenue", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)))
    # A seller has one row per calendar month, so these windows stay small.
    seller = Window.partitionBy("seller_id")
    earlier = seller.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    n, before = F.col("n"), F.col("n_before")
    split = (series.select("seller_id", "month", F.count(F.lit(1)).over(seller).alias("n"),
                           F.sum("revenue").over(seller).alias("total"),
                           F.count(F.lit(1)).over(earlier).alias("n_before"), F.sum("revenue").over(earlier).alias("sum_before"))
             .where("n_before > 0")
             .withColumn("mean_before", F.col("sum_before") / before)
             .withColumn("mean_after", (F.col("total") - F.col("sum_before")) / (n - before)))
    # What the split takes off the squared deviations; rounded, so that equal splits tie.
    gain = F.round(before * (n - before) / n * F.pow(F.col("mean_after") - F.col("mean_before"), 2), 3)
    best = F.max_by(F.struct("month", "mean_before", "mean_after"),
                    F.struct(gain, -F.col("n_before")))
    return (split.where(gain > 0).groupBy("seller_id").agg(best.alias("best")).select("seller_id", "best.*"))


def seller_change_points_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return seller_change_points(seller_monthly_revenue(sales_fact_from(SourceFolder(spark, source_dir))))


# Check SQL (DuckDB): every split of every seller's months, by its squared deviations.
SELLER_CHANGE_POINTS_SQL = SALES_FACT_CTE + """
, m AS (SELECT seller_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, CAST(sum(price) AS DOUBLE) AS revenue
        FROM fact WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL),
s AS (SELECT seller_id, CAST(unnest(generate_series(min(month), (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM m GROUP BY seller_id),
x AS (SELECT seller_id, month, coalesce(revenue, 0) AS revenue FROM s LEFT JOIN m USING (seller_id, month)),
splits AS (
  SELECT a.seller_id, a.month, avg(b.revenue) FILTER (b.month < a.month) AS mean_before,
         avg(b.revenue) FILTER (b.month >= a.month) AS mean_after,
         var_pop(b.revenue) * count(*) - var_pop(b.revenue) FILTER (b.month < a.month) * count(*) FILTER (b.month < a.month)
           - var_pop(b.revenue) FILTER (b.month >= a.month) * count(*) FILTER (b.month >= a.month) AS gain
  FROM x a JOIN x b USING (seller_id) GROUP BY a.seller_id, a.month HAVING count(*) FILTER (b.month < a.month) > 0)
SELECT seller_id, month, mean_before, mean_after FROM splits WHERE round(gain, 3) > 0
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY round(gain, 3) DESC, month) = 1
"""
