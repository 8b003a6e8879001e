"""Products bought together, delivery by distance, and one name per city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.text import folded
from marketlake.operators.sampling import checkpointed
from marketlake.plans.analytics import delivered_orders, zip_centroids
from marketlake.sources.folder import SourceFolder
from marketlake.sources.lake import Lake

EARTH_RADIUS_KM = 6371.0
BAND_KM = 100


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products that some order contains, with its lift: how much more often
    than by chance they are bought together."""
    baskets = checkpointed(items.groupBy("order_id")
                           .agg(F.array_sort(F.collect_set("product_id")).alias("products")))
    n = baskets.count()
    sold = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(
        F.count(F.lit(1)).alias("orders"))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = (baskets.where(F.size("products") > 1)
             .select("products", F.posexplode("products").alias("at", "product_a"))
             .select("product_a", F.explode(later).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    lift = (F.col("orders_together").cast("double") * n
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return (pairs.join(sold.toDF("product_a", "orders_a"), "product_a")
            .join(sold.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance of two points given in degrees; NULL if a coordinate is."""
    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))

    part = half_sine(lat_a, lat_b) + (F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
                                      * half_sine(lng_a, lng_b))
    return F.when(part.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(part), F.lit(1.0))))


def delivery_by_distance(items: DataFrame, orders: DataFrame, customers: DataFrame,
                         sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Order lines, mean freight and mean days to delivery per 100 km between the zip
    prefixes of seller and customer; one row without a distance for unknown places."""
    points = checkpointed(zip_centroids(geolocation).select("zip_code_prefix", "mean_lat", "mean_lng"))

    def placed(rows: DataFrame, key: str, prefix: str, side: str) -> DataFrame:
        at = points.toDF(prefix, f"{side}_lat", f"{side}_lng")
        return rows.select(key, prefix).join(at, prefix, "left").drop(prefix)

    buyers = placed(customers, "customer_id", "customer_zip_code_prefix", "buyer")
    shops = placed(sellers, "seller_id", "seller_zip_code_prefix", "seller")
    days = delivered_orders(orders).select("order_id", "days")
    placed_orders = (orders.select("order_id", "customer_id").join(buyers, "customer_id")
                     .join(days, "order_id", "left"))
    km = great_circle_km(*map(F.col, ("buyer_lat", "buyer_lng", "seller_lat", "seller_lng")))
    return (items.select("order_id", "seller_id", "freight_value")
            .join(shops, "seller_id").join(placed_orders, "order_id")
            .groupBy((F.floor(km / BAND_KM) * BAND_KM).cast("int").alias("from_km"))
            .agg(F.count(F.lit(1)).alias("items"),
                 F.avg(F.col("freight_value").cast("double")).alias("mean_freight"),
                 F.avg("days").alias("mean_days")))


def standardize_cities(places: DataFrame) -> DataFrame:
    """Per stored spelling in ``places(state, city)``: its rows and the city's standard name.

    Spellings name the same city when they differ only in case, accents, outer spaces or an
    ending ' - xx' with their state. The standard name is the commonest text, without outer
    spaces; of equally common ones the first in byte order. Only distinct spellings are
    folded.
    """
    spellings = checkpointed(places.where(F.col("state").isNotNull() & F.col("city").isNotNull())
                             .groupBy("state", "city").agg(F.count(F.lit(1)).alias("rows")))
    state, name = F.lower("state"), F.trim("folded")
    ending = F.concat(F.lit(" - "), state)
    bare = F.when(F.endswith(name, ending), F.trim(F.left(name, F.length(name) - F.length(ending))))
    named = checkpointed(spellings.withColumn("folded", folded("city")).select(
        "state", "city", "rows", state.alias("state_key"), F.coalesce(bare, name).alias("city_key")))
    key = ["state_key", "city_key"]
    common = (named.groupBy(*key, F.trim("city").alias("text")).agg(F.sum("rows").alias("n"))
              .groupBy(*key).agg(F.min(F.struct(-F.col("n"), "text")).alias("first"))
              .select(*key, F.col("first.text").alias("standard_city")))
    return named.join(common, key).select("state", "city", "rows", "standard_city")


def products_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return products_bought_together(SourceFolder(spark, source_dir).order_items())


def delivery_by_distance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    return delivery_by_distance(src.order_items(), src.orders(), src.customers(), src.sellers(),
                                src.geolocation())


def standardize_cities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the mapping of all stored city names to the lake and return it."""
    src, lake = SourceFolder(spark, source_dir), Lake.from_session(spark)
    places = (src.customers().select("customer_state", "customer_city").toDF("state", "city")
              .unionByName(src.sellers().select("seller_state", "seller_city").toDF("state", "city"))
              .unionByName(src.geolocation().select("geolocation_state", "geolocation_city")
                           .toDF("state", "city")))
    lake.overwrite("city_names", standardize_cities(places))
    return lake.read("city_names")


# -- check SQL (DuckDB, tables registered under their file names) -----------

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM mp_order_items),
sold AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, s.orders AS orders_a, t.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b)
         / (s.orders * t.orders) AS lift
FROM pairs JOIN sold s ON product_a = s.product_id JOIN sold t ON product_b = t.product_id
"""

DELIVERY_BY_DISTANCE_SQL = """
WITH g AS (
  SELECT geolocation_zip_code_prefix AS zip, TRY_CAST(geolocation_lat AS DOUBLE) AS lat,
         TRY_CAST(geolocation_lng AS DOUBLE) AS lng FROM mp_geolocation),
points AS (SELECT zip, avg(lat) AS lat, avg(lng) AS lng FROM g
           WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY zip),
lines AS (
  SELECT i.freight_value,
         CASE WHEN o.order_status = 'delivered' THEN
           date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                     CAST(o.order_delivered_customer_date AS DATE)) END AS days,
         2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS km,
         a.lat IS NOT NULL AND b.lat IS NOT NULL AS known
  FROM mp_order_items i JOIN mp_orders o ON i.order_id = o.order_id
  JOIN mp_customers c ON o.customer_id = c.customer_id JOIN mp_sellers s ON i.seller_id = s.seller_id
  LEFT JOIN points a ON c.customer_zip_code_prefix = a.zip
  LEFT JOIN points b ON s.seller_zip_code_prefix = b.zip)
SELECT CASE WHEN known THEN CAST(floor(km / 100) * 100 AS INTEGER) END AS from_km, count(*) AS items,
       avg(CAST(freight_value AS DOUBLE)) AS mean_freight, avg(days) AS mean_days
FROM lines GROUP BY 1
"""

STANDARDIZE_CITIES_SQL = """
WITH places AS (
  SELECT customer_state AS state, customer_city AS city FROM mp_customers
  UNION ALL SELECT seller_state, seller_city FROM mp_sellers
  UNION ALL SELECT geolocation_state, geolocation_city FROM mp_geolocation),
spellings AS (
  SELECT state, city, count(*) AS n, lower(state) AS state_key, trim(strip_accents(lower(city)), ' ') AS name
  FROM places WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city),
named AS (
  SELECT *, CASE WHEN ends_with(name, ' - ' || state_key)
                 THEN trim(left(name, length(name) - length(state_key) - 3), ' ') ELSE name END AS city_key
  FROM spellings),
texts AS (SELECT state_key, city_key, trim(city, ' ') AS text, sum(n) AS n FROM named GROUP BY 1, 2, 3),
common AS (SELECT * FROM texts
           QUALIFY row_number() OVER (PARTITION BY state_key, city_key ORDER BY n DESC, text) = 1)
SELECT state, city, named.n AS rows, text AS standard_city
FROM named JOIN common USING (state_key, city_key)
"""
