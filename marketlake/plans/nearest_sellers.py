"""The sellers nearest to the customers of each zip prefix.

Points on the globe are put into the cells of a cube grid around it, which has no date line and
no poles. A prefix looks for sellers in its own cell and the 26 around it; whatever lies
elsewhere is further away than a cell is wide. Prefixes that find too few sellers within that
distance look again in a grid with wider cells, until the cells hold the whole globe.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators.sampling import checkpointed
from marketlake.plans.analytics import zip_centroids
from marketlake.plans.market_insights import EARTH_RADIUS_KM, great_circle_km
from marketlake.sources.folder import SourceFolder

NEAREST = 3
FIRST_CELL_KM = 25
WIDENING = 4


def _cells(width: float, around: int = 0) -> Column:
    """The grid cells of a row's point, and those up to ``around`` cells away, as an array."""
    lat, lng = F.radians("lat"), F.radians("lng")
    at = [F.floor(axis / width) for axis in (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))]
    steps = range(-around, around + 1)
    return F.array(*[F.struct((at[0] + x).alias("x"), (at[1] + y).alias("y"), (at[2] + z).alias("z"))
                     for x in steps for y in steps for z in steps])


def nearest_places(points: DataFrame, places: DataFrame, k: int = NEAREST,
                   first_cell_km: float = FIRST_CELL_KM) -> DataFrame:
    """The ``k`` nearest ``places(place, lat, lng)`` of each of the distinct ``points(point, lat,
    lng)``, all in degrees: ``point, rank, place, distance_km``. Equally near ones rank by
    ``place``; with fewer than ``k`` places, all are listed."""
    nearest_first = Window.partitionBy("point").orderBy("distance_km", "place")
    distance = great_circle_km(F.col("lat"), F.col("lng"), F.col("place_lat"), F.col("place_lng"))
    solved, width = [], first_cell_km / EARTH_RADIUS_KM
    while True:
        whole_globe = width > 2
        asking = points.select("*", F.explode(_cells(width, 1)).alias("cell"))
        offered = places.select("place", F.col("lat").alias("place_lat"), F.col("lng").alias("place_lng"),
                                _cells(width)[0].alias("cell"))
        found = checkpointed(asking.join(offered, "cell").select("point", "place", distance.alias("distance_km"))
                             .withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k))
        if whole_globe:
            solved.append(found)
            break
        # A straight line of one cell's width, measured along the surface.
        surely_km = 2 * EARTH_RADIUS_KM * math.asin(width / 2) * (1 - 1e-9)
        complete = found.where((F.col("rank") == k) & (F.col("distance_km") <= surely_km)).select("point")
        solved.append(found.join(complete, "point", "left_semi"))
        points = checkpointed(points.join(complete, "point", "left_anti"))
        if points.isEmpty():
            break
        width *= WIDENING
    return reduce(DataFrame.unionByName, solved).select("point", "rank", "place", "distance_km")


def nearest_sellers(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest sellers of every customer zip prefix with a known place.

    Of the sellers in one zip prefix only the first ``k`` by id can be listed, so the others are
    left out before the search.
    """
    centre = checkpointed(zip_centroids(geolocation).where("mean_lat IS NOT NULL").select(
        "zip_code_prefix", F.col("mean_lat").alias("lat"), F.col("mean_lng").alias("lng")))
    by_id = Window.partitionBy("zip_code_prefix").orderBy("seller_id")
    first = (sellers.select(F.col("seller_zip_code_prefix").alias("zip_code_prefix"), "seller_id")
             .withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k))
    places = checkpointed(first.join(centre, "zip_code_prefix").select(F.col("seller_id").alias("place"), "lat", "lng"))
    points = customers.select(F.col("customer_zip_code_prefix").alias("zip_code_prefix")).distinct().join(
        centre, "zip_code_prefix").select(F.col("zip_code_prefix").alias("point"), "lat", "lng")
    return nearest_places(checkpointed(points), places, k).toDF(
        "customer_zip_code_prefix", "rank", "seller_id", "distance_km")


def nearest_sellers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    return nearest_sellers(src.customers(), src.sellers(), src.geolocation())


# Check SQL (DuckDB, tables registered under their file names): every pair is measured.
NEAREST_SELLERS_SQL = """
WITH g AS (
  SELECT geolocation_zip_code_prefix AS zip, TRY_CAST(geolocation_lat AS DOUBLE) AS lat,
         TRY_CAST(geolocation_lng AS DOUBLE) AS lng FROM mp_geolocation),
points AS (SELECT zip, avg(lat) AS lat, avg(lng) AS lng FROM g
           WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY zip),
pairs AS (
  SELECT c.zip AS customer_zip_code_prefix, s.seller_id, 2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS km
  FROM (SELECT DISTINCT customer_zip_code_prefix AS zip FROM mp_customers) c JOIN points a ON c.zip = a.zip,
       mp_sellers s JOIN points b ON s.seller_zip_code_prefix = b.zip),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_zip_code_prefix ORDER BY km, seller_id) AS rank FROM pairs)
SELECT customer_zip_code_prefix, CAST(rank AS INTEGER) AS rank, seller_id, km AS distance_km
FROM ranked WHERE rank <= 3
"""
