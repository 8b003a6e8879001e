"""Rules of the customer simulator, applied to whole tables: the donor set, place
sampling for new customers, and repeatable surrogate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import rules
from marketlake.operators.sampling import limit_rows, sample_assign
from marketlake.sources.folder import SourceFolder

PLACE_COLUMNS = ["customer_zip_code_prefix", "customer_city", "customer_state"]


def first_customers_by_id(customers: DataFrame, n: int = 100_000) -> DataFrame:
    """The ``n`` customer records with the smallest customer_id (byte order)."""
    return limit_rows(customers, n, "customer_id")


def surrogate_keys(customers: DataFrame, seed: int = rules.DEFAULT_SEED) -> DataFrame:
    """A repeatable UUID-shaped id per distinct customer_unique_id."""
    people = customers.select("customer_unique_id").filter(
        F.col("customer_unique_id").isNotNull()).distinct()
    return people.select("customer_unique_id",
                         rules.surrogate_key("customer_unique_id", seed).alias("surrogate_id"))


def new_customer_ids(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Distinct customer ids of the feed that the customers table lacks."""
    return (feed.select("customer_id").distinct()
            .join(customers.select("customer_id"), "customer_id", "left_anti"))


def sample_customer_locations(customers: DataFrame, new_ids: DataFrame,
                              seed: int = rules.DEFAULT_SEED) -> DataFrame:
    """Give each new customer the zip, city and state of one existing customer,
    drawn with replacement from the customers with a complete place, numbered by
    customer_id."""
    complete = F.lit(True)
    for c in PLACE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    donors = customers.filter(complete).select("customer_id", *PLACE_COLUMNS)
    return sample_assign(new_ids, "customer_id",
                         donors.withColumnRenamed("customer_id", "donor_id"),
                         [F.col("donor_id").asc()], PLACE_COLUMNS, "donor", seed)


def first_customers_by_id_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_customers_by_id(SourceFolder(spark, source_dir).customers())


def surrogate_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return surrogate_keys(SourceFolder(spark, source_dir).customers())


def sample_customer_locations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    customers = src.customers()
    return sample_customer_locations(customers, new_customer_ids(customers, src.customer_feed()))


FIRST_CUSTOMERS_BY_ID_SQL = """
SELECT * FROM mp_customers ORDER BY customer_id LIMIT 100000
"""

SURROGATE_KEYS_SQL = """
WITH p AS (SELECT DISTINCT customer_unique_id, md5('42|' || customer_unique_id) AS h
           FROM mp_customers WHERE customer_unique_id IS NOT NULL)
SELECT customer_unique_id,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' ||
       substr(h, 17, 4) || '-' || substr(h, 21, 12) AS surrogate_id
FROM p ORDER BY 1
"""

SAMPLE_CUSTOMER_LOCATIONS_SQL = """
WITH donors AS (
  SELECT row_number() OVER (ORDER BY customer_id) - 1 AS idx, customer_zip_code_prefix,
         customer_city, customer_state
  FROM mp_customers
  WHERE customer_zip_code_prefix IS NOT NULL AND customer_city IS NOT NULL
    AND customer_state IS NOT NULL),
n AS (SELECT count(*) AS d FROM donors),
new AS (SELECT DISTINCT customer_id FROM mp_customer_feed
        WHERE customer_id NOT IN (SELECT customer_id FROM mp_customers))
SELECT new.customer_id, donors.customer_zip_code_prefix, donors.customer_city,
       donors.customer_state
FROM new, n
JOIN donors ON donors.idx =
  CAST(('0x' || substr(md5('42|donor|' || new.customer_id), 1, 8))::BIGINT AS BIGINT) % n.d
ORDER BY 1
"""
