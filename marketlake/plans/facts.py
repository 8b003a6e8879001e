"""The sales fact: each order line joined to its order, customer, product and seller.

Plan shape. The small dimensions (English category names per product, seller
states) are broadcast after a row-count check, so the order lines are filtered
and widened without a shuffle and the hot product and hot seller cost nothing
extra. Orders and customers grow with the data, so they meet the lines in
shuffle joins on their keys; adaptive execution splits a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.rules import fill_default
from marketlake.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, row_counts
from marketlake.sources.folder import SourceFolder

OTHERS = "others"

FACT_COLUMNS = [
    "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
    "order_status", "order_purchase_timestamp", "customer_unique_id", "customer_city",
    "customer_state", "seller_state", "product_category_in_english",
]


def category_names(translations: DataFrame) -> DataFrame:
    """One English name per category: the smallest in byte order when a category is
    listed several times, with a NULL English name counted as 'others'."""
    return (translations.filter(F.col("product_category_name").isNotNull())
            .groupBy("product_category_name")
            .agg(F.min(fill_default("product_category_name_english", OTHERS))
                 .alias("product_category_in_english")))


def product_names(products: DataFrame, translations: DataFrame,
                  max_rows: int = DEFAULT_BROADCAST_ROWS,
                  translation_rows: int | None = None) -> DataFrame:
    """product_id and its English category name, exactly one row per product."""
    if translation_rows is None:
        translation_rows = translations.count()
    names = bounded_broadcast(category_names(translations), max_rows,
                              row_count=translation_rows)
    return (products.select("product_id", "product_category_name")
            .join(names, "product_category_name", "left")
            .select("product_id",
                    fill_default("product_category_in_english", OTHERS)
                    .alias("product_category_in_english")))


def sales_fact(items: DataFrame, orders: DataFrame, customers: DataFrame,
               products: DataFrame, sellers: DataFrame, translations: DataFrame,
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Order lines with a known order, customer, product and seller; repeated lines
    are kept and no join multiplies a line."""
    counts = row_counts({"translations": translations, "products": products,
                         "sellers": sellers})
    names = bounded_broadcast(
        product_names(products, translations, max_rows, counts["translations"]), max_rows,
        row_count=counts["products"])
    seller_states = bounded_broadcast(sellers.select("seller_id", "seller_state"), max_rows,
                                      row_count=counts["sellers"])
    lines = (items.select("order_id", "order_item_id", "product_id", "seller_id",
                          "price", "freight_value")
             .join(names, "product_id")
             .join(seller_states, "seller_id"))
    buyers = (orders.select("order_id", "customer_id", "order_status",
                            "order_purchase_timestamp")
              .join(customers.select("customer_id", "customer_unique_id",
                                     "customer_city", "customer_state"), "customer_id"))
    return lines.join(buyers, "order_id").select(*FACT_COLUMNS)


def sales_fact_from(source: SourceFolder, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    return sales_fact(source.order_items(), source.orders(), source.customers(),
                      source.products(), source.sellers(), source.translations(), max_rows)


def sales_fact_job(spark, source_dir: str) -> DataFrame:
    """The sales fact over the source tables in ``source_dir``."""
    return sales_fact_from(SourceFolder(spark, source_dir))


# Check SQL (DuckDB) for the sales fact over the source tables, registered
# under their file names; the analytics' check SQL builds on it.
SALES_FACT_CTE = """
WITH names AS (
  SELECT product_category_name AS cat,
         min(coalesce(product_category_name_english, 'others')) AS eng
  FROM mp_category_translation
  WHERE product_category_name IS NOT NULL
  GROUP BY product_category_name
),
fact AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
         o.order_status, o.order_purchase_timestamp, c.customer_unique_id, c.customer_city,
         c.customer_state, s.seller_state,
         coalesce(n.eng, 'others') AS product_category_in_english
  FROM mp_order_items i
  JOIN mp_orders o ON i.order_id = o.order_id
  JOIN mp_customers c ON o.customer_id = c.customer_id
  JOIN mp_products p ON i.product_id = p.product_id
  JOIN mp_sellers s ON i.seller_id = s.seller_id
  LEFT JOIN names n ON p.product_category_name = n.cat
)
"""

SALES_FACT_SQL = SALES_FACT_CTE + "SELECT * FROM fact"
