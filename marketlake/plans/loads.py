"""Full loads of the source tables into the lake, and table creation.

Each load reads a source table with its declared schema and replaces the lake
table with exactly those rows. A stored value whose type differs from the
declared one fails the read rather than turning into NULL. Loads write a new
snapshot and then switch the table to it, so a failed load leaves the previous
contents readable and a rerun gives the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import model
from marketlake.functions.rules import fill_default, month_start
from marketlake.functions.text import folded
from marketlake.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from marketlake.plans.facts import OTHERS
from marketlake.sources.folder import SourceFolder
from marketlake.sources.lake import Lake

# The seven lake tables filled by full loads, in load order.
FULL_LOADS = ["customers", "geolocation", "sellers", "orders", "order_items",
              "order_payments", "products"]


def load_table(source: SourceFolder, lake: Lake, name: str,
               bucket_by: tuple[int, list[str]] | None = None) -> DataFrame:
    """Replace lake table ``name`` with the source table's rows; returns the lake
    table as written. Orders, lines and payments loaded with the same
    ``bucket_by=(n, ["order_id"])`` are joined and grouped per order without a
    shuffle."""
    lake.overwrite(name, source.table(name), bucket_by=bucket_by)
    return lake.read(name)


def products_with_english(products: DataFrame, translations: DataFrame,
                          fold: bool = False,
                          max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Products left-joined to their category translations.

    Names compare byte for byte, or with ``fold`` after case folding and accent
    removal (as the source database's default comparison does). A category listed
    twice gives its products two rows; an unmatched product, or a NULL English name,
    gives 'others'; '' stays ''.

    With ``fold``, the folded key is computed once per distinct category name of
    each side, and the names are paired in that small set; products then join the
    pairs on their category name as stored, a plain equi-join that can be broadcast,
    so the product rows are never shuffled by a category key.
    """
    t = translations.select(F.col("product_category_name").alias("t_category"),
                            "product_category_name_english")
    p = products.select("product_id", "product_category_name")
    if fold:
        names = (p.select("product_category_name").distinct()
                 .filter(F.col("product_category_name").isNotNull())
                 .withColumn("__key", folded("product_category_name")))
        keyed = t.withColumn("__key", folded("t_category"))
        pairs = (names.join(bounded_broadcast(keyed, max_rows), "__key")
                 .select("product_category_name", "product_category_name_english"))
        joined = p.join(bounded_broadcast(pairs, max_rows), "product_category_name", "left")
    else:
        joined = p.join(bounded_broadcast(t, max_rows),
                        F.col("product_category_name") == F.col("t_category"), "left")
    return joined.select("product_id", "product_category_name",
                         fill_default("product_category_name_english", OTHERS)
                         .alias("product_category_in_english"))


def load_products(source: SourceFolder, lake: Lake, fold: bool = False) -> DataFrame:
    """Full load of products with their English category names (three columns)."""
    rows = products_with_english(source.products(), source.translations(), fold)
    lake.overwrite("products", rows)
    return lake.read("products")


def initial_load_all(source: SourceFolder, lake: Lake) -> DataFrame:
    """Run the seven full loads in order, then report each lake table's rows.

    A failing load raises and stops the job; tables written before it stay as
    written.
    """
    for name in FULL_LOADS:
        if name == "products":
            load_products(source, lake)
        else:
            load_table(source, lake, name)
    counts = [lake.read(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in FULL_LOADS]
    return reduce(lambda a, b: a.unionByName(b), counts)


def orders_with_month(orders: DataFrame) -> DataFrame:
    """Orders plus purchase_month, the first day of the purchase month."""
    return orders.withColumn("purchase_month", month_start("order_purchase_timestamp"))


def write_orders_partitioned(source: SourceFolder, lake: Lake,
                             table: str = "orders_by_month") -> DataFrame:
    """Write orders laid out by purchase month, so a filter on purchase_month
    reads only the matching folders (NULL months get their own folder)."""
    rows = orders_with_month(source.orders())
    lake.overwrite(table, rows, partition_by=["purchase_month"])
    return lake.read(table)


def create_lake_tables(spark: SparkSession, database: str, location: str,
                       schemas: dict[str, "object"] | None = None) -> DataFrame:
    """Create, if absent, a database and the eight typed, empty source tables, and
    report their declared columns with the NOT NULL rules.

    Column names, order and types come from ``schemas`` (table name to a Spark
    StructType, for example the schemas of exported source files) or else from the
    table specifications. Existing tables and their rows are left untouched.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    rows = []
    for name, spec in model.SOURCE_TABLES.items():
        fields = schemas[name].fields if schemas else spec.schema.fields
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        not_null = ",".join(spec.not_null)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet "
                  f"TBLPROPERTIES ('not_null_columns' = '{not_null}')")
        declared = set(spark.sql(
            f"SHOW TBLPROPERTIES `{database}`.`{name}` ('not_null_columns')"
        ).collect()[0]["value"].split(","))
        for pos, col in enumerate(spark.catalog.listColumns(f"`{database}`.`{name}`"), start=1):
            rows.append((name, pos, col.name, col.dataType, col.name in declared))
    return spark.createDataFrame(
        rows, "table_name string, column_position int, column_name string, "
              "data_type string, not_null boolean")


# -- jobs over a source folder, writing to the session's lake ----------------

def _src_lake(spark: SparkSession, source_dir: str) -> tuple[SourceFolder, Lake]:
    return SourceFolder(spark, source_dir), Lake.from_session(spark)


def load_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_table(*_src_lake(spark, source_dir), "customers")


def load_geolocation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_table(*_src_lake(spark, source_dir), "geolocation")


def load_sellers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_table(*_src_lake(spark, source_dir), "sellers")


def load_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_table(*_src_lake(spark, source_dir), "orders")


def load_order_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_table(*_src_lake(spark, source_dir), "order_items")


def load_order_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_table(*_src_lake(spark, source_dir), "order_payments")


def load_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_products(*_src_lake(spark, source_dir))


def products_translated_ci_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    return products_with_english(src.products(), src.translations(), fold=True)


def initial_load_all_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return initial_load_all(*_src_lake(spark, source_dir))


def write_orders_partitioned_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_orders_partitioned(*_src_lake(spark, source_dir))


def create_lake_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    lake = Lake.from_session(spark)
    schemas = {name: spark.read.parquet(src.path(name)).schema for name in model.SOURCE_TABLES}
    return create_lake_tables(spark, "marketlake_source", lake.root + "/source_db", schemas)


LOAD_PRODUCTS_SQL = """
SELECT p.product_id, p.product_category_name,
       coalesce(t.product_category_name_english, 'others') AS product_category_in_english
FROM mp_products p LEFT JOIN mp_category_translation t
  ON p.product_category_name = t.product_category_name
"""

PRODUCTS_TRANSLATED_CI_SQL = """
SELECT p.product_id, p.product_category_name,
       coalesce(t.product_category_name_english, 'others') AS product_category_in_english
FROM mp_products p LEFT JOIN mp_category_translation t
  ON lower(strip_accents(p.product_category_name)) = lower(strip_accents(t.product_category_name))
"""

INITIAL_LOAD_ALL_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count FROM mp_customers
UNION ALL SELECT 'geolocation', count(*) FROM mp_geolocation
UNION ALL SELECT 'sellers', count(*) FROM mp_sellers
UNION ALL SELECT 'orders', count(*) FROM mp_orders
UNION ALL SELECT 'order_items', count(*) FROM mp_order_items
UNION ALL SELECT 'order_payments', count(*) FROM mp_order_payments
UNION ALL SELECT 'products', count(*) FROM mp_products p
  LEFT JOIN mp_category_translation t ON p.product_category_name = t.product_category_name
"""

WRITE_ORDERS_PARTITIONED_SQL = """
SELECT *, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month
FROM mp_orders
"""


def _copy_sql(name: str) -> str:
    spec = model.SOURCE_TABLES[name]
    return f"SELECT {', '.join(spec.column_names)} FROM mp_{spec.source_file}"


LOAD_CUSTOMERS_SQL = _copy_sql("customers")
LOAD_GEOLOCATION_SQL = _copy_sql("geolocation")
LOAD_SELLERS_SQL = _copy_sql("sellers")
LOAD_ORDERS_SQL = _copy_sql("orders")
LOAD_ORDER_ITEMS_SQL = _copy_sql("order_items")
LOAD_ORDER_PAYMENTS_SQL = _copy_sql("order_payments")
