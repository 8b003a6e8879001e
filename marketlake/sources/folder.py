"""Reading a folder of Parquet exports of the source tables.

A source folder holds one Parquet file (or directory) per table, named
``<prefix><table>.parquet``; with the default prefix ``mp_`` the orders table is
``mp_orders.parquet`` and the category translations ``mp_category_translation.parquet``.
Tables are read with their declared schema, so a column whose stored type does not
match fails the read instead of silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake import model


class SourceFolder:
    """Typed access to the source tables exported into one folder."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "mp_"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def spec(self, name: str) -> model.TableSpec:
        if name in model.SOURCE_TABLES:
            return model.SOURCE_TABLES[name]
        if name in model.EXTRA_TABLES:
            return model.EXTRA_TABLES[name]
        raise KeyError(f"unknown source table {name!r}")

    def path(self, name: str) -> str:
        return f"{self.root}/{self.prefix}{self.spec(name).source_file}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema (column names and types)."""
        spec = self.spec(name)
        return self.spark.read.schema(spec.schema).parquet(self.path(name))

    # Short names for the tables most jobs read.
    def customers(self) -> DataFrame:
        return self.table("customers")

    def geolocation(self) -> DataFrame:
        return self.table("geolocation")

    def products(self) -> DataFrame:
        return self.table("products")

    def sellers(self) -> DataFrame:
        return self.table("sellers")

    def translations(self) -> DataFrame:
        return self.table("product_category_name_translation")

    def orders(self) -> DataFrame:
        return self.table("orders")

    def order_items(self) -> DataFrame:
        return self.table("order_items")

    def order_payments(self) -> DataFrame:
        return self.table("order_payments")

    def customer_feed(self) -> DataFrame:
        return self.table("customer_feed")

    def lake_orders(self) -> DataFrame:
        return self.table("lake_orders")

    def lake_product_files(self) -> DataFrame:
        return self.table("lake_products")

    def lake_log(self) -> DataFrame:
        return self.table("lake_log")
