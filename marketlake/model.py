"""Table specifications of the marketplace's source and lake tables.

Each ``TableSpec`` records a table's columns in source order with their Spark SQL
types, which columns the source declares NOT NULL, the maximum width of its text
columns, and its key. Loads read with these schemas, the checks enforce them, and
``create_lake_tables`` creates tables from them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Text widths of the source columns, in characters: ids, cities, coordinates and
# category names hold 50; states 5; order status and payment type 20.
ID_WIDTH = 50
STATE_WIDTH = 5
CODE_WIDTH = 20

MONEY = "decimal(10,5)"


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    not_null: bool = False
    width: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()
    merge_key: tuple[str, ...] = ()
    source_file: str = ""
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, spark_type(c.type), True)
                             for c in self.columns])

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns)

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if c.not_null]

    @property
    def text_widths(self) -> list[tuple[str, int]]:
        return [(c.name, c.width) for c in self.columns if c.width is not None]

    @property
    def money_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.type == MONEY]

    @property
    def unique_key(self) -> tuple[str, ...]:
        return self.primary_key or self.merge_key


def spark_type(name: str) -> T.DataType:
    """The Spark type for one of the simple type names the specs use."""
    simple = {
        "string": T.StringType(),
        "int": T.IntegerType(),
        "bigint": T.LongType(),
        "double": T.DoubleType(),
        "date": T.DateType(),
        "timestamp_ntz": T.TimestampNTZType(),
        "boolean": T.BooleanType(),
        "binary": T.BinaryType(),
    }
    if name in simple:
        return simple[name]
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unsupported type {name!r}")


def _c(name, type_, not_null=False, width=None):
    return Column(name, type_, not_null, width)


CUSTOMERS = TableSpec(
    "customers",
    (
        _c("customer_id", "string", True, ID_WIDTH),
        _c("customer_unique_id", "string", True, ID_WIDTH),
        _c("customer_zip_code_prefix", "int"),
        _c("customer_city", "string", False, ID_WIDTH),
        _c("customer_state", "string", False, STATE_WIDTH),
    ),
    primary_key=("customer_id",),
    source_file="customers",
)

GEOLOCATION = TableSpec(
    "geolocation",
    (
        _c("geolocation_zip_code_prefix", "int", True),
        _c("geolocation_lat", "string", False, ID_WIDTH),
        _c("geolocation_lng", "string", False, ID_WIDTH),
        _c("geolocation_city", "string", False, ID_WIDTH),
        _c("geolocation_state", "string", False, STATE_WIDTH),
    ),
    source_file="geolocation",
)

PRODUCTS = TableSpec(
    "products",
    (
        _c("product_id", "string", True, ID_WIDTH),
        _c("product_category_name", "string", False, ID_WIDTH),
        _c("product_name_length", "int"),
        _c("product_description_length", "int"),
        _c("product_photos_qty", "int"),
        _c("product_weight_g", "int"),
        _c("product_length_cm", "int"),
        _c("product_height_cm", "int"),
        _c("product_width_cm", "int"),
    ),
    primary_key=("product_id",),
    source_file="products",
)

SELLERS = TableSpec(
    "sellers",
    (
        _c("seller_id", "string", True, ID_WIDTH),
        _c("seller_zip_code_prefix", "int"),
        _c("seller_city", "string", False, ID_WIDTH),
        _c("seller_state", "string", False, STATE_WIDTH),
    ),
    primary_key=("seller_id",),
    source_file="sellers",
)

TRANSLATIONS = TableSpec(
    "product_category_name_translation",
    (
        _c("product_category_name", "string", False, ID_WIDTH),
        _c("product_category_name_english", "string", False, ID_WIDTH),
    ),
    source_file="category_translation",
)

ORDERS = TableSpec(
    "orders",
    (
        _c("order_id", "string", True, ID_WIDTH),
        _c("customer_id", "string", True, ID_WIDTH),
        _c("order_status", "string", False, CODE_WIDTH),
        _c("order_purchase_timestamp", "timestamp_ntz"),
        _c("order_approved_at", "timestamp_ntz"),
        _c("order_delivered_carrier_date", "timestamp_ntz"),
        _c("order_delivered_customer_date", "timestamp_ntz"),
        _c("order_estimated_delivery_date", "timestamp_ntz"),
    ),
    primary_key=("order_id",),
    source_file="orders",
    foreign_keys=(("customer_id", "customers", "customer_id"),),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        _c("order_id", "string", True, ID_WIDTH),
        _c("order_item_id", "int"),
        _c("product_id", "string", True, ID_WIDTH),
        _c("seller_id", "string", True, ID_WIDTH),
        _c("shipping_limit_date", "timestamp_ntz"),
        _c("price", MONEY),
        _c("freight_value", MONEY),
    ),
    merge_key=("order_id", "order_item_id"),
    source_file="order_items",
    foreign_keys=(
        ("order_id", "orders", "order_id"),
        ("product_id", "products", "product_id"),
        ("seller_id", "sellers", "seller_id"),
    ),
)

ORDER_PAYMENTS = TableSpec(
    "order_payments",
    (
        _c("order_id", "string", True, ID_WIDTH),
        _c("payment_sequential", "int"),
        _c("payment_type", "string", False, CODE_WIDTH),
        _c("payment_installments", "int"),
        _c("payment_value", MONEY),
    ),
    merge_key=("order_id", "payment_sequential"),
    source_file="order_payments",
    foreign_keys=(("order_id", "orders", "order_id"),),
)

# The eight source tables, parents before children.
SOURCE_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (CUSTOMERS, GEOLOCATION, PRODUCTS, SELLERS, TRANSLATIONS,
                 ORDERS, ORDER_ITEMS, ORDER_PAYMENTS)
}

# Change feed of customer records: the customer columns plus the arrival time.
CUSTOMER_FEED = TableSpec(
    "customer_feed",
    CUSTOMERS.columns + (_c("arrived_at", "timestamp_ntz", True),),
    source_file="customer_feed",
)

# The products lake table holds three text columns.
LAKE_PRODUCTS = TableSpec(
    "products",
    (
        _c("product_id", "string"),
        _c("product_category_name", "string"),
        _c("product_category_in_english", "string"),
    ),
)

# Rows of a commit-logged table's data files, each with its file name relative to
# the table root, and the lines of its commit log.
LAKE_PRODUCT_FILES = TableSpec(
    "lake_products",
    (_c("file_name", "string", True),) + LAKE_PRODUCTS.columns,
    source_file="lake_products",
)
LAKE_LOG = TableSpec(
    "lake_log",
    (_c("log_file", "string", True), _c("line", "string", True)),
    source_file="lake_log",
)
# Lake copy of orders as appended by earlier refreshes.
LAKE_ORDERS = TableSpec("lake_orders", ORDERS.columns, source_file="lake_orders")

# Spreadsheet exports of the source tables, one file in each row.
WORKBOOKS = TableSpec(
    "workbooks",
    (_c("file_name", "string", True), _c("table_name", "string", True),
     _c("content", "binary", True)),
    source_file="workbooks",
)

EXTRA_TABLES: dict[str, TableSpec] = {
    s.source_file: s
    for s in (CUSTOMER_FEED, LAKE_PRODUCT_FILES, LAKE_LOG, LAKE_ORDERS, WORKBOOKS)
}

# The five foreign keys as (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    (spec.name, col, parent, pcol)
    for spec in SOURCE_TABLES.values()
    for col, parent, pcol in spec.foreign_keys
]
