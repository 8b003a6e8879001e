"""Order and payment rules of the order simulator, applied to whole tables.

Derived statuses, milestone offsets, shipping deadlines, timestamp text, line
numbering, repeatable draws and payment legs. All are per-row expressions or a
single keyed join, so they scale with the tables and never depend on how rows are
partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import model
from marketlake.functions import rules
from marketlake.operators.payments import split_payments
from marketlake.operators.windows import number_rows
from marketlake.plans.analytics import order_totals
from marketlake.sources.folder import SourceFolder

MILESTONES = {
    "approval_minutes": "order_approved_at",
    "carrier_minutes": "order_delivered_carrier_date",
    "delivery_minutes": "order_delivered_customer_date",
    "estimate_minutes": "order_estimated_delivery_date",
}

PAYMENT_METHODS = ["boleto", "credit_card", "voucher"]


def order_lead_minutes(orders: DataFrame) -> DataFrame:
    """Whole minutes from purchase to each milestone (negative when earlier)."""
    return orders.select("order_id", *[
        rules.minutes_between("order_purchase_timestamp", c).alias(name)
        for name, c in MILESTONES.items()])


def order_status_as_of(orders: DataFrame, as_of: dt.datetime = rules.DEFAULT_AS_OF) -> DataFrame:
    """Each order's status derived from its milestone times as of ``as_of``."""
    return orders.select("order_id", rules.order_status_as_of(as_of).alias("derived_status"))


def mask_pending_dates(orders: DataFrame, as_of: dt.datetime = rules.DEFAULT_AS_OF) -> DataFrame:
    """Orders with the derived status; orders still processing lose their carrier
    and estimated dates while the future delivery time stays."""
    status = rules.order_status_as_of(as_of)
    pending = status == F.lit(rules.PROCESSING)
    masked = {"order_delivered_carrier_date", "order_estimated_delivery_date"}
    cols = []
    for c in model.ORDERS.column_names:
        if c == "order_status":
            cols.append(status.alias(c))
        elif c in masked:
            cols.append(F.when(pending, F.lit(None)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return orders.select(*cols)


def shipping_deadline(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order line with its own order's estimated delivery time minus one day."""
    estimates = orders.select("order_id", "order_estimated_delivery_date")
    return (items.select("order_id", "order_item_id", "shipping_limit_date")
            .join(estimates, "order_id", "left")
            .select("order_id", "order_item_id", "shipping_limit_date",
                    rules.minus_one_day("order_estimated_delivery_date").alias("derived_limit")))


def parse_purchase_text(orders: DataFrame) -> DataFrame:
    """Purchase times written as text and parsed back (a round trip)."""
    text = rules.format_timestamp("order_purchase_timestamp")
    return (orders.select("order_id", text.alias("purchase_text"))
            .withColumn("parsed", rules.parse_timestamp("purchase_text")))


def number_order_lines(items: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Each order's lines numbered 1..n by (order_item_id, product_id, seller_id,
    shipping_limit_date, price, freight_value), NULLs last; exact repeats take
    consecutive numbers."""
    order = [F.col(c).asc_nulls_last() for c in
             ["order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
              "freight_value"]]
    kwargs = {} if hot_rows is None else {"hot_rows": hot_rows}
    return number_rows(items, ["order_id"], order, "line_number", **kwargs)


def seeded_draws(orders: DataFrame, seed: int = rules.DEFAULT_SEED) -> DataFrame:
    """Per order: line count 1-5, payment method, installments 1-12 and purchase gap
    10-180 minutes, each drawn from the seeded hash of the order id."""
    k = "order_id"
    return orders.select(
        k,
        rules.seeded_int("items", k, 1, 5, seed).alias("n_items"),
        rules.seeded_choice("payment_type", k, PAYMENT_METHODS, seed).alias("payment_type"),
        rules.seeded_int("installments", k, 1, 12, seed).alias("installments"),
        rules.seeded_int("gap", k, 10, 180, seed).alias("gap_minutes"))


def payment_legs(items: DataFrame, voucher_share: str = "0.25",
                 seed: int = rules.DEFAULT_SEED) -> DataFrame:
    """Payment legs for every order with a total, using its drawn method and
    installments."""
    totals = order_totals(items).filter(F.col("total").isNotNull())
    drawn = seeded_draws(totals.select("order_id"), seed)
    return split_payments(totals.join(drawn, "order_id"), voucher_share)


# -- jobs over a source folder ----------------------------------------------

def order_lead_minutes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_lead_minutes(SourceFolder(spark, source_dir).orders())


def order_status_as_of_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_status_as_of(SourceFolder(spark, source_dir).orders())


def mask_pending_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return mask_pending_dates(SourceFolder(spark, source_dir).orders())


def shipping_deadline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    return shipping_deadline(src.order_items(), src.orders())


def parse_purchase_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_purchase_text(SourceFolder(spark, source_dir).orders())


def number_order_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return number_order_lines(SourceFolder(spark, source_dir).order_items())


def seeded_draws_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return seeded_draws(SourceFolder(spark, source_dir).orders())


def split_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_legs(SourceFolder(spark, source_dir).order_items())


# -- check SQL (DuckDB) -----------------------------------------------------

ORDER_LEAD_MINUTES_SQL = """
SELECT order_id,
  trunc(date_diff('second', order_purchase_timestamp, order_approved_at) / 60)::BIGINT
    AS approval_minutes,
  trunc(date_diff('second', order_purchase_timestamp, order_delivered_carrier_date) / 60)::BIGINT
    AS carrier_minutes,
  trunc(date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 60)::BIGINT
    AS delivery_minutes,
  trunc(date_diff('second', order_purchase_timestamp, order_estimated_delivery_date) / 60)::BIGINT
    AS estimate_minutes
FROM mp_orders ORDER BY order_id
"""

ORDER_STATUS_AS_OF_SQL = """
SELECT order_id,
  CASE WHEN order_delivered_customer_date > TIMESTAMP '2024-01-01 00:00:00' THEN 'processing'
       WHEN order_delivered_customer_date IS NOT NULL THEN 'delivered'
       WHEN order_delivered_carrier_date IS NOT NULL THEN 'shipped'
       WHEN order_approved_at IS NOT NULL THEN 'approved'
       ELSE 'created' END AS derived_status
FROM mp_orders ORDER BY order_id
"""

MASK_PENDING_DATES_SQL = """
WITH s AS (
  SELECT *, CASE WHEN order_delivered_customer_date > TIMESTAMP '2024-01-01 00:00:00'
                   THEN 'processing'
                 WHEN order_delivered_customer_date IS NOT NULL THEN 'delivered'
                 WHEN order_delivered_carrier_date IS NOT NULL THEN 'shipped'
                 WHEN order_approved_at IS NOT NULL THEN 'approved'
                 ELSE 'created' END AS derived
  FROM mp_orders)
SELECT order_id, customer_id, derived AS order_status, order_purchase_timestamp,
       order_approved_at,
       CASE WHEN derived = 'processing' THEN NULL ELSE order_delivered_carrier_date END
         AS order_delivered_carrier_date,
       order_delivered_customer_date,
       CASE WHEN derived = 'processing' THEN NULL ELSE order_estimated_delivery_date END
         AS order_estimated_delivery_date
FROM s ORDER BY order_id
"""

SHIPPING_DEADLINE_SQL = """
SELECT i.order_id, i.order_item_id, i.shipping_limit_date,
       o.order_estimated_delivery_date - INTERVAL 1 DAY AS derived_limit
FROM mp_order_items i LEFT JOIN mp_orders o ON i.order_id = o.order_id
"""

PARSE_PURCHASE_TEXT_SQL = """
SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS purchase_text,
       order_purchase_timestamp AS parsed
FROM mp_orders ORDER BY order_id
"""

NUMBER_ORDER_LINES_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY order_id ORDER BY order_item_id NULLS LAST,
         product_id NULLS LAST, seller_id NULLS LAST, shipping_limit_date NULLS LAST,
         price NULLS LAST, freight_value NULLS LAST) AS INTEGER) AS line_number
FROM mp_order_items
"""

_DRAW = "CAST(('0x' || substr(md5('42|{tag}|' || order_id), 1, 8))::BIGINT AS BIGINT)"

SEEDED_DRAWS_SQL = f"""
SELECT order_id,
  CAST(1 + {_DRAW.format(tag='items')} % 5 AS INTEGER) AS n_items,
  (['boleto', 'credit_card', 'voucher'])[1 + {_DRAW.format(tag='payment_type')} % 3]
    AS payment_type,
  CAST(1 + {_DRAW.format(tag='installments')} % 12 AS INTEGER) AS installments,
  CAST(10 + {_DRAW.format(tag='gap')} % 171 AS INTEGER) AS gap_minutes
FROM mp_orders ORDER BY order_id
"""

SPLIT_PAYMENTS_SQL = f"""
WITH t AS (
  SELECT order_id, CAST(round(sum(price + freight_value), 2) AS DECIMAL(12,2)) AS total
  FROM mp_order_items GROUP BY order_id HAVING sum(price + freight_value) IS NOT NULL),
d AS (
  SELECT order_id, total,
    (['boleto', 'credit_card', 'voucher'])[1 + {_DRAW.format(tag='payment_type')} % 3] AS kind,
    CAST(1 + {_DRAW.format(tag='installments')} % 12 AS INTEGER) AS inst,
    CAST(round(total * 0.25, 2) AS DECIMAL(12,2)) AS v
  FROM t)
SELECT order_id, 1 AS payment_sequential, kind AS payment_type, inst AS payment_installments,
       total AS payment_value FROM d WHERE kind <> 'voucher'
UNION ALL
SELECT order_id, 1, 'voucher', 1, v FROM d WHERE kind = 'voucher'
UNION ALL
SELECT order_id, 2, 'credit_card', inst, CAST(total - v AS DECIMAL(12,2)) FROM d
WHERE kind = 'voucher'
"""
