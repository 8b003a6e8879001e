"""Refreshes, snapshot views, checks, ingest and streams on small made-up tables."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake import model
from marketlake.operators.joins import children_of
from marketlake.plans import checks, ingest
from marketlake.plans.snapshot_view import register_snapshot_view

TS = dt.datetime


def orders_df(spark, rows):
    full = [(oid, "c1", "delivered", ts, None, None, None, None) for oid, ts in rows]
    return spark.createDataFrame(full, model.ORDERS.schema)


def items_df(spark, rows):
    return spark.createDataFrame(
        [(o, n, "p1", "s1", None, Decimal(price), Decimal("1.00")) for o, n, price in rows],
        model.ORDER_ITEMS.schema)


def payments_df(spark, rows):
    return spark.createDataFrame(
        [(o, n, "boleto", 1, Decimal(v)) for o, n, v in rows], model.ORDER_PAYMENTS.schema)


def write_file(df, path):
    """Write a small frame as one Parquet file with microsecond, zone-free times."""
    df.toPandas().to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)


def sorted_rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def order_source(spark):
    orders = orders_df(spark, [("o1", TS(2023, 1, 1, 9)), ("o2", TS(2023, 1, 1, 10)),
                               ("n1", TS(2023, 1, 1, 9, 59)), ("n2", TS(2023, 1, 1, 10)),
                               ("n3", TS(2023, 1, 1, 10, 1)), ("n4", None)])
    items = items_df(spark, [("o1", 1, "5"), ("o2", 1, "6"), ("n3", 1, "7"), ("n3", 2, "8"),
                             ("n3", None, "9"), ("n1", 1, "3")])
    pays = payments_df(spark, [("o1", 1, "6"), ("n3", 1, "18"), ("n4", 1, "2")])
    return orders, items, pays


def seed_orders_lake(lake, orders, items, pays, ids):
    lake_orders = orders.filter(F.col("order_id").isin(ids))
    lake.overwrite("orders", lake_orders)
    lake.overwrite("order_items", children_of(items, lake_orders, "order_id"))
    lake.overwrite("order_payments", children_of(pays, lake_orders, "order_id"))


def _write_log(folder, version, actions):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{version:020d}.json"), "w") as f:
        f.write(json.dumps({"commitInfo": {"operation": "WRITE"}}) + "\n")
        for kind, path in actions:
            f.write(json.dumps({kind: {"path": path, "size": 1}}) + "\n")


def test_snapshot_view_over_files_hides_removed_and_uncommitted(spark, tmp_path):
    root = str(tmp_path / "products")
    os.makedirs(root, exist_ok=True)
    for name in "ABCD":
        write_file(spark.createDataFrame([(f"id{name}", "cat", "eng")], model.LAKE_PRODUCTS.schema),
                   f"{root}/part-{name}.parquet")
    log = os.path.join(root, "_delta_log")
    _write_log(log, 0, [("add", "part-A.parquet"), ("add", "part-B.parquet"),
                        ("add", "part-C.parquet")])
    _write_log(log, 1, [("remove", "part-A.parquet"), ("remove", "part-B.parquet")])
    _write_log(log, 2, [("add", "part-A.parquet")])
    view = register_snapshot_view(spark, root, "prod", ["product_id"])
    assert [r.product_id for r in view.collect()] == ["idC"]
    _write_log(log, 3, [("add", "part-D.parquet")])
    again = spark.table("prod_view")
    assert sorted(r.product_id for r in again.collect()) == ["idC", "idD"]


def _faulty_tables(spark):
    # Made-up rows, each breaking one rule: a too-wide state, a NULL unique id, a repeated
    # key, an unknown seller, an unknown customer and a price beyond decimal(10,5).
    t = {}
    t["customers"] = spark.createDataFrame(
        [("c1", "u1", 1, "x", "SP"), ("c2", None, 1, "x", "SP"), ("c3", "u3", 1, "x", "TOOWIDE"),
         ("c4", "u4", 1, "x", "SP"), ("c4", "u4", 1, "x", "SP")], model.CUSTOMERS.schema)
    t["geolocation"] = spark.createDataFrame([(1, "-1.0", "-2.0", "x", "SP")],
                                             model.GEOLOCATION.schema)
    t["products"] = spark.createDataFrame([("p1", "cat", 1, 1, 1, 1, 1, 1, 1)],
                                          model.PRODUCTS.schema)
    t["sellers"] = spark.createDataFrame([("s1", 1, "x", "SP")], model.SELLERS.schema)
    t["product_category_name_translation"] = spark.createDataFrame(
        [("cat", "category")], model.TRANSLATIONS.schema)
    t["orders"] = spark.createDataFrame(
        [("o1", "c1", "delivered", None, None, None, None, None),
         ("o2", "c9", "delivered", None, None, None, None, None),
         ("o3", "c2", "delivered", None, None, None, None, None)], model.ORDERS.schema)
    t["order_items"] = spark.createDataFrame(
        [("o1", 1, "p1", "s1", None, Decimal("1.5"), Decimal("1")),
         ("o1", 2, "p1", "s9", None, Decimal("1.5"), Decimal("1")),
         ("o3", 1, "p1", "s1", None, Decimal("1.5"), Decimal("1"))], model.ORDER_ITEMS.schema)
    t["order_payments"] = spark.createDataFrame(
        [("o1", 1, "boleto", 1, Decimal("2.5"))], model.ORDER_PAYMENTS.schema)
    return t


def test_checks_report_each_injected_fault(spark):
    t = _faulty_tables(spark)
    nn = {(r.table_name, r.column_name): r.null_rows for r in checks.check_not_null(t).collect()}
    assert nn[("customers", "customer_unique_id")] == 1 and len(nn) == 11
    bounds = {(r.table_name, r.column_name): r.violations for r in checks.check_bounds(t).collect()}
    assert bounds[("customers", "customer_state")] == 1 and len(bounds) == 26
    wide = t["order_items"].withColumn("price", F.lit(Decimal("100000.5")).cast("decimal(12,5)"))
    t2 = dict(t, order_items=wide)
    assert {(r.table_name, r.column_name): r.violations
            for r in checks.check_bounds(t2).collect()}[("order_items", "price")] == 3
    dups = [(r.table_name, r.key_text, r.row_count) for r in checks.check_unique_keys(t).collect()]
    assert dups == [("customers", "c4", 2)]
    fks = sorted((r.fk_name, r.child_value, r.child_rows)
                 for r in checks.check_foreign_keys(t).collect())
    assert fks == [("order_items.seller_id", "s9", 1), ("orders.customer_id", "c9", 1)]


def test_ingest_rejects_rule_breakers_and_their_children(spark, lake):
    t = _faulty_tables(spark)
    report = {r.table_name: (r.rows_in, r.rows_loaded, r.rows_rejected)
              for r in ingest.ingest_all_checked(t, lake).collect()}
    assert report["customers"] == (5, 1, 4)
    assert report["orders"] == (3, 1, 2)          # unknown customer; rejected parent c2
    assert report["order_items"] == (3, 1, 2)     # unknown seller; child of rejected o3
    assert report["order_payments"] == (1, 1, 0)
    rules = sorted(r.rule for r in lake.read("quarantine").collect())
    assert "duplicate_key(customer_id)" in rules and "width(customer_state)" in rules
    again = {r.table_name: (r.rows_in, r.rows_loaded, r.rows_rejected)
             for r in ingest.ingest_all_checked(t, lake).collect()}
    assert again == report and lake.read("customers").count() == 1


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "America/New_York"])
def test_order_times_have_no_time_zone(spark, zone):
    from marketlake.functions import rules
    from marketlake.operators.aggregates import after_mark
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 02:30 on that day does not exist in New York.
        rows = orders_df(spark, [("a", TS(2022, 3, 13, 2, 30)), ("b", TS(2022, 3, 13, 4))])
        assert [r.order_id for r in after_mark(rows, TS(2022, 3, 13, 3)).collect()] == ["b"]
        text = rules.format_timestamp("order_purchase_timestamp")
        same = rules.parse_timestamp(text) == F.col("order_purchase_timestamp")
        assert [tuple(r) for r in rows.select(text, same).collect()] == [
            ("2022-03-13 02:30:00", True), ("2022-03-13 04:00:00", True)]
        status = rules.order_status_as_of(TS(2022, 3, 13, 3), "order_purchase_timestamp")
        assert [r[0] for r in rows.select(status).collect()] == ["delivered", "processing"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_money_with_too_many_decimals_is_out_of_bounds(spark):
    from marketlake.operators.quality import bad_money
    rows = spark.createDataFrame([("1.12345",), ("1.123456",), ("123456.0",), (None,)], "v string")
    assert [r[0] for r in rows.select(bad_money(F.col("v"))).collect()] == [False, True, True, False]
