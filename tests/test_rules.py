"""Order, payment and text rules on small hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake.functions import rules
from marketlake.operators.payments import split_payments
from marketlake.plans.order_rules import mask_pending_dates, order_lead_minutes, shipping_deadline

TS = dt.datetime
ORDERS = ("order_id string, customer_id string, order_status string, "
          "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
          "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
          "order_estimated_delivery_date timestamp_ntz")


def test_status_rules_first_match_wins(spark):
    as_of = TS(2024, 1, 1)
    data = [
        ("p", None, None, TS(2024, 1, 2)),
        ("d", None, None, as_of),
        ("s", None, TS(2023, 5, 1), None),
        ("a", TS(2023, 5, 1), None, None),
        ("c", None, None, None),
    ]
    df = spark.createDataFrame(
        data, "order_id string, order_approved_at timestamp_ntz, "
              "order_delivered_carrier_date timestamp_ntz, "
              "order_delivered_customer_date timestamp_ntz")
    got = dict(df.select("order_id", rules.order_status_as_of(as_of)).collect())
    assert got == {"p": "processing", "d": "delivered", "s": "shipped", "a": "approved",
                   "c": "created"}


def test_mask_pending_dates_keeps_future_delivery(spark):
    row = ("o", "c", "x", TS(2023, 12, 30), TS(2023, 12, 30, 1), TS(2023, 12, 31),
           TS(2024, 1, 5), TS(2024, 1, 10))
    out = mask_pending_dates(spark.createDataFrame([row], ORDERS)).collect()[0]
    assert out.order_status == "processing"
    assert out.order_delivered_carrier_date is None
    assert out.order_estimated_delivery_date is None
    assert out.order_delivered_customer_date == TS(2024, 1, 5)


def test_lead_minutes_truncate_toward_zero(spark):
    row = ("o", "c", "x", TS(2023, 1, 1, 10, 0, 0), TS(2023, 1, 1, 10, 1, 59),
           TS(2023, 1, 1, 9, 58, 30), None, TS(2023, 1, 1, 10, 0, 0))
    out = order_lead_minutes(spark.createDataFrame([row], ORDERS)).collect()[0]
    assert (out.approval_minutes, out.carrier_minutes, out.delivery_minutes,
            out.estimate_minutes) == (1, -1, None, 0)


def test_shipping_deadline_uses_own_order(spark):
    orders = spark.createDataFrame(
        [("o1", "c", "x", None, None, None, None, TS(2023, 1, 10, 0, 0)),
         ("o2", "c", "x", None, None, None, None, TS(2023, 1, 20, 0, 0)),
         ("o3", "c", "x", None, None, None, None, None)], ORDERS)
    items = spark.createDataFrame(
        [("o1", 1, None), ("o2", 1, None), ("o3", 1, None), ("o9", 1, None)],
        "order_id string, order_item_id int, shipping_limit_date timestamp_ntz")
    got = {r.order_id: r.derived_limit for r in shipping_deadline(items, orders).collect()}
    assert got == {"o1": TS(2023, 1, 9), "o2": TS(2023, 1, 19), "o3": None, "o9": None}


def test_voucher_split_sums_to_total(spark):
    totals = spark.createDataFrame(
        [("a", Decimal("100.00"), "voucher", 3), ("b", Decimal("10.02"), "voucher", 2),
         ("c", Decimal("0.01"), "voucher", 1), ("d", Decimal("5.555"), "boleto", 4)],
        "order_id string, total decimal(21,5), payment_type string, installments int")
    legs = split_payments(totals).collect()
    by = {}
    for r in legs:
        by.setdefault(r.order_id, []).append((r.payment_sequential, r.payment_type,
                                              r.payment_installments, r.payment_value))
    assert sorted(by["a"]) == [(1, "voucher", 1, Decimal("25.00")),
                               (2, "credit_card", 3, Decimal("75.00"))]
    assert sorted(by["b"]) == [(1, "voucher", 1, Decimal("2.51")),
                               (2, "credit_card", 2, Decimal("7.51"))]
    assert sorted(by["c"]) == [(1, "voucher", 1, Decimal("0.00")),
                               (2, "credit_card", 1, Decimal("0.01"))]
    assert by["d"] == [(1, "boleto", 4, Decimal("5.56"))]


def test_parse_timestamp_rejects_other_forms(spark):
    df = spark.createDataFrame([("2023-09-30 23:59:59",), ("2023-02-30 10:00:00",),
                                ("2023-09-30T23:59:59",), ("junk",), (None,)], "t string")
    got = [r[0] for r in df.select(rules.parse_timestamp("t")).collect()]
    assert got == [TS(2023, 9, 30, 23, 59, 59), None, None, None, None]


def test_seeded_draws_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select(F.col("id").cast("string").alias("k"))
    a = df.select("k", rules.seeded_int("items", "k", 1, 5).alias("v"))
    b = df.repartition(7).select("k", rules.seeded_int("items", "k", 1, 5).alias("v"))
    assert sorted(a.collect()) == sorted(b.collect())
    values = {r.v for r in a.collect()}
    assert values == {1, 2, 3, 4, 5}


def test_surrogate_key_shape(spark):
    df = spark.createDataFrame([("u1",)], "u string")
    sid = df.select(rules.surrogate_key("u")).collect()[0][0]
    parts = sid.split("-")
    assert [len(p) for p in parts] == [8, 4, 4, 4, 12]


def test_time_money_json_and_path_helpers(spark):
    df = spark.createDataFrame(
        [(TS(2023, 1, 1, 23, 30), Decimal("2.675"), '{"add": {"path": "p1"}}', "x")],
        "ts timestamp_ntz, m decimal(10,5), j string, f string")
    r = df.select(rules.add_minutes("ts", 45).alias("later"),
                  rules.round_money("m").alias("rounded"),
                  rules.json_scalar("j", "$.add.path").alias("added"),
                  rules.json_scalar("j", "$.remove.path").alias("removed"),
                  rules.build_path("root/", "f").alias("path"),
                  rules.build_path("root/", F.lit(None).cast("string")).alias("none"),
                  rules.month_start("ts").alias("month")).collect()[0]
    assert r.later == TS(2023, 1, 2, 0, 15)
    assert r.rounded == Decimal("2.68")
    assert (r.added, r.removed) == ("p1", None)
    assert (r.path, r.none) == ("root/x", None)
    assert str(r.month) == "2023-01-01"


def test_share_of_total_handles_zero_total(spark):
    from marketlake.plans.analytics import share_of_total
    g = spark.createDataFrame([("a", 0), ("b", 0)], "k string, v int")
    assert [r.share for r in share_of_total(g, "v").collect()] == [None, None]
    g2 = spark.createDataFrame([("a", 1), ("b", 3)], "k string, v int")
    assert sorted(r.share for r in share_of_total(g2, "v").collect()) == [0.25, 0.75]


def test_case_and_accent_insensitive_category_lookup(spark):
    from marketlake.plans.loads import products_with_english
    # Made-up category spellings: accents and case differ; a trailing space does not match.
    products = spark.createDataFrame(
        [("p1", "Decoração_X"), ("p2", "decoracao_x "), ("p3", None), ("p4", "DECORACAO_X")],
        "product_id string, product_category_name string")
    translations = spark.createDataFrame([("decoracao_x", "decor_x"), (None, "nothing")],
                                         "product_category_name string, "
                                         "product_category_name_english string")
    ci = {r.product_id: r.product_category_in_english for r in
          products_with_english(products, translations, fold=True).collect()}
    assert ci == {"p1": "decor_x", "p2": "others", "p3": "others", "p4": "decor_x"}
    exact = {r.product_id: r.product_category_in_english for r in
             products_with_english(products, translations).collect()}
    assert exact == {"p1": "others", "p2": "others", "p3": "others", "p4": "others"}


def test_fold_text():
    from marketlake.functions.text import fold_text
    assert fold_text("Decoração_X") == fold_text("decoracao_x") == "decoracao_x"
    assert fold_text("decoracao_x ") != fold_text("decoracao_x")
    assert fold_text("STRASSE") == fold_text("straße")
    assert fold_text(None) is None
