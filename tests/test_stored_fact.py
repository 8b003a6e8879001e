"""The stored sales fact: only months with a difference are rewritten."""

import datetime as dt
from decimal import Decimal

import pytest

from marketlake.plans.facts import FACT_COLUMNS
from marketlake.plans.stored_fact import refresh_sales_fact, store_sales_fact

SCHEMA = ("order_id string, order_item_id int, product_id string, seller_id string, price decimal(10,5), "
          "freight_value decimal(10,5), order_status string, order_purchase_timestamp timestamp_ntz, "
          "customer_unique_id string, customer_city string, customer_state string, seller_state string, "
          "product_category_in_english string")
JAN, FEB, MAR = (dt.date(2023, m, 1) for m in (1, 2, 3))


def line(order, month, price="5", status="shipped", city="x", state=None):
    time = month and dt.datetime(month.year, month.month, 15, 12)
    return (order, 1, "p", "s", price and Decimal(price), Decimal(1), status, time, "u", city, state, None, "toys")


@pytest.fixture
def fact(spark):
    return lambda rows: spark.createDataFrame(rows, SCHEMA)


def report(df):
    return {r["month"]: (r["rows_before"], r["rows_after"], r["revenue_after"] and int(r["revenue_after"]), r["rewritten"])
            for r in df.collect()}


def files(lake, month):
    return sorted(f for f in lake.read("sales_fact").inputFiles() if f"purchase_month={month}/" in f)


def stored(lake):
    return sorted(map(str, lake.read("sales_fact").select(*FACT_COLUMNS).collect()))


def test_one_changed_row_rewrites_one_month(lake, fact):
    rows = [line("a", JAN), line("b", JAN), line("c", FEB), line("c", FEB), line("d", None)]
    store_sales_fact(lake, fact(rows))
    before = {m: files(lake, m) for m in (JAN, FEB, "__HIVE_DEFAULT_PARTITION__")}
    rows[1] = line("b", JAN, status="delivered")
    found = report(refresh_sales_fact(lake, fact(rows[::-1])))
    assert found == {JAN: (2, 2, 10, True), FEB: (2, 2, 10, False), None: (1, 1, 5, False)}
    assert stored(lake) == sorted(map(str, fact(rows).collect()))
    after = {m: files(lake, m) for m in before}
    assert {m for m in before if before[m] != after[m]} == {JAN}
    assert not any(row[3] for row in report(refresh_sales_fact(lake, fact(rows))).values())
    assert {m: files(lake, m) for m in before} == after


@pytest.mark.parametrize("old, new", [
    ([line("a", JAN)], [line("a", JAN)] * 2),  # repeats count
    ([line("a", JAN, city="x", state=None)], [line("a", JAN, city=None, state="x")]),  # which column is NULL counts
    ([line("a", JAN, price=None)], [line("a", JAN)]),
    ([line("a", JAN), line("b", JAN, city="y")], [line("a", JAN, city="y"), line("b", JAN)]),
    ([line("a", None)], [line("a", None, city="y")]),
])
def test_small_differences_are_seen(lake, fact, old, new):
    store_sales_fact(lake, fact(old))
    assert [row[3] for row in report(refresh_sales_fact(lake, fact(new))).values()] == [True]
    assert stored(lake) == sorted(map(str, fact(new).collect()))


def test_months_appear_and_vanish(lake, fact):
    assert report(refresh_sales_fact(lake, fact([]))) == {}
    assert report(refresh_sales_fact(lake, fact([line("a", JAN), line("b", None)]))) == {
        JAN: (0, 1, 5, True), None: (0, 1, 5, True)}
    # An order moves to another month, the one without a time is gone.
    assert report(refresh_sales_fact(lake, fact([line("a", MAR, price=None)]))) == {
        JAN: (1, 0, None, True), None: (1, 0, None, True), MAR: (0, 1, None, True)}
    assert stored(lake) == [str(r) for r in fact([line("a", MAR, price=None)]).collect()]
    assert refresh_sales_fact(lake, fact([line("a", MAR, price=None)])).where("rewritten").count() == 0
