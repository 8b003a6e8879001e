"""Customer value scores on a worked example."""

import datetime as dt
from decimal import Decimal

from marketlake import model
from marketlake.plans.customer_insights import customer_value_scores

DAY = [dt.datetime(2023, 1, day, 12) for day in range(1, 8)]


def _scores(spark, orders, customers, items):
    return {row[0]: tuple(row[1:]) for row in customer_value_scores(
        spark.createDataFrame([(o, c, None, t, None, None, None, None) for o, c, t in orders], model.ORDERS.schema),
        spark.createDataFrame([(c, u, 1, "x", "S") for c, u in customers], model.CUSTOMERS.schema),
        spark.createDataFrame([(o, 1, "p", "s", None, price, freight) for o, price, freight in items],
                              model.ORDER_ITEMS.schema)).collect()}


def test_missing_and_repeated_rows(spark):
    # "b" has two records, "c" a repeated one and a repeated order; "e" and "f" have no usable order.
    customers = [("a1", "a"), ("b1", "b"), ("b2", "b"), ("c1", "c"), ("c1", "c"), ("d1", "d"), ("e1", "e"), ("n", None)]
    orders = [("1", "a1", DAY[0]), ("2", "b1", DAY[1]), ("3", "b2", DAY[2]), ("4", "c1", DAY[3]), ("4", "c1", DAY[3]),
              ("5", "d1", DAY[3]), ("6", "e1", None), ("7", "n", DAY[6]), ("8", "unknown", DAY[6])]
    items = [("1", Decimal(5), Decimal(1)), ("1", Decimal(5), Decimal(1)), ("2", Decimal(9), None),
             ("3", Decimal(2), Decimal(1)), ("4", Decimal(1), Decimal(0)), ("7", Decimal(99), Decimal(1)),
             ("9", Decimal(99), Decimal(1))]
    assert _scores(spark, orders, customers, items) == {
        "a": (DAY[0], 1, Decimal(12), 1, 1, 4),
        "b": (DAY[2], 2, Decimal(3), 2, 3, 2),
        "c": (DAY[3], 4, Decimal(4), 3, 4, 3),
        "d": (DAY[3], 1, Decimal(0), 3, 1, 1)}


def test_no_purchases(spark):
    assert _scores(spark, [("1", "a", None)], [("a", "a")], []) == {}
