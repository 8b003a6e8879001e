"""The survival of open orders on a worked example."""

import datetime as dt

import pytest

from marketlake import model
from marketlake.plans.delivery_survival import delivery_survival


def test_worked_example(spark):
    def order(bought, arrived, status="shipped"):
        day = [n and dt.datetime(2023, 1, n, 23 - n) for n in (bought, arrived)]
        return ("o", "c", status, day[0], None, None, day[1], None)

    orders = [order(1, 3), order(1, 3), order(5, 4), order(2, 12), order(8, None), order(11, None), order(11, None, None),
              order(1, None, "canceled"), order(None, 9)]
    # Last seen on the 12th: open for 4 days, and twice for 1.
    found = delivery_survival(spark.createDataFrame(orders, model.ORDERS.schema)).collect()
    assert [tuple(r)[:3] for r in sorted(found)] == [(0, 7, 1), (2, 4, 2), (10, 1, 1)]
    assert [r[3] for r in sorted(found)] == pytest.approx([6 / 7, 3 / 7, 0])
    assert delivery_survival(spark.createDataFrame([], model.ORDERS.schema)).count() == 0
