"""Purchase bursts, weighted samples, change points and the clustered layout on worked examples."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake import model
from marketlake.plans.change_points import seller_change_points
from marketlake.plans.clustered_orders import file_ranges, store_clustered_orders
from marketlake.plans.purchase_bursts import purchase_bursts
from marketlake.plans.weighted_sample import weighted_order_sample
from marketlake.sources import SourceFolder


def _orders(spark, rows):
    return spark.createDataFrame([(o, c, None, t, None, None, None, None) for o, c, t in rows], model.ORDERS.schema)


def test_gap_of_exactly_thirty_days_joins(spark):
    start = dt.datetime(2023, 1, 1, 12)
    times = [start, start + dt.timedelta(days=30), start + dt.timedelta(days=60, seconds=1), None]
    customers = spark.createDataFrame([("c1", "u", 1, "x", "S"), ("c2", "u", 1, "x", "S"), ("c3", None, 1, "x", "S")],
                                      model.CUSTOMERS.schema)
    orders = _orders(spark, [(str(i), f"c{1 + i % 2}", t) for i, t in enumerate(times)] + [("n", "c3", start)])
    found = sorted(tuple(row) for row in purchase_bursts(orders, customers).collect())
    assert found == [("u", times[0], times[1], 2), ("u", times[2], times[2], 1)]


def test_sample_follows_the_values_and_ignores_partitions(spark):
    customers = spark.createDataFrame([("c", "u", 1, "x", "S")], model.CUSTOMERS.schema)
    orders = _orders(spark, [(f"o{i}", "c", None) for i in range(3)] + [("free", "c", None)])
    items = spark.createDataFrame([(o, 1, "p", "s", None, Decimal(price), Decimal(0)) for o, price in
                                   [("o0", 1), ("o1", 2), ("o2", 5), ("free", 0)]], model.ORDER_ITEMS.schema)
    def drawn(seed, parts, n=1):
        return sorted(row.order_id for row in weighted_order_sample(
            orders.repartition(parts), items, customers, n, seed).collect())

    assert drawn(7, 1) == drawn(7, 5)
    assert drawn(7, 1, n=9) == ["o0", "o1", "o2"]
    # Many seeds at once: the order of the waiting times, computed on one frame.
    from marketlake.plans.weighted_sample import waiting_time
    values = spark.createDataFrame([("o0", 1.0), ("o1", 2.0), ("o2", 5.0)], "order_id string, value double")
    seeds = 400
    waits = values.select("order_id", *[waiting_time("order_id", F.col("value"), seed).alias(f"w{seed}")
                                        for seed in range(seeds)]).toPandas().set_index("order_id")
    first = Counter(waits.idxmin())
    for order, share in (("o0", 1 / 8), ("o1", 2 / 8), ("o2", 5 / 8)):
        assert abs(first[order] / seeds - share) < 0.08


def test_planted_shifts_are_found(spark):
    def months(seller, revenues):
        return [(seller, dt.date(2023, 1 + i, 1), Decimal(r)) for i, r in enumerate(revenues) if r]

    rows = (months("rise", [10, 12, 9, 50, 52, 49, 51]) + months("stopped", [30, 31, 0, 0, 0, 0, 0])
            + months("steady", [5] * 7) + [("new", dt.date(2023, 7, 1), Decimal(9))] + months("tie", [0, 0, 0, 0, 4, 8, 4]))
    found = seller_change_points(spark.createDataFrame(rows, "seller_id string, month date, revenue decimal(20,5)"))
    assert {(r.seller_id, r.month.month, round(r.mean_before, 2), round(r.mean_after, 2)) for r in found.collect()} == {
        ("rise", 4, 10.33, 50.5), ("stopped", 3, 30.5, 0), ("tie", 6, 4, 6)}


def test_filters_on_time_and_on_place_skip_files(spark, data_root, lake):
    src = SourceFolder(spark, f"{data_root}/sf0.01")
    store_clustered_orders(lake, src.orders(), src.customers(), min_files=16)
    table = lake.read("orders_clustered")
    assert table.drop("customer_zip_code_prefix").exceptAll(src.orders()).count() == 0
    assert table.count() == src.orders().count()
    files = file_ranges(table).toPandas()
    assert len(files) >= 12
    day = dt.datetime(2023, 6, 15)
    zip_prefix = table.agg(F.percentile("customer_zip_code_prefix", 0.5)).first()[0]
    assert ((files.first_purchase <= day) & (files.last_purchase >= day)).sum() <= len(files) / 2
    assert ((files.lowest_zip <= zip_prefix) & (files.highest_zip >= zip_prefix)).sum() <= len(files) / 2
    store_clustered_orders(lake, src.orders().limit(0), src.customers(), "empty")
    assert lake.read("empty").count() == 0
