"""Approximate reports against exact answers computed by brute force."""


import pytest
from pyspark.sql import functions as F

from marketlake.plans import analytics
from marketlake.plans.facts import sales_fact_from
from marketlake.sources.folder import SourceFolder

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivery_quantiles_within_rank_error(spark, data_root, folder):
    src = SourceFolder(spark, f"{data_root}/{folder}")
    got = analytics.approx_delivery_quantiles(src.orders()).collect()[0]
    days = [r.days for r in analytics.delivered_orders(src.orders()).select("days").collect()]
    n = len(days)
    for q, v in zip([0.25, 0.5, 0.75, 0.9], [got.p25, got.p50, got.p75, got.p90]):
        below = sum(d < v for d in days)
        at_or_below = sum(d <= v for d in days)
        assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_buyers_within_bound(spark, data_root, folder):
    fact = sales_fact_from(SourceFolder(spark, f"{data_root}/{folder}"))
    got = {r.customer_state: r.buyers
           for r in analytics.approx_distinct_buyers_by_state(fact).collect()}
    exact = {r.customer_state: r.n for r in
             fact.filter("customer_state IS NOT NULL AND customer_unique_id IS NOT NULL")
             .groupBy("customer_state").agg(F.count_distinct("customer_unique_id").alias("n"))
             .collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= (2 if n < 40 else 0.05 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_sellers_by_items_heavy_hitters(spark, data_root, folder):
    fact = sales_fact_from(SourceFolder(spark, f"{data_root}/{folder}"))
    n_rows = fact.count()
    exact = {r.seller_id: r["count"] for r in fact.groupBy("seller_id").count().collect()}
    got = {r.seller_id: r.items for r in analytics.approx_top_sellers_by_items(fact).collect()}
    assert len(got) <= 10
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    for seller, items in got.items():
        assert abs(items - exact[seller]) <= 0.001 * n_rows
        assert exact[seller] >= tenth - 0.002 * n_rows
    for seller, count in exact.items():
        if count > tenth + 0.002 * n_rows:
            assert seller in got
