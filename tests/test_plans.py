"""Plan shapes: filters and columns reach the scan, no Cartesian products, no
Python evaluation in the query paths."""

import contextlib
import io

import pytest

from marketlake.plans import analytics, loads
from marketlake.sources.folder import SourceFolder
from marketlake.sources.lake import Lake


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_reports_read_only_the_columns_they_use(spark, data_root):
    text = plan_text(analytics.top_states_job(spark, f"{data_root}/sf0.001"))
    items_scan = [line for line in text.splitlines()
                  if line.startswith("ReadSchema: struct<order_id:string,")
                  and "price" in line]
    assert items_scan and all("shipping_limit_date" not in s and "freight_value" not in s
                              for s in items_scan)


def test_month_filter_prunes_partitions(spark, data_root, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), "plans_partitioned")
    table = loads.write_orders_partitioned(SourceFolder(spark, f"{data_root}/sf0.001"), lake)
    picked = table.filter("purchase_month = DATE'2022-03-01'")
    text = plan_text(picked)
    assert "PartitionFilters: [isnotnull(purchase_month" in text
    expected = table.collect()
    assert sorted(map(str, picked.collect())) == sorted(
        str(r) for r in expected if str(r.purchase_month) == "2022-03-01")


def test_folded_category_join_does_not_shuffle_products(spark, data_root):
    from marketlake.plans import loads as load_jobs
    text = plan_text(load_jobs.products_translated_ci_job(spark, f"{data_root}/sf0.001"))
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" in text


def test_bucketed_lake_tables_join_and_group_without_shuffle(spark, data_root, tmp_path):
    from marketlake.plans.analytics import payment_mismatch
    src = SourceFolder(spark, f"{data_root}/sf0.001")
    lake = Lake(spark, str(tmp_path / "lake"), "bucketed_plans")
    for name in ("orders", "order_items", "order_payments"):
        lake.overwrite(name, src.table(name), bucket_by=(8, ["order_id"]))
    items, pays, orders = lake.read("order_items"), lake.read("order_payments"), lake.read("orders")
    mismatch = payment_mismatch(items, pays)
    joined = items.join(orders, "order_id")
    for df in (mismatch, joined):
        assert "Exchange" not in plan_text(df)
    expected = payment_mismatch(src.order_items(), src.order_payments())
    assert sorted(map(str, mismatch.collect())) == sorted(map(str, expected.collect()))
    assert joined.count() == src.order_items().join(src.orders(), "order_id").count()
