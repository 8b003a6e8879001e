"""Freight estimates: accuracy, and independence from the line's own order."""

from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from marketlake import model
from marketlake.plans.expected_freight import expected_freight
from marketlake.sources import SourceFolder
from tests.test_plans import plan_text


def test_estimates_beat_the_median(spark, data_root):
    src = SourceFolder(spark, f"{data_root}/sf0.01")
    items, products = src.order_items(), src.products()
    rows = expected_freight(items, products).collect()
    assert len(rows) == items.where("freight_value is not null").join(products, "product_id", "left_semi").count()
    middle = median(float(r.freight_value) for r in rows)
    off = sum(abs(r.expected_freight - float(r.freight_value)) for r in rows)
    assert off <= 0.75 * sum(abs(middle - float(r.freight_value)) for r in rows)
    assert min(r.expected_freight for r in rows) >= 0
    assert len({tuple(r)[:5] for r in rows}) < len(rows)  # there are equal lines


def test_own_order_does_not_count(spark, data_root):
    src = SourceFolder(spark, f"{data_root}/sf0.001")
    one = src.order_items().where("freight_value is not null").agg(F.min("order_id")).first()[0]
    raised = src.order_items().withColumn("freight_value", F.when(F.col("order_id") == one, F.lit(9999))
                                          .otherwise(F.col("freight_value")).cast("decimal(10,5)"))
    estimates = [expected_freight(items, src.products()).where(F.col("order_id") == one)
                 .agg(F.sum("expected_freight")).first()[0] for items in (src.order_items(), raised)]
    assert estimates[0] == pytest.approx(estimates[1], rel=1e-9)


def test_odd_and_tiny_tables(spark, data_root):
    src = SourceFolder(spark, f"{data_root}/odd")
    items = src.order_items().where("freight_value is not null")
    found = expected_freight(src.order_items(), src.products())
    assert found.count() == items.join(src.products(), "product_id", "left_semi").count()
    assert found.where("expected_freight is null or isnan(expected_freight)").count() == 0
    known = items.join(src.products(), "product_id", "left_semi").limit(1)
    assert expected_freight(known, src.products()).first()["expected_freight"] == 0
    assert expected_freight(items.limit(0), src.products()).count() == 0


def test_lines_meet_their_products_once(spark):
    """The join happens before the fits; neither they nor the result repeat it."""
    products = spark.createDataFrame([(f"p{i}", None, 1, 1, 1, 100 * i, 10, 10, i) for i in range(1, 6)],
                                     model.PRODUCTS.schema)
    items = spark.createDataFrame([(f"o{i}", 1, f"p{i % 6}", "s", None, Decimal(i), Decimal(i % 6)) for i in range(60)],
                                  model.ORDER_ITEMS.schema)
    found = expected_freight(items, products)
    assert "Join" not in plan_text(found)
    assert found.count() == 50
