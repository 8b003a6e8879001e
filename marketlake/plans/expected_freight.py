"""What freight an order line usually costs, to quote it and to find lines charged wrongly.

Freight is learned by linear regression on the product's weight and size and the line's price.
A line must not vouch for itself, so orders are split in folds by a hash of their id, and each
fold is estimated by a model fitted on the others. Lines meet their product's figures once, in a
stored table that every fit reads. A fit brings only the sums of its features' products to the
Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.joins import bounded_broadcast
from marketlake.operators.sampling import checkpointed
from marketlake.sources.folder import SourceFolder

FOLDS = 3
SIDES = ["product_length_cm", "product_height_cm", "product_width_cm"]
LINE_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "freight_value"]


def _features() -> dict[str, Column]:
    """What is known before shipping. Unknown figures count as 0 and are flagged, so that the
    fit finds their usual freight."""
    weight = F.col("product_weight_g").cast("double") / 1000
    litres = reduce(lambda a, b: a * b, [F.col(side).cast("double") / 10 for side in SIDES])
    price = F.col("price").cast("double")
    features = {}
    for name, figure in (("weight", weight), ("litres", litres), ("price", price)):
        known = F.greatest(F.coalesce(figure, F.lit(0.0)), F.lit(0.0))
        # The root lets freight rise more slowly for large products.
        features |= {name: known, f"{name}_root": F.sqrt(known),
                     f"{name}_unknown": figure.isNull().cast("double")}
    return features


def expected_freight(items: DataFrame, products: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Every line with a freight value and a known product, with its ``expected_freight``.

    Equal lines get equal estimates, and estimates are never negative. A product id that
    occurs more than once counts with its largest figures. Where no other fold has a line
    to learn from, as in a table of one order, the estimate is 0.
    """
    figures = products.groupBy("product_id").agg(
        *[F.max(c).alias(c) for c in ("product_weight_g", *SIDES)])
    features = _features()
    # Each fit would otherwise join again, and send the products through the Spark driver again.
    measured = checkpointed(items.where("freight_value is not null").select(*LINE_COLUMNS, "price")
                            .join(bounded_broadcast(figures), "product_id"))
    lines = measured.select(*LINE_COLUMNS, F.pmod(F.xxhash64("order_id"), F.lit(folds)).alias("fold"),
                            *[column.alias(name) for name, column in features.items()])
    known = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        lines.withColumn("label", F.col("freight_value").cast("double")))
    per_fold = {row["fold"]: row["count"] for row in lines.groupBy("fold").count().collect()}
    # A little regularisation keeps the fit defined where features depend on each other.
    regression = LinearRegression(solver="normal", regParam=0.001)
    estimate = F.lit(0.0)
    for fold in per_fold:
        if len(per_fold) > 1:
            model = regression.fit(known.where(F.col("fold") != fold))
            terms = [F.col(name) * float(c) for name, c in zip(features, model.coefficients, strict=True)]
            estimate = F.when(F.col("fold") == fold, sum(terms, F.lit(float(model.intercept)))).otherwise(estimate)
    return lines.select(*LINE_COLUMNS, F.greatest(estimate, F.lit(0.0)).alias("expected_freight"))


def expected_freight_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    return expected_freight(src.order_items(), src.products())
