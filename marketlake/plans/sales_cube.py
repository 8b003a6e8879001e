"""One table behind the dashboard's filters: sales for every combination of place and category.

Lines are first summed per city and category. All coarser levels add those sums up, so the
fact is read and shuffled once. Distinct buyers can't be added, since people buy in several
groups; a sketch per group is merged instead, which estimates them within a few percent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.facts import SALES_FACT_CTE, sales_fact_from
from marketlake.sources.folder import SourceFolder
from marketlake.sources.lake import Lake

PLACE_AND_CATEGORY = ["customer_state", "customer_city", "product_category_in_english"]
LEVELS = {
    "total": [],
    "state": ["customer_state"],
    "city": ["customer_state", "customer_city"],
    "category": ["product_category_in_english"],
    "state category": ["customer_state", "product_category_in_english"],
    "city category": PLACE_AND_CATEGORY,
}
# Base-2 logarithm of a sketch's size. 2**14 cells estimate within 1 % in two of three cases;
# six times that error would pass 5 %.
SKETCH_LOG_SIZE = 14


def sales_cube(fact: DataFrame) -> DataFrame:
    """``items``, ``revenue`` and about how many ``buyers`` per level and group. A column that a
    level doesn't group by is NULL there; a NULL in the fact is a group of its own."""
    cells = fact.groupBy(*PLACE_AND_CATEGORY).agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"),
        F.hll_sketch_agg("customer_unique_id", SKETCH_LOG_SIZE).alias("people"))
    # The bits of grouping_id tell which columns a row sums over.
    left_out = {name: sum(4 >> i for i, c in enumerate(PLACE_AND_CATEGORY) if c not in by) for name, by in LEVELS.items()}
    level = reduce(lambda found, name: found.when(F.col("grouping") == left_out[name], name), LEVELS, F)
    return (cells.groupingSets([[F.col(c) for c in by] for by in LEVELS.values()], *PLACE_AND_CATEGORY)
            .agg(F.grouping_id().alias("grouping"), F.sum("items").alias("items"),
                 F.sum("revenue").cast("decimal(20,5)").alias("revenue"),
                 F.hll_sketch_estimate(F.hll_union_agg("people")).alias("buyers"))
            .select(level.alias("level"), *PLACE_AND_CATEGORY, "items", "revenue", "buyers"))


def sales_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cube to the lake and return it."""
    lake = Lake.from_session(spark)
    lake.overwrite("sales_cube", sales_cube(sales_fact_from(SourceFolder(spark, source_dir))))
    return lake.read("sales_cube")


# Check SQL (DuckDB), with exact numbers of buyers.
SALES_CUBE_SQL = SALES_FACT_CTE + "\nUNION ALL ".join(
    f"SELECT '{name}' AS level, " + ", ".join(c if c in by else f"NULL AS {c}" for c in PLACE_AND_CATEGORY)
    + ", count(*) AS items, sum(price) AS revenue, count(DISTINCT customer_unique_id) AS buyers FROM fact"
    + (f" GROUP BY {', '.join(by)}" if by else "") for name, by in LEVELS.items())
