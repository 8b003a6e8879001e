"""Small aggregates the incremental loads depend on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def high_water_mark(df: DataFrame, column: str = "order_purchase_timestamp") -> DataFrame:
    """One row: ``mark`` = the latest non-NULL value of ``column`` (NULL for an empty
    table), and ``lake_rows`` = the table's rows."""
    return df.agg(F.max(column).alias("mark"), F.count(F.lit(1)).alias("lake_rows"))


def mark_value(df: DataFrame, column: str = "order_purchase_timestamp"):
    """The high-water mark as a Python value (one aggregated row reaches the Spark driver),
    so the filter that uses it is a literal the source scan can push down."""
    return df.agg(F.max(column)).collect()[0][0]


def after_mark(df: DataFrame, mark, column: str = "order_purchase_timestamp") -> DataFrame:
    """Rows strictly after the mark; ties and NULL times are left out. A NULL mark
    (empty target) selects every row. The mark is compared as written, in no time zone."""
    if mark is None:
        return df
    return df.filter(F.col(column) > F.lit(str(mark)).cast(df.schema[column].dataType))
