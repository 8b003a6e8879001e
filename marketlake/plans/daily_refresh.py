"""The whole daily refresh as one restartable job, with a report of what it changed.

Customers come first, then order lines and payments, and the orders last, so whoever sees an
order also finds its customer and lines. Every step can be repeated: a run that stopped is
simply started again.

A refresh replaces whole folders of files. The report therefore compares only the rows of
folders that left a table with those of folders that joined it.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import model
from marketlake.operators.joins import row_counts
from marketlake.plans.refresh import refresh_customers, refresh_orders
from marketlake.sources.lake import Lake

TABLES = [model.CUSTOMERS, model.ORDERS, model.ORDER_ITEMS, model.ORDER_PAYMENTS]
REPORT = "table_name string, rows_before bigint, rows_inserted bigint, rows_updated bigint, rows_after bigint"


def _folders(lake: Lake, table: str) -> set[str]:
    """The folders that the table's files lie in."""
    return {unquote(file.rsplit("/", 1)[0]) for file in lake.read(table).inputFiles()}


def _rows_lost(lake: Lake, spec: model.TableSpec, left: set[str], joined: set[str]) -> int:
    """How many rows of the folders ``left`` the folders ``joined`` don't hold, counting repeats."""
    if not left:
        return 0
    sides = [lake.spark.read.schema(spec.schema).format(lake.format).load(sorted(folders))
             .withColumn("times", F.lit(times)) for folders, times in ((left, 1), (joined, -1)) if folders]
    rows = sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1])
    lost = rows.groupBy(*spec.column_names).agg(F.sum("times").alias("times")).where("times > 0")
    return lost.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]


def refresh_all(lake: Lake, feed: DataFrame, orders: DataFrame, items: DataFrame,
                payments: DataFrame, late: str = "drop") -> DataFrame:
    """Refresh customers, orders, order lines and payments; one report row per table.

    ``rows_updated`` counts the rows that were there before and differ now. A change that
    brings the values a row already has doesn't count, so a second run reports no changes.
    After a stop, the next run reports what was left to do.
    """
    def counts() -> dict[str, int]:
        return row_counts({spec.name: lake.read(spec.name) for spec in TABLES})

    before, folders = counts(), {spec.name: _folders(lake, spec.name) for spec in TABLES}
    refresh_customers(lake, feed)
    refresh_orders(lake, orders, items, payments, late)
    after, report = counts(), []
    for spec in TABLES:
        old, new, name = folders[spec.name], _folders(lake, spec.name), spec.name
        report.append((name, before[name], after[name] - before[name],
                       _rows_lost(lake, spec, old - new, new - old), after[name]))
    return lake.spark.createDataFrame(report, REPORT)
