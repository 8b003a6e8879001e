"""A live sales board: orders and revenue per purchase hour, from two streams.

Orders and their lines arrive separately, in any order and however late. A stream-stream join
keeps both until they have met, so each pair comes out exactly once; it never gives up on a
late partner, which is why its state grows with the orders and lives in RocksDB, on disk and in
the checkpoint. Each micro-batch then adds its few hours to the board and replaces it.
The new board is tagged with the batch, and a batch that is replayed finds its tag and adds nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import model
from marketlake.session import scratch_path
from marketlake.sources.lake import Lake
from marketlake.streaming.refresh import _file_stream

BOARD = "hour timestamp_ntz, orders bigint, revenue decimal(20,5)"
# State on disk, in one database per partition instead of one for each of the join's four tables.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def hour_start(time: Column) -> Column:
    """The start of a time's hour, in no time zone."""
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0))


def sales_events(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order and one per line of a known order, with the order's purchase hour."""
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", hour_start(F.col("order_purchase_timestamp")).alias("hour"))
    sold = dated.join(lines.select("order_id", "price"), "order_id")
    return dated.select("hour", F.lit(1).alias("orders"), F.lit(None).cast("decimal(10,5)").alias("price")).unionByName(
        sold.select("hour", F.lit(0).alias("orders"), "price"))


def _added_up(rows: DataFrame, revenue: str) -> DataFrame:
    return rows.groupBy("hour").agg(
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum(revenue), F.lit(0)).cast("decimal(20,5)").alias("revenue"))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """A stream takes its state store from the session when it starts."""
    before = {key: spark.conf.get(key) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def stream_sales_by_hour(spark: SparkSession, lake: Lake, folder: str, checkpoint: str,
                         orders_pattern: str, lines_pattern: str, table: str = "sales_by_hour",
                         max_files: int | None = None) -> DataFrame:
    """Consume the orders and order lines that landed in ``folder`` until caught up; returns the
    board.

    Orders count in their hour whatever their status, with or without lines. Repeated lines
    count again; lines of unknown orders wait. A new checkpoint reads everything anew and so
    starts a new board.
    """
    events = sales_events(_file_stream(spark, folder, orders_pattern, model.ORDERS.schema, max_files),
                          _file_stream(spark, folder, lines_pattern, model.ORDER_ITEMS.schema, max_files))
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    if not (lake.current_tag(table) or "").startswith(stream):
        lake.overwrite(table, spark.createDataFrame([], BOARD), tag=f"{stream}-start")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"{stream}-{batch_id}"
        if lake.has_tag(table, tag):
            # The join still has to store the state that later batches start from.
            batch.write.format("noop").mode("overwrite").save()
            return
        changes = _added_up(batch, "price")
        lake.overwrite(table, _added_up(lake.read(table).unionByName(changes), "revenue"), tag=tag)

    with _state_on_disk(spark):
        query = (events.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    return lake.read(table)


def stream_sales_by_hour_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream a source folder's orders and lines into a new board in the lake."""
    return stream_sales_by_hour(spark, Lake.from_session(spark), source_dir,
                                scratch_path(spark, "streams", "sales_by_hour"),
                                "mp_orders.parquet", "mp_order_items.parquet")


# Check SQL (DuckDB, tables registered under their file names).
SALES_BY_HOUR_SQL = """
WITH dated AS (SELECT order_id, date_trunc('hour', order_purchase_timestamp) AS hour FROM mp_orders
               WHERE order_purchase_timestamp IS NOT NULL),
sold AS (SELECT hour, sum(price) AS revenue FROM dated JOIN mp_order_items USING (order_id) GROUP BY hour)
SELECT hour, count(*) AS orders, coalesce(any_value(revenue), 0) AS revenue FROM dated LEFT JOIN sold USING (hour) GROUP BY hour
"""
