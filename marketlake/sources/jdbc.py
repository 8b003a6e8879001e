"""Reading and writing relational source databases over JDBC.

The reader spreads a table over partitions when given a numeric, date or
timestamp column with bounds, or a list of predicates for text keys; without
either, a table is read by one task. The writer inserts by column name in
batches, one transaction per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake import model


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def jdbc_scan(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None,
              predicates: list[str] | None = None) -> DataFrame:
    """Read a whole table with the database's own schema."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
    reader = _reader(spark, url, properties).option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    return reader.load()


def jdbc_scan_typed(spark: SparkSession, url: str, spec: model.TableSpec,
                    properties: dict[str, str] | None = None, **partitioning) -> DataFrame:
    """Read a source table and give its columns the declared Spark types.

    ``customSchema`` makes the JDBC reader map the columns to the declared types;
    the declared column order is then applied with a select.
    """
    props = dict(properties or {})
    props["customSchema"] = ", ".join(f"{c.name} {c.type}" for c in spec.columns)
    df = jdbc_scan(spark, url, spec.name, props, **partitioning)
    return df.select(*spec.column_names)


def jdbc_query_scan(spark: SparkSession, url: str, query: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of a query that the database runs."""
    return _reader(spark, url, properties).option("query", query).load()


def jdbc_write(df: DataFrame, url: str, table: str,
               properties: dict[str, str] | None = None, batch_size: int = 1000,
               mode: str = "append") -> None:
    """Insert rows into an existing table by column name, ``batch_size`` rows per
    round trip; each partition commits its own transaction."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()
