"""Scans over raw table files: data files with their names, and commit-log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parquet_glob_scan(spark: SparkSession, root: str, pattern: str = "part*.parquet",
                      name_column: str = "file_name") -> DataFrame:
    """Rows of the Parquet files under ``root`` matching ``pattern``, with each row's
    file name relative to ``root`` (the file's own name; data files sit at the root)."""
    df = spark.read.option("pathGlobFilter", pattern).parquet(root)
    return df.select(F.col("_metadata.file_name").alias(name_column), *df.columns)


def log_lines_scan(spark: SparkSession, log_dir: str, pattern: str = "*.json",
                   log_file_prefix: str = "_delta_log/") -> DataFrame:
    """Each line of the JSON commit files in ``log_dir`` as one string, with the
    commit file's name relative to the table root."""
    df = spark.read.option("pathGlobFilter", pattern).text(log_dir)
    return df.select(
        F.concat(F.lit(log_file_prefix), F.col("_metadata.file_name")).alias("log_file"),
        F.col("value").alias("line"),
    )


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Open a table stored at ``path`` in the given format."""
    return spark.read.format(fmt).load(path)


def register_external(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                      view: str | None = None) -> DataFrame:
    """Create or replace an external catalog table over ``path`` (schema read from the
    files) and, optionally, a view over it for SQL access; returns the table."""
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    spark.sql(f"DROP TABLE IF EXISTS {quoted}")
    spark.sql(f"CREATE TABLE {quoted} USING {fmt} LOCATION '{path}'")
    if view:
        spark.sql(f"CREATE OR REPLACE TEMP VIEW `{view}` AS SELECT * FROM {quoted}")
    return spark.table(name)
