"""Constraint checks over the eight source tables.

The source database declares NOT NULL columns, text widths, primary keys and
foreign keys; these jobs report every row or value that breaks them. Each
table is scanned once per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import model
from marketlake.operators import quality
from marketlake.sources.folder import SourceFolder


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows with NULL in a NOT NULL column, one output row per such column."""
    return _union([quality.not_null_report(tables[name], spec)
                   for name, spec in model.SOURCE_TABLES.items() if spec.not_null])


def check_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Text wider than its column and money outside decimal(10,5)."""
    return _union([quality.bounds_report(tables[name], spec)
                   for name, spec in model.SOURCE_TABLES.items()])


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row: primary keys and the two merge keys."""
    frames = []
    for name, spec in model.SOURCE_TABLES.items():
        keys = list(spec.unique_key)
        if not keys:
            continue
        dup = quality.duplicate_keys(tables[name], keys)
        number = F.col(keys[1]).cast("int") if len(keys) > 1 else F.lit(None).cast("int")
        frames.append(dup.select(F.lit(name).alias("table_name"),
                                 F.col(keys[0]).alias("key_text"),
                                 number.alias("key_number"), "row_count"))
    return _union(frames)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child values naming no parent row, for the five foreign keys."""
    frames = []
    for child, column, parent, parent_column in model.FOREIGN_KEYS:
        o = quality.orphans(tables[child], column, tables[parent], parent_column)
        frames.append(o.select(F.lit(f"{child}.{column}").alias("fk_name"),
                               F.col(column).alias("child_value"), "child_rows"))
    return _union(frames)


def source_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    src = SourceFolder(spark, source_dir)
    return {name: src.table(name) for name in model.SOURCE_TABLES}


def check_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_not_null(source_tables(spark, source_dir))


def check_bounds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_bounds(source_tables(spark, source_dir))


def check_unique_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_unique_keys(source_tables(spark, source_dir))


def check_foreign_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_foreign_keys(source_tables(spark, source_dir))


def _file(name: str) -> str:
    return "mp_" + model.SOURCE_TABLES[name].source_file


def _not_null_sql() -> str:
    parts = [f"SELECT '{n}' AS table_name, '{c}' AS column_name, "
             f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {_file(n)}"
             for n, s in model.SOURCE_TABLES.items() for c in s.not_null]
    return "\nUNION ALL\n".join(parts)


def _bounds_sql() -> str:
    parts = []
    for n, s in model.SOURCE_TABLES.items():
        for c, w in s.text_widths:
            parts.append(f"SELECT '{n}' AS table_name, '{c}' AS column_name, {w} AS max_length, "
                         f"count(*) FILTER (WHERE length({c}) > {w}) AS violations "
                         f"FROM {_file(n)}")
        for c in s.money_columns:
            parts.append(f"SELECT '{n}', '{c}', CAST(NULL AS INTEGER), count(*) FILTER "
                         f"(WHERE {c} IS NOT NULL AND TRY_CAST({c} AS DECIMAL(10,5)) IS NULL) "
                         f"FROM {_file(n)}")
    return "\nUNION ALL\n".join(parts)


def _unique_sql() -> str:
    parts = []
    for n, s in model.SOURCE_TABLES.items():
        keys = list(s.unique_key)
        if not keys:
            continue
        second = keys[1] if len(keys) > 1 else "CAST(NULL AS INTEGER)"
        cond = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        parts.append(f"SELECT '{n}' AS table_name, {keys[0]} AS key_text, "
                     f"{second} AS key_number, count(*) AS row_count FROM {_file(n)} "
                     f"WHERE {cond} GROUP BY {', '.join(keys)} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


def _fk_sql() -> str:
    parts = []
    for child, column, parent, pcol in model.FOREIGN_KEYS:
        parts.append(f"SELECT '{child}.{column}' AS fk_name, {column} AS child_value, "
                     f"count(*) AS child_rows FROM {_file(child)} c "
                     f"WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {_file(parent)} p "
                     f"WHERE p.{pcol} = c.{column}) GROUP BY {column}")
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_BOUNDS_SQL = _bounds_sql()
CHECK_UNIQUE_KEYS_SQL = _unique_sql()
CHECK_FOREIGN_KEYS_SQL = _fk_sql()
