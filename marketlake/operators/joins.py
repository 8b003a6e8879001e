"""Join helpers: size-checked broadcasts, lookups and semi-joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a dimension side is broadcast. Dimension rows here are a
# few short strings, so one million rows stays well inside executor memory.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      row_count: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count is taken (from Parquet footers where the plan allows it) unless the
    caller already knows it; above the bound the side is left to a shuffle join,
    where adaptive execution can still split skewed keys.
    """
    n = df.count() if row_count is None else row_count
    return F.broadcast(df) if n <= max_rows else df


def row_counts(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several frames, computed together in one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
             for name, df in frames.items()]
    return {r["name"]: r["n"] for r in reduce(lambda a, b: a.unionByName(b), parts).collect()}


def lookup_join(df: DataFrame, lookup: DataFrame, on: list[str] | str,
                how: str = "left", max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Equi-join ``df`` to a lookup table; duplicate lookup keys multiply rows."""
    return df.join(bounded_broadcast(lookup, max_rows), on, how)


def children_of(child: DataFrame, parents: DataFrame, key: str | list[str]) -> DataFrame:
    """The child rows whose key appears among the parents (an IN subquery)."""
    keys = [key] if isinstance(key, str) else list(key)
    return child.join(parents.select(*keys), keys, "left_semi")


def rows_in_files(data: DataFrame, files: DataFrame, name_column: str = "file_name",
                  files_column: str = "path") -> DataFrame:
    """The rows of ``data`` whose file name is listed in ``files``."""
    return data.join(files, data[name_column] == files[files_column], "left_semi")
