"""Table-rule checks: NOT NULL, text width and money bounds, keys, foreign keys.

Each check reads its table once. Per-column counts are computed in one
aggregation and then unpivoted into one row per rule, so adding a rule adds an
expression, not a pass over the data. Key checks aggregate before they shuffle,
so a value held by very many rows costs one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import model

MONEY_TYPE = "decimal(10,5)"


def too_wide(c: Column, width: int) -> Column:
    """Text longer than ``width`` characters (NULL never is)."""
    return F.coalesce(F.length(c) > F.lit(width), F.lit(False))


def bad_money(c: Column) -> Column:
    """A non-NULL amount that is not representable as decimal(10,5): too large, or with more
    than five decimals (the binary noise of a stored double aside)."""
    money = c.try_cast(MONEY_TYPE)
    lost = F.abs(c.try_cast("decimal(38,18)") - money) > F.lit("0.000000001").cast("decimal(10,9)")
    return c.isNotNull() & (money.isNull() | F.coalesce(lost, F.lit(False)))


def _unpivot(df: DataFrame, table: str, names: list[str], value: str,
             extra: dict[str, Column] | None = None) -> DataFrame:
    long = df.unpivot([], names, "column_name", value)
    out = long.select(F.lit(table).alias("table_name"), "column_name", value)
    for name, expr in (extra or {}).items():
        out = out.withColumn(name, expr)
    return out


def not_null_report(df: DataFrame, spec: model.TableSpec) -> DataFrame:
    """table_name, column_name, null_rows for each NOT NULL column of ``spec``."""
    cols = spec.not_null
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _unpivot(agg, spec.name, cols, "null_rows")


def bounds_report(df: DataFrame, spec: model.TableSpec) -> DataFrame:
    """table_name, column_name, max_length, violations: text wider than its column,
    money outside decimal(10,5). Every checked column gets a row."""
    widths = dict(spec.text_widths)
    money = spec.money_columns
    exprs = [F.count_if(too_wide(F.col(c), w)).alias(c) for c, w in widths.items()]
    exprs += [F.count_if(bad_money(F.col(c))).alias(c) for c in money]
    agg = df.agg(*exprs)
    width_map = F.create_map(*[x for c, w in widths.items() for x in (F.lit(c), F.lit(w))]) \
        if widths else None
    out = _unpivot(agg, spec.name, list(widths) + money, "violations")
    max_length = (width_map[F.col("column_name")] if width_map is not None
                  else F.lit(None)).cast("int")
    return out.select("table_name", "column_name", max_length.alias("max_length"),
                      "violations")


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with ``row_count``; rows with a NULL
    in any key column are not checked."""
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    return (df.filter(complete).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL child values naming no parent row, with ``child_rows``.

    The child side is counted per value before the anti-join, so a hot value
    reaches the join as a single row.
    """
    counts = (child.filter(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("child_rows")))
    keys = parent.select(F.col(parent_column).alias(column))
    return counts.join(keys, column, "left_anti")


def conform(df: DataFrame, schema_spec: model.TableSpec) -> DataFrame:
    """Match columns by name and coerce them to the declared types.

    Columns missing from ``df`` become NULL and extra columns are dropped. The result
    has the declared columns plus ``_conforms``, false when a non-NULL input became
    NULL in the cast, so such rows can be reported instead of silently loaded.
    """
    present = set(df.columns)
    cols, ok = [], F.lit(True)
    for c in schema_spec.columns:
        if c.name in present:
            cast = F.col(c.name).try_cast(c.type)
            ok = ok & (F.col(c.name).isNull() | cast.isNotNull())
            cols.append(cast.alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.type).alias(c.name))
    return df.select(*cols, ok.alias("_conforms"))
