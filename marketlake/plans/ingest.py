"""Checked ingest: load the eight source tables under their table rules.

Tables load parents first (customers before orders, orders, products and sellers
before lines and payments). A row is rejected when it has NULL in a NOT NULL
column, text wider than its column, a primary key held by more than one row
(every such row is rejected), or a non-NULL foreign key naming no accepted parent,
so children of rejected parents are rejected too. Accepted rows replace the lake
table; rejected rows go to a quarantine table with their table and the first rule
they break. Text compares byte for byte and is never trimmed.

``ingest_workbooks`` does the same for raw spreadsheet workbooks, adding a rule that
every cell converts to its column's type.

Repeated keys and orphan foreign-key values are found from per-value aggregates,
materialised once, and joined back as small sets, broadcast after a size check. The
accepted and the rejected write therefore judge the rows alike, each row is written
once, and the rows of a table are not shuffled once per rule. Parent keys are read back
from the accepted tables just written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import model
from marketlake.operators.joins import bounded_broadcast
from marketlake.operators.quality import duplicate_keys, orphans, too_wide
from marketlake.operators.sampling import checkpointed
from marketlake.sources.folder import SourceFolder
from marketlake.sources.lake import Lake
from marketlake.sources.workbooks import typed_rows

QUARANTINE = "quarantine"
CONFORMS = "_conforms"
LOAD_ORDER = ["customers", "geolocation", "products", "sellers",
              "product_category_name_translation", "orders", "order_items", "order_payments"]


def _first_rule(rules: list[tuple[Column, str]]) -> Column:
    expr = F.lit(None).cast("string")
    for cond, name in reversed(rules):
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def flag_rows(df: DataFrame, spec: model.TableSpec,
              parents: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ``rule``: the first rule the row breaks, NULL when it passes. A
    ``_conforms`` column (from reading raw files) adds the rule that every value
    converted to its declared type."""
    rules = []
    if CONFORMS in df.columns:
        rules.append((~F.coalesce(F.col(CONFORMS), F.lit(False)), "type"))
    rules += [(F.col(c).isNull(), f"not_null({c})") for c in spec.not_null]
    rules += [(too_wide(F.col(c), w), f"width({c})") for c, w in spec.text_widths]
    flagged = df
    if spec.primary_key:
        keys = list(spec.primary_key)
        dups = checkpointed(duplicate_keys(df, keys).select(*keys, F.lit(True).alias("__dup")))
        flagged = flagged.join(bounded_broadcast(dups), keys, "left")
        rules.append((F.coalesce(F.col("__dup"), F.lit(False)),
                      f"duplicate_key({','.join(keys)})"))
    for i, (col, parent, pcol) in enumerate(spec.foreign_keys):
        # Only the child values naming no parent are joined back: they come from the
        # distinct child values, so the child rows themselves are never shuffled here
        # when that set is small enough to broadcast.
        marker = f"__orphan{i}"
        bad = checkpointed(orphans(df, col, parents[parent], pcol).select(
            F.col(col).alias(f"__bad{i}"), F.lit(True).alias(marker)))
        flagged = flagged.join(bounded_broadcast(bad), F.col(col) == F.col(f"__bad{i}"), "left")
        rules.append((F.col(marker).isNotNull(), f"foreign_key({col})"))
    return flagged.select(*spec.column_names, _first_rule(rules).alias("rule"))


def ingest_all_checked(tables: dict[str, DataFrame], lake: Lake,
                       known: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load every table under its rules; returns rows_in, rows_loaded and
    rows_rejected per table.

    Each table is read more than once, so it must give the same rows every time. A foreign
    key may also name a parent in ``known``, the tables loaded before.
    """
    accepted: dict[str, DataFrame] = {}
    parents: dict[str, DataFrame] = {}
    rejected = []
    for name in LOAD_ORDER:
        spec = model.SOURCE_TABLES[name]
        extra = [CONFORMS] if CONFORMS in tables[name].columns else []
        flagged = flag_rows(tables[name].select(*spec.column_names, *extra), spec, parents)
        lake.overwrite(name, flagged.filter(F.col("rule").isNull()).select(*spec.column_names))
        accepted[name] = parents[name] = lake.read(name)
        if known:
            parents[name] = accepted[name].unionByName(known[name])
        rejected.append(flagged.filter(F.col("rule").isNotNull()).select(
            F.lit(name).alias("table_name"), "rule",
            F.to_json(F.struct(*spec.column_names)).alias("row")))
    lake.overwrite(QUARANTINE, reduce(lambda a, b: a.unionByName(b), rejected))
    quarantine = lake.read(QUARANTINE)
    loaded = reduce(lambda a, b: a.unionByName(b), [
        accepted[name].agg(F.count(F.lit(1)).alias("rows_loaded"))
        .select(F.lit(name).alias("table_name"), "rows_loaded") for name in LOAD_ORDER])
    bad = quarantine.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_rejected"))
    report = loaded.join(bad, "table_name", "left").select(
        "table_name", "rows_loaded", F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected"))
    return report.select("table_name",
                         (F.col("rows_loaded") + F.col("rows_rejected")).alias("rows_in"),
                         "rows_loaded", "rows_rejected")


def ingest_workbooks(workbooks: DataFrame, lake: Lake,
                     known: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load workbooks, rows of ``file_name, table_name, content``, under the table rules.

    Rows with a cell that does not convert to its column's type are rejected with rule
    'type'. A workbook is parsed once; its typed rows are kept in the checkpoint folder.
    """
    tables = {name: checkpointed(typed_rows(
                  workbooks.where(F.col("table_name") == name).select(
                      F.col("file_name").alias("path"), "content"), spec))
              for name, spec in model.SOURCE_TABLES.items()}
    return ingest_all_checked(tables, lake, known)


def ingest_all_checked_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    lake = Lake.from_session(spark, "marketlake_checked")
    return ingest_all_checked({n: src.table(n) for n in model.SOURCE_TABLES}, lake)


def ingest_workbooks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the spreadsheet exports. They hold only part of each table, so parents may also
    be in the source tables."""
    src = SourceFolder(spark, source_dir)
    return ingest_workbooks(src.table("workbooks"), Lake.from_session(spark, "marketlake_workbooks"),
                            {n: src.table(n) for n in model.SOURCE_TABLES})


def _ingest_sql() -> str:
    """Check SQL (DuckDB): each table's accepted rows built parents first."""
    ctes, counts = [], []
    for name in LOAD_ORDER:
        spec = model.SOURCE_TABLES[name]
        source = f"mp_{spec.source_file}"
        conds = [f"{c} IS NOT NULL" for c in spec.not_null]
        conds += [f"coalesce(length({c}) <= {w}, true)" for c, w in spec.text_widths]
        if spec.primary_key:
            key = ", ".join(spec.primary_key)
            conds.append(f"count(*) OVER (PARTITION BY {key}) = 1")
        for col, parent, pcol in spec.foreign_keys:
            conds.append(f"({col} IS NULL OR {col} IN (SELECT {pcol} FROM ok_{parent}))")
        where = " AND ".join(conds) or "true"
        if spec.primary_key:
            ctes.append(f"ok_{name} AS (SELECT * FROM (SELECT *, ({where}) AS keep "
                        f"FROM {source}) WHERE keep)")
        else:
            ctes.append(f"ok_{name} AS (SELECT * FROM {source} WHERE {where})")
        counts.append(f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {source}) AS rows_in, "
                      f"(SELECT count(*) FROM ok_{name}) AS rows_loaded, "
                      f"(SELECT count(*) FROM {source}) - (SELECT count(*) FROM ok_{name}) "
                      f"AS rows_rejected")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(counts)


INGEST_ALL_CHECKED_SQL = _ingest_sql()
