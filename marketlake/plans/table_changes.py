"""What each commit changed in a commit-logged table, row by row.

Commits add and remove whole files, and a rewritten file repeats most rows of the one it
replaces. So the audit counts each distinct row over all live files and reports those whose
count a commit changed; rows that only moved between files cancel out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators.joins import bounded_broadcast
from marketlake.operators.snapshot import commit_log_actions
from marketlake.plans.snapshot_view import PRODUCT_COLUMNS
from marketlake.sources.folder import SourceFolder


def file_switches(actions: DataFrame) -> DataFrame:
    """``path, version, switch``: the versions at which a file joins (1) or leaves (-1) the table.

    The latest action on a path decides whether it is live; within one version an add counts
    over a remove. Adding a live file again, or removing one that isn't, switches nothing.
    """
    live = (actions.where("path is not null and version is not null").groupBy("path", "version")
            .agg(F.max((F.col("action") == "add").cast("int")).alias("live")))
    before = F.lag("live", 1, 0).over(Window.partitionBy("path").orderBy("version"))
    return (live.select("path", "version", (F.col("live") - before).alias("switch"))
            .where("switch != 0"))


def table_changes(log: DataFrame, data: DataFrame, columns: list[str],
                  name_column: str = "file_name") -> DataFrame:
    """Per version and distinct row of ``columns`` that the version adds or takes away: how
    often the table held it before and how often after. NULLs are equal to each other."""
    switches = bounded_broadcast(file_switches(commit_log_actions(log)))
    held = data.groupBy(F.col(name_column).alias("path"), *columns).agg(F.count(F.lit(1)).alias("n"))
    changes = (held.join(switches, "path").groupBy("version", *columns)
               .agg(F.sum(F.col("n") * F.col("switch")).alias("change")).where("change != 0"))
    # One row per version in each window, however often the table holds the row.
    after = F.sum("change").over(Window.partitionBy(*columns).orderBy("version"))
    return changes.select("version", *columns, (after - F.col("change")).alias("rows_before"),
                          after.alias("rows_after"))


def products_table_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history of the products lake table."""
    src = SourceFolder(spark, source_dir)
    return table_changes(src.lake_log(), src.lake_product_files(), PRODUCT_COLUMNS)


# Check SQL (DuckDB): the whole table after each version, compared with the one before.
PRODUCTS_TABLE_CHANGES_SQL = """
WITH l AS (
  SELECT CAST(regexp_replace(regexp_replace(log_file, '^.*/', ''), '[^0-9]', '', 'g') AS BIGINT) AS version,
         json_extract_string(line, '$.add.path') AS added, json_extract_string(line, '$.remove.path') AS removed
  FROM mp_lake_log),
a AS (SELECT version, coalesce(added, removed) AS path, bool_or(added IS NOT NULL) AS live
      FROM l WHERE coalesce(added, removed) IS NOT NULL GROUP BY ALL),
v AS (SELECT version, lag(version) OVER (ORDER BY version) AS previous FROM (SELECT DISTINCT version FROM l)),
files AS (SELECT v.version, path, arg_max(live, a.version) AS live FROM v JOIN a ON a.version <= v.version GROUP BY ALL),
held AS (SELECT version, product_id, product_category_name, product_category_in_english, count(*) AS n
         FROM files JOIN mp_lake_products ON file_name = path WHERE live GROUP BY ALL),
sides AS (
  SELECT version, product_id, product_category_name, product_category_in_english, 0 AS before, n AS after FROM held
  UNION ALL
  SELECT v.version, product_id, product_category_name, product_category_in_english, n, 0
  FROM held JOIN v ON v.previous = held.version)
SELECT version, product_id, product_category_name, product_category_in_english,
       CAST(sum(before) AS BIGINT) AS rows_before, CAST(sum(after) AS BIGINT) AS rows_after
FROM sides GROUP BY ALL HAVING sum(before) != sum(after)
"""
