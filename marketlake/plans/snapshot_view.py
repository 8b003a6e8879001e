"""Snapshot view of a commit-logged table, defined in SQL as the warehouse does.

Three names are registered: a table over the data files (with each row's file
name), a table over the log lines, and the view of current rows. The view is SQL
text over path-based tables, so each query lists the files again and sees new
commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.snapshot import commit_log_actions, files_with_rows, live_files
from marketlake.sources.folder import SourceFolder

SNAPSHOT_VIEW_SQL = """
CREATE OR REPLACE TEMP VIEW {view} AS
SELECT {columns}
FROM {data}
WHERE file_name IN (
  SELECT get_json_object(line, '$.add.path') FROM {log}
  WHERE get_json_object(line, '$.add.path') IS NOT NULL
  EXCEPT
  SELECT get_json_object(line, '$.remove.path') FROM {log}
  WHERE get_json_object(line, '$.remove.path') IS NOT NULL
)
"""


def _path(p: str) -> str:
    return p.replace("`", "``")


def register_snapshot_view(spark: SparkSession, table_root: str, name: str,
                           columns: list[str]) -> DataFrame:
    """Register ``<name>_files``, ``<name>_log`` and ``<name>_view`` over a table
    whose data files sit at ``table_root`` and whose log is ``_delta_log``."""
    root = table_root.rstrip("/")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name}_files AS "
              f"SELECT _metadata.file_name AS file_name, * "
              f"FROM parquet.`{_path(root)}/part*.parquet`")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name}_log AS "
              f"SELECT concat('_delta_log/', _metadata.file_name) AS log_file, value AS line "
              f"FROM text.`{_path(root)}/_delta_log/*.json`")
    spark.sql(SNAPSHOT_VIEW_SQL.format(view=f"{name}_view", columns=", ".join(columns),
                                       data=f"{name}_files", log=f"{name}_log"))
    return spark.table(f"{name}_view")


def register_snapshot_view_over(spark: SparkSession, data_path: str, log_path: str,
                                name: str, columns: list[str]) -> DataFrame:
    """The same three names over exported tables: one holding the data files' rows
    with a ``file_name`` column, one holding the log as ``log_file``, ``line``."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name}_files AS "
              f"SELECT * FROM parquet.`{_path(data_path)}`")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name}_log AS "
              f"SELECT log_file, line FROM parquet.`{_path(log_path)}`")
    spark.sql(SNAPSHOT_VIEW_SQL.format(view=f"{name}_view", columns=", ".join(columns),
                                       data=f"{name}_files", log=f"{name}_log"))
    return spark.table(f"{name}_view")


PRODUCT_COLUMNS = ["product_id", "product_category_name", "product_category_in_english"]


def snapshot_view_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rows of the products lake table from its exported files and log."""
    src = SourceFolder(spark, source_dir)
    return register_snapshot_view_over(spark, src.path("lake_products"), src.path("lake_log"),
                                       "products_snapshot", PRODUCT_COLUMNS)


def commit_log_actions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return commit_log_actions(SourceFolder(spark, source_dir).lake_log())


def live_data_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceFolder(spark, source_dir)
    live = live_files(commit_log_actions(src.lake_log()))
    return files_with_rows(live, src.lake_product_files())


SNAPSHOT_VIEW_PRODUCTS_SQL = """
SELECT product_id, product_category_name, product_category_in_english
FROM mp_lake_products
WHERE file_name IN (
  SELECT json_extract_string(line, '$.add.path') FROM mp_lake_log
  WHERE json_extract_string(line, '$.add.path') IS NOT NULL
  EXCEPT
  SELECT json_extract_string(line, '$.remove.path') FROM mp_lake_log
  WHERE json_extract_string(line, '$.remove.path') IS NOT NULL)
"""

COMMIT_LOG_ACTIONS_SQL = """
WITH l AS (
  SELECT CAST(regexp_replace(regexp_replace(log_file, '^.*/', ''), '[^0-9]', '', 'g') AS BIGINT)
           AS version, CAST(line AS JSON) AS j
  FROM mp_lake_log
)
SELECT version, 'add' AS action, json_extract_string(j, '$.add.path') AS path,
       CAST(json_extract(j, '$.add.size') AS BIGINT) AS size
FROM l WHERE json_extract(j, '$.add') IS NOT NULL
UNION ALL
SELECT version, 'remove', json_extract_string(j, '$.remove.path'),
       CAST(json_extract(j, '$.remove.size') AS BIGINT)
FROM l WHERE json_extract(j, '$.remove') IS NOT NULL
ORDER BY 1, 2, 3
"""

LIVE_DATA_FILES_SQL = """
WITH live AS (
  SELECT json_extract_string(line, '$.add.path') AS path FROM mp_lake_log
  WHERE json_extract_string(line, '$.add.path') IS NOT NULL
  EXCEPT
  SELECT json_extract_string(line, '$.remove.path') FROM mp_lake_log
  WHERE json_extract_string(line, '$.remove.path') IS NOT NULL
)
SELECT live.path, count(p.file_name) AS rows
FROM live LEFT JOIN mp_lake_products p ON p.file_name = live.path
GROUP BY live.path ORDER BY 1
"""
