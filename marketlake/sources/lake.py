"""Lake tables: catalog tables whose data lives in snapshot directories.

A lake table is an external catalog table. Replacing its contents never rewrites
the directory it is read from: the new rows go to a fresh snapshot directory under
``<root>/<table>/`` and the catalog entry is then pointed at it. A job that stops
before that switch leaves the previous snapshot readable, and a job may read a
table and overwrite it in the same plan. Appends add files to the current snapshot
through Spark's normal commit protocol.

A snapshot directory name may carry a short tag (for example the batch a refresh
applied), which lets a retried job see that its write already happened.

Only one writer per table is assumed; concurrent writers need a transactional
table format, which can be selected with ``fmt`` where installed.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TAG_CHARS = re.compile(r"[^A-Za-z0-9_.-]+")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Lake:
    """A database of lake tables rooted at one storage path."""

    def __init__(self, spark: SparkSession, root: str, database: str = "marketlake",
                 fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.format = fmt
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} "
                  f"LOCATION {_literal(self.root)}")

    @classmethod
    def from_session(cls, spark: SparkSession, database: str | None = None) -> "Lake":
        """The lake configured for the session: ``spark.marketlake.lake.root`` (and
        ``spark.marketlake.lake.database``); by default a folder in the shared folder
        named by ``spark.checkpoint.dir``, or else in the warehouse."""
        root = spark.conf.get("spark.marketlake.lake.root", None)
        if not root:
            shared = spark.conf.get("spark.checkpoint.dir", None)
            base = shared or spark.conf.get("spark.sql.warehouse.dir")
            root = base.rstrip("/") + "/marketlake_lake"
        db = database or spark.conf.get("spark.marketlake.lake.database", None) or "marketlake"
        return cls(spark, root, db)

    # -- naming -------------------------------------------------------------
    def qualified(self, table: str) -> str:
        return f"{_quote(self.database)}.{_quote(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def location(self, table: str) -> str | None:
        if not self.exists(table):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").collect()
        for row in rows:
            if row.col_name == "Location":
                return row.data_type
        return None

    def current_tag(self, table: str) -> str | None:
        """The tag of the snapshot the table currently reads, if any."""
        loc = self.location(table)
        if not loc:
            return None
        name = loc.rstrip("/").rsplit("/", 1)[-1]
        parts = name.split("--", 1)
        return parts[1] if len(parts) == 2 else None

    def has_tag(self, table: str, tag: str) -> bool:
        """Whether the table's current snapshot was written with ``tag``."""
        return self.current_tag(table) == _TAG_CHARS.sub("_", tag)

    def _snapshot_path(self, table: str, tag: str | None) -> str:
        name = f"snapshot-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        if tag:
            name += "--" + _TAG_CHARS.sub("_", tag)
        return f"{self.root}/{table}/{name}"

    def add_column(self, table: str, name: str, type_ddl: str) -> None:
        """Add a column; rows written before it read it as NULL."""
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD COLUMNS "
                       f"({_quote(name)} {type_ddl})")
        self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")

    def set_property(self, table: str, key: str, value: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET TBLPROPERTIES "
                       f"({_literal(key)} = {_literal(value)})")

    def get_property(self, table: str, key: str) -> str:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)} "
                              f"({_literal(key)})").collect()
        value = rows[0]["value"] if rows else None
        if value is None or "does not have property" in value:
            raise KeyError(f"table {table} has no property {key}")
        return value

    def drop(self, table: str) -> None:
        """Take the table out of the catalog; its files stay where they are."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")

    # -- reads --------------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    # -- writes -------------------------------------------------------------
    def overwrite(self, table: str, df: DataFrame, tag: str | None = None,
                  partition_by: list[str] | None = None,
                  bucket_by: tuple[int, list[str]] | None = None) -> str:
        """Replace the table's rows with ``df``; returns the new snapshot path.

        ``bucket_by=(n, columns)`` hash-buckets and sorts the rows on ``columns``:
        tables bucketed alike on a key are joined and grouped on it without a shuffle.
        """
        if bucket_by:
            return self._overwrite_bucketed(table, df, tag, bucket_by)
        path = self._snapshot_path(table, tag)
        if partition_by:
            # Adaptive execution merges small partition slices and splits a large
            # one, so each partition gets a few well-sized files.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.format(self.format).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self._point(table, path, df, partition_by or [])
        return path

    def _overwrite_bucketed(self, table: str, df: DataFrame, tag: str | None,
                            bucket_by: tuple[int, list[str]]) -> str:
        n, cols = bucket_by
        path = self._snapshot_path(table, tag)
        staging = f"{table}__{path.rsplit('/', 1)[-1].split('--')[0].replace('-', '_')}"
        # Bucketed files are written through a catalog table; the staging entry is
        # external, so dropping it leaves the files for the real table to point at.
        (df.write.format(self.format).mode("errorifexists").bucketBy(n, *cols).sortBy(*cols)
         .option("path", path).saveAsTable(self.qualified(staging)))
        self.spark.sql(f"DROP TABLE {self.qualified(staging)}")
        name = self.qualified(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in df.schema)
        keys = ", ".join(_quote(c) for c in cols)
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING {self.format} "
                       f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {n} BUCKETS "
                       f"LOCATION {_literal(path)}")
        return path

    def append(self, table: str, df: DataFrame) -> None:
        """Add ``df``'s rows to the table (columns matched by name)."""
        if not self.exists(table):
            self.overwrite(table, df)
            return
        columns = self.read(table).columns
        if self.partition_columns(table):
            # Through the catalog, so new partitions are registered with the table.
            df.select(*columns).write.insertInto(self.qualified(table))
        else:
            df.select(*columns).write.format(self.format).mode("append") \
                .save(self.location(table))
        self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")

    def partition_columns(self, table: str) -> list[str]:
        """The table's partition columns (empty for an unpartitioned table)."""
        if not self.exists(table):
            return []
        rows = self.spark.sql(f"DESCRIBE TABLE {self.qualified(table)}").collect()
        names = [r.col_name for r in rows]
        if "# Partition Information" not in names:
            return []
        section = names[names.index("# Partition Information") + 1:]
        return [n for n in section if n and not n.startswith("#")]

    def partition_values(self, table: str) -> set[str]:
        """Values of a table partitioned by one column."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect()
        return {row[0].split("=", 1)[1] for row in rows}

    def partition_location(self, table: str, value: str) -> str | None:
        """Location of one partition of a table partitioned by one column."""
        column = self.partition_columns(table)[0]
        if value not in self.partition_values(table):
            return None
        desc = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)} "
                              f"PARTITION ({_quote(column)} = {_literal(value)})").collect()
        return next(r.data_type for r in desc
                    if r.col_name == "Location" and f"{column}=" in r.data_type)

    def partition_locations(self, table: str) -> dict[str, str]:
        """Every partition value of the table with its location."""
        return {v: self.partition_location(table, v) for v in self.partition_values(table)}

    def replace_partitions(self, table: str, df: DataFrame, touched: list[str],
                           tag: str | None = None) -> list[str]:
        """Replace the ``touched`` partitions of a table partitioned by one string
        column with ``df``, which holds their complete new contents.

        The rows go to a new snapshot directory and each touched partition is then
        pointed at its new folder (or added, or dropped when it has no rows left);
        other partitions are neither read nor rewritten. Each partition switches
        atomically. Returns the partition values written.
        """
        column = self.partition_columns(table)[0]
        path = self._snapshot_path(table, tag)
        (df.hint("rebalance", column).write.format(self.format).mode("errorifexists")
         .partitionBy(column).save(path))
        # With the schema given, a folder without files is an empty table, not an error.
        files = self.spark.read.schema(df.schema).format(self.format).load(path).inputFiles()
        written = sorted({f.split(f"/{column}=", 1)[1].split("/", 1)[0] for f in files})
        existing = self.partition_values(table)
        name = self.qualified(table)
        for value in written:
            spec = f"PARTITION ({_quote(column)} = {_literal(value)})"
            location = _literal(f"{path}/{column}={value}")
            if value in existing:
                self.spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION {location}")
            else:
                self.spark.sql(f"ALTER TABLE {name} ADD {spec} LOCATION {location}")
        for value in set(touched) - set(written):
            if value in existing:
                self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION "
                               f"({_quote(column)} = {_literal(value)})")
        self.spark.sql(f"REFRESH TABLE {name}")
        return written

    def overwrite_partitions(self, table: str, df: DataFrame) -> None:
        """Replace the partitions that ``df`` has rows of with those rows, in place, by Spark's
        dynamic partition overwrite. ``df`` must not read the table."""
        rows = df.select(*self.read(table).columns).hint("rebalance", *self.partition_columns(table))
        # Inserts into a catalog table take the mode from the session only.
        mode = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            rows.write.insertInto(self.qualified(table), overwrite=True)
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")

    def drop_partitions(self, table: str, column: str, values: list) -> None:
        """Take partitions out of the table; their files stay where they are."""
        for value in values:
            text = "NULL" if value is None else _literal(str(value))
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS PARTITION ({_quote(column)} = {text})")

    def add_partition(self, table: str, df: DataFrame, value: str) -> bool:
        """Append ``df`` as a new partition ``value`` of a table partitioned by one
        string column. The rows are written to their own folder and then added to
        the table in one catalog operation, so an append is all or nothing. Returns
        False, writing nothing, when the partition already exists (a retried append).
        """
        column = self.partition_columns(table)[0]
        if value in self.partition_values(table):
            return False
        columns = [c for c in self.read(table).columns if c != column]
        self.replace_partitions(table, df.select(*columns).withColumn(column, F.lit(value)),
                                [value], tag=value)
        return True

    def partition_has_tag(self, location: str, tag: str) -> bool:
        """Whether a partition location was written by a snapshot tagged ``tag``."""
        return f"--{_TAG_CHARS.sub('_', tag)}/" in location

    def _point(self, table: str, path: str, df: DataFrame, partition_by: list[str]) -> None:
        name = self.qualified(table)
        if self.exists(table) and not partition_by:
            current = self.read(table).schema
            if [(f.name, f.dataType) for f in current] == [(f.name, f.dataType) for f in df.schema]:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_literal(path)}")
                self.spark.sql(f"REFRESH TABLE {name}")
                return
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        ordered = [f for f in df.schema if f.name not in partition_by] + \
                  [f for p in partition_by for f in df.schema if f.name == p]
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in ordered)
        parts = ""
        if partition_by:
            parts = " PARTITIONED BY (" + ", ".join(_quote(p) for p in partition_by) + ")"
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING {self.format}{parts} "
                       f"LOCATION {_literal(path)}")
        if partition_by:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
