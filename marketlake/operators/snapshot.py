"""Reading a commit-logged table as plain data: log actions and live files.

The commit log is a folder of JSON-lines files; each line is one action. The
snapshot rule is the set rule of the warehouse view: a file is live when some
line adds it and no line removes it. Log order and versions are ignored, so a
file removed once stays hidden even if a later commit adds it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ACTION = "struct<path: string, size: bigint>"
ACTIONS_SCHEMA = f"struct<add: {_ACTION}, remove: {_ACTION}>"


def commit_log_actions(log: DataFrame) -> DataFrame:
    """One row per add or remove action: version (the digits of the log file's
    name), action, path and size. Lines of other kinds give no row."""
    parsed = log.select(
        F.regexp_replace(F.element_at(F.split("log_file", "/"), -1), "[^0-9]", "")
        .cast("bigint").alias("version"),
        F.from_json("line", ACTIONS_SCHEMA).alias("j"))
    actions = F.array(
        F.struct(F.lit("add").alias("action"), F.col("j.add").alias("a")),
        F.struct(F.lit("remove").alias("action"), F.col("j.remove").alias("a")))
    present = F.filter(actions, lambda x: x["a"].isNotNull())
    return (parsed.select("version", F.inline(present))
            .select("version", "action", F.col("a.path").alias("path"),
                    F.col("a.size").alias("size")))


def live_files(actions: DataFrame) -> DataFrame:
    """Distinct added paths minus distinct removed paths (a set difference)."""
    adds = actions.filter((F.col("action") == "add") & F.col("path").isNotNull()).select("path")
    removes = actions.filter((F.col("action") == "remove") & F.col("path").isNotNull()) \
        .select("path")
    return adds.subtract(removes)


def files_with_rows(live: DataFrame, data: DataFrame, name_column: str = "file_name") -> DataFrame:
    """Each live path with the number of data rows whose file name equals it."""
    counts = data.groupBy(F.col(name_column).alias("path")).agg(F.count(F.lit(1)).alias("rows"))
    return (live.join(counts, "path", "left")
            .select("path", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
