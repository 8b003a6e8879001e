"""Raw file scans and join helpers on small made-up files."""

import json
import os

from pyspark.sql import functions as F

from marketlake import model
from marketlake.operators.joins import lookup_join, rows_in_files
from marketlake.operators.snapshot import commit_log_actions, files_with_rows, live_files
from marketlake.plans.snapshot_view import register_snapshot_view
from marketlake.sources.files import log_lines_scan, parquet_glob_scan


def _table(spark, root):
    os.makedirs(os.path.join(root, "_delta_log"), exist_ok=True)
    for name, n in (("A", 2), ("B", 1), ("C", 3)):
        rows = [(f"{name}{i}", "cat", "eng") for i in range(n)]
        spark.createDataFrame(rows, model.LAKE_PRODUCTS.schema).toPandas() \
            .to_parquet(os.path.join(root, f"part-{name}.parquet"))
    commits = [
        [{"protocol": {"minReaderVersion": 1}},
         {"add": {"path": "part-A.parquet", "size": 10}},
         {"add": {"size": 20, "path": "part-B.parquet"}}],
        [{"remove": {"path": "part-A.parquet"}}, {"add": {"path": "part-C.parquet"}}],
    ]
    for version, actions in enumerate(commits):
        with open(os.path.join(root, "_delta_log", f"{version:020d}.json"), "w") as f:
            for a in actions:
                f.write(json.dumps(a, separators=(", ", ": ")) + "\n")


def test_scans_give_file_names_and_log_actions(spark, tmp_path):
    root = str(tmp_path / "t")
    _table(spark, root)
    data = parquet_glob_scan(spark, root)
    assert sorted({r.file_name for r in data.collect()}) == \
        ["part-A.parquet", "part-B.parquet", "part-C.parquet"]
    actions = commit_log_actions(log_lines_scan(spark, root + "/_delta_log"))
    got = sorted((r.version, r.action, r.path, r.size) for r in actions.collect())
    assert got == [(0, "add", "part-A.parquet", 10), (0, "add", "part-B.parquet", 20),
                   (1, "add", "part-C.parquet", None), (1, "remove", "part-A.parquet", None)]
    live = live_files(actions)
    assert sorted(r.path for r in files_with_rows(live, data).collect()) == \
        ["part-B.parquet", "part-C.parquet"]
    current = rows_in_files(data, live)
    view = register_snapshot_view(spark, root, "scan_check", ["product_id"])
    assert sorted(r.product_id for r in current.collect()) == \
        sorted(r.product_id for r in view.collect()) == ["B0", "C0", "C1", "C2"]


def test_lookup_join_keeps_duplicate_matches(spark):
    # Made-up categories: one listed twice, one missing from the lookup.
    products = spark.createDataFrame([("p1", "a"), ("p2", "b"), ("p3", None)],
                                     "product_id string, product_category_name string")
    lookup = spark.createDataFrame([("a", "A1"), ("a", "A2")],
                                   "product_category_name string, english string")
    got = sorted(map(tuple, lookup_join(products, lookup, "product_category_name")
                     .select("product_id", F.coalesce("english", F.lit("-"))).collect()))
    assert got == [("p1", "A1"), ("p1", "A2"), ("p2", "-"), ("p3", "-")]


def test_table_scan_and_external_registration(spark, tmp_path):
    from marketlake.sources.files import register_external, table_scan
    path = str(tmp_path / "t")
    spark.createDataFrame([("a", 1)], "k string, v int").write.parquet(path)
    assert [tuple(r) for r in table_scan(spark, path).collect()] == [("a", 1)]
    register_external(spark, "ext_check", path, view="ext_check_view")
    assert spark.sql("SELECT v FROM ext_check_view").collect()[0].v == 1


def test_lake_append_to_partitioned_table_registers_partitions(lake, spark):
    df = spark.createDataFrame([("a", "2023-01"), ("b", "2023-02")], "k string, m string")
    lake.overwrite("parted", df, partition_by=["m"])
    lake.append("parted", spark.createDataFrame([("c", "2023-03"), ("d", "2023-01")],
                                                "k string, m string"))
    assert lake.partition_values("parted") == {"2023-01", "2023-02", "2023-03"}
    assert sorted(r.k for r in lake.read("parted").collect()) == ["a", "b", "c", "d"]
    assert sorted(r.k for r in lake.read("parted").filter("m = '2023-01'").collect()) == ["a", "d"]
