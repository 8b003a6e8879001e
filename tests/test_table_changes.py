"""The history of a commit-logged table on a worked example."""

from marketlake.plans.table_changes import table_changes


def test_files_that_return_move_and_repeat(spark):
    log = spark.createDataFrame([(f"_delta_log/{version:020d}.json", f'{{"{action}": {{"path": "{path}"}}}}')
                                 for version, action, path in [
        (0, "add", "a"), (0, "add", "b"), (2, "remove", "a"), (2, "add", "c"),  # c repeats the rows of a
        (3, "remove", "c"), (3, "add", "c"), (3, "remove", "gone"), (3, "add", "b"),
        (4, "remove", "b"), (10, "add", "b"), (11, "add", "empty")]], "log_file string, line string")
    data = spark.createDataFrame([("a", "x", None), ("a", None, None), ("b", "x", None), ("b", "x", None), ("b", "y", "Y"),
                                  ("c", "x", None), ("c", None, None), ("c", "X", None), ("never", "z", "Z")],
                                 "file_name string, id string, name string")
    found = {tuple(row) for row in table_changes(log, data, ["id", "name"]).collect()}
    assert found == {(0, "x", None, 0, 3), (0, None, None, 0, 1), (0, "y", "Y", 0, 1), (2, "X", None, 0, 1),
                     (4, "x", None, 3, 1), (4, "y", "Y", 1, 0), (10, "x", None, 1, 3), (10, "y", "Y", 0, 1)}
    assert table_changes(log.limit(0), data, ["id"]).count() == 0
