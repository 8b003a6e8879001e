"""Upsert semantics on small hand-built tables (keys and values are made up)."""

import pytest

SCHEMA = "k string, v string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r))


def test_conform_matches_by_name_and_flags_failed_casts(spark):
    from marketlake import model
    from marketlake.operators.quality import conform
    # Made-up rows: a zip that is not a number, an extra column, a missing column.
    df = spark.createDataFrame([("c1", "u1", "123", "x"), ("c2", "u2", "abc", "y")],
                               "customer_unique_id string, customer_id string, "
                               "customer_zip_code_prefix string, extra string")
    got = {r.customer_unique_id: r for r in conform(df, model.CUSTOMERS).collect()}
    assert got["c1"].customer_zip_code_prefix == 123 and got["c1"]._conforms
    assert got["c2"].customer_zip_code_prefix is None and not got["c2"]._conforms
    assert got["c1"].customer_city is None and got["c1"].customer_id == "u1"
    assert conform(df, model.CUSTOMERS).columns == model.CUSTOMERS.column_names + ["_conforms"]
