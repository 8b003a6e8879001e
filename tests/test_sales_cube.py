"""The sales cube: sums are exact, and buyers are close."""

import pytest

from marketlake.plans.sales_cube import SALES_CUBE_SQL, sales_cube
from marketlake.plans.facts import sales_fact_from
from marketlake.sources.folder import SourceFolder
from tests.frames import duckdb_over


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cube_equals_exact_counts(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    found = {tuple(r)[:4]: tuple(r)[4:] for r in sales_cube(sales_fact_from(SourceFolder(spark, path))).collect()}
    expected = {row[:4]: row[4:] for row in duckdb_over(path).execute(SALES_CUBE_SQL).fetchall()}
    assert found.keys() == expected.keys()
    for group, (items, revenue, buyers) in expected.items():
        assert found[group][:2] == (items, revenue)
        assert abs(found[group][2] - buyers) <= (2 if buyers < 40 else 0.05 * buyers)


def test_no_sales_give_no_buyers(spark, data_root):
    fact = sales_fact_from(SourceFolder(spark, f"{data_root}/odd")).where("customer_unique_id IS NULL")
    assert {r["buyers"] for r in sales_cube(fact).collect()} <= {0}
