"""The workbook reader on a small hand-built workbook (made-up values) and on the exports."""

import datetime as dt
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake import model
from marketlake.plans.ingest import ingest_workbooks
from marketlake.sources.folder import SourceFolder
from marketlake.sources.workbooks import read_workbooks, typed_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _write(path, sheet_rows, shared):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   f'<sheet name="first" sheetId="2" r:id="rId7"/>'
                   f'<sheet name="second" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="{PKG}">'
                   f'<Relationship Id="rId1" Target="worksheets/other.xml"/>'
                   f'<Relationship Id="rId7" Target="worksheets/sheet9.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst xmlns="{MAIN}">' + "".join(shared) + "</sst>")
        z.writestr("xl/worksheets/sheet9.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData>' + "".join(sheet_rows)
                   + "</sheetData></worksheet>")
        z.writestr("xl/worksheets/other.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr">'
                   f'<is><t>not this sheet</t></is></c></row></sheetData></worksheet>')


def test_reads_first_sheet_by_header_name(spark, tmp_path):
    # Headers in a different order than the table, an unknown extra column, shared and
    # rich shared strings, an inline string, a skipped cell and a serial date.
    shared = ["<si><t>order_item_id</t></si>", "<si><t>order_id</t></si>",
              "<si><t>price</t></si>", "<si><t>shipping_limit_date</t></si>",
              "<si><t>note</t></si>", "<si><r><t>o</t></r><r><t>1</t></r></si>",
              "<si><t>p9</t></si>"]
    rows = [
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
        '<c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>4</v></c>'
        '<c r="F1" t="inlineStr"><is><t>product_id</t></is></c></row>',
        '<row r="2"><c r="A2"><v>2</v></c><c r="B2" t="s"><v>5</v></c><c r="C2"><v>12.5</v></c>'
        '<c r="D2" s="1"><v>45000.5</v></c><c r="E2" t="inlineStr"><is><t>x</t></is></c>'
        '<c r="F2" t="s"><v>6</v></c></row>',
        '<row r="4"><c r="B4" t="inlineStr"><is><t>o2</t></is></c><c r="C4"><v>abc</v></c></row>',
    ]
    _write(tmp_path / "items-1.xlsx", rows, shared)
    got = read_workbooks(spark, str(tmp_path), model.ORDER_ITEMS, "items-*.xlsx") \
        .orderBy("_row").collect()
    assert len(got) == 2
    first, second = got
    assert (first.order_id, first.order_item_id, first.product_id, first.price) == \
        ("o1", 2, "p9", Decimal("12.50000"))
    assert first.shipping_limit_date == dt.datetime(2023, 3, 15, 12, 0, 0)
    assert first.seller_id is None and first._conforms
    assert second.order_id == "o2" and second.order_item_id is None
    assert second.price is None and not second._conforms


def _as_exported(df):
    """An export has no cell for an empty text, so it comes back as NULL."""
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c)
                       for c, t in df.dtypes])


@pytest.mark.parametrize("name", sorted(model.SOURCE_TABLES))
def test_exports_hold_rows_of_their_table(spark, data_root, name):
    src, spec = SourceFolder(spark, f"{data_root}/sf0.01"), model.SOURCE_TABLES[name]
    files = src.table("workbooks").where(F.col("table_name") == name)
    got = typed_rows(files.withColumnRenamed("file_name", "path"), spec).cache()
    assert got.count() > 0 and got.where("NOT _conforms").count() == 0
    assert got.select(*spec.column_names).exceptAll(_as_exported(src.table(name))).count() == 0


def test_exports_load_under_the_table_rules(spark, data_root, lake):
    src = SourceFolder(spark, f"{data_root}/sf0.001")
    tables = {name: src.table(name) for name in model.SOURCE_TABLES}
    report = {r.table_name: r for r in ingest_workbooks(src.table("workbooks"), lake, tables).collect()}
    assert set(report) == set(tables)
    for name, r in report.items():
        assert r.rows_in == r.rows_loaded + r.rows_rejected and r.rows_loaded > 0
        assert lake.read(name).count() == r.rows_loaded
        assert lake.read(name).exceptAll(_as_exported(tables[name])).count() == 0
    broken = {r.rule for r in lake.read("quarantine").select("rule").distinct().collect()}
    assert "type" not in broken
