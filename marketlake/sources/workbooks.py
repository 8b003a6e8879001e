"""Reading spreadsheet workbooks (.xlsx) into typed tables, many files in parallel.

Each workbook holds one table on its first sheet, with a header row of column
names. The files come from a table that holds them or from Spark's ``binaryFile``
source; a workbook cannot be split, so each file is parsed by one task
(``mapInPandas``), streaming the sheet XML and emitting rows in chunks. Cells come out as text, matched to the
table's columns by header name: columns missing from a workbook are NULL, extra
columns are ignored, and a skipped cell is NULL. Conversion to the declared types
then happens in Spark expressions; a non-empty cell that does not convert marks
the row as not conforming instead of failing the job.

Handled cell forms: shared strings, inline strings, formula strings, numbers,
booleans, and dates stored as serial day numbers (days since 1899-12-30).
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree.ElementTree import iterparse

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import model

_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)")
CHUNK_ROWS = 5000


def _column_index(ref: str | None, fallback: int) -> int:
    if not ref:
        return fallback
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{_NS_MAIN}t"))


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    with book.open("xl/workbook.xml") as f:
        for _, elem in iterparse(f):
            if elem.tag == f"{_NS_MAIN}sheet":
                rel_id = elem.get(f"{_NS_REL}id")
                break
        else:
            raise ValueError("workbook has no sheet")
    with book.open("xl/_rels/workbook.xml.rels") as f:
        for _, elem in iterparse(f):
            if elem.tag == f"{_NS_PKG_REL}Relationship" and elem.get("Id") == rel_id:
                target = elem.get("Target")
                break
        else:
            raise ValueError("first sheet has no part")
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join("xl", target))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    out = []
    with book.open("xl/sharedStrings.xml") as f:
        for _, elem in iterparse(f):
            if elem.tag == f"{_NS_MAIN}si":
                out.append(_text_of(elem))
                elem.clear()
    return out


def _cell_value(cell, strings: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(f"{_NS_MAIN}is")
        return _text_of(inline) if inline is not None else None
    v = cell.find(f"{_NS_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind == "b":
        return "true" if v.text.strip() == "1" else "false"
    if kind == "e":
        return None
    return v.text


def workbook_rows(data: bytes, columns: list[str]) -> Iterator[list[dict]]:
    """Rows of a workbook's first sheet as dicts of text by header name, in chunks."""
    book = zipfile.ZipFile(io.BytesIO(data))
    strings = _shared_strings(book)
    header: dict[int, str] | None = None
    wanted = set(columns)
    chunk: list[dict] = []
    number = 0
    with book.open(_first_sheet_path(book)) as f:
        for _, elem in iterparse(f):
            if elem.tag != f"{_NS_MAIN}row":
                continue
            values = {}
            for pos, cell in enumerate(elem.iter(f"{_NS_MAIN}c")):
                values[_column_index(cell.get("r"), pos)] = _cell_value(cell, strings)
            elem.clear()
            if header is None:
                header = {i: (v or "").strip() for i, v in values.items()}
                continue
            if all(v is None for v in values.values()):
                continue
            number += 1
            row = {name: values.get(i) for i, name in header.items() if name in wanted}
            row["_row"] = number
            chunk.append(row)
            if len(chunk) >= CHUNK_ROWS:
                yield chunk
                chunk = []
    if chunk:
        yield chunk


def _parse_files(columns: list[str]):
    out_cols = ["_file", "_row", *columns]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for chunk in workbook_rows(bytes(content), columns):
                    frame = pd.DataFrame(chunk)
                    frame["_file"] = path
                    for c in out_cols:
                        if c not in frame:
                            frame[c] = None
                    yield frame[out_cols]

    return parse


def workbook_text(files: DataFrame, columns: list[str]) -> DataFrame:
    """Every data row of ``files(path, content)``, cells as text by column name, with the
    file (``_file``) and row number within it (``_row``)."""
    schema = ", ".join(["_file string", "_row bigint"] + [f"`{c}` string" for c in columns])
    # Workbooks are small but slow to parse: deal them over all cores.
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(cores, "path").mapInPandas(_parse_files(columns), schema)


_SERIAL = r"^\s*-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\s*$"


def convert_text(text: Column, type_name: str) -> Column:
    """Text of one cell converted to a declared type; NULL when it does not convert."""
    t = F.trim(text)
    if type_name == "string":
        return text
    if type_name == "timestamp_ntz":
        serial = t.try_cast("double")
        from_serial = F.timestamp_add(
            "SECOND", F.round(serial * F.lit(86400.0)).cast("bigint"),
            F.lit("1899-12-30 00:00:00").cast("timestamp_ntz"))
        return F.when(t.rlike(_SERIAL), from_serial).otherwise(t.try_cast("timestamp_ntz"))
    if type_name in ("int", "bigint"):
        number = t.try_cast("decimal(38,10)")
        whole = number == F.floor(number)
        return F.when(whole, number.try_cast(type_name))
    return t.try_cast(type_name)


def conform_text(df: DataFrame, spec: model.TableSpec) -> DataFrame:
    """Typed columns of ``spec`` plus ``_conforms``: false when a non-blank cell did not
    convert to its column's type. Text cells keep their text exactly (an empty text
    stays empty); a blank cell of another type is NULL."""
    ok = F.lit(True)
    cols = []
    for c in spec.columns:
        raw = F.col(c.name)
        if c.type == "string":
            cols.append(raw.alias(c.name))
            continue
        typed = convert_text(raw, c.type)
        present = raw.isNotNull() & (F.trim(raw) != "")
        ok = ok & ~(present & typed.isNull())
        cols.append(F.when(present, typed).cast(c.type).alias(c.name))
    return df.select(*cols, ok.alias("_conforms"), "_file", "_row")


def typed_rows(files: DataFrame, spec: model.TableSpec) -> DataFrame:
    """The workbooks ``files(path, content)`` as one typed table (see module doc)."""
    return conform_text(workbook_text(files, spec.column_names), spec)


def read_workbooks(spark: SparkSession, folder: str, spec: model.TableSpec,
                   pattern: str = "*.xlsx") -> DataFrame:
    """The folder's matching workbooks as one typed table."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .load(folder).select("path", "content"))
    return typed_rows(files, spec)
