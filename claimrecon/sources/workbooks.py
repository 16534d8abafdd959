"""Bulk ingest of spreadsheet workbooks (``.xlsx``) as a distributed job.

Manual payment sheets, the payment ledger, member data and the key crosswalk
arrive as workbooks.  Many workbooks are read in parallel: Spark lists them
with the ``binaryFile`` source and each task unpacks its workbooks with the
standard library (an ``.xlsx`` file is a zip of XML parts).  Every sheet row
becomes one output row of cell texts; ``sheet_table`` then names the columns
from the sheet's header row.

Handled cell kinds: shared strings, inline strings, numbers and booleans
(numbers keep their text, so date cells appear as serial day numbers, which
``functions.dates.parse_serial_date`` reads).  Formulas contribute their
cached value.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_PKG_REL = {"r": "http://schemas.openxmlformats.org/package/2006/relationships"}

CELL_SCHEMA = "path string, sheet string, sheet_index int, row_index long, cells array<string>"


def _column_number(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def workbook_rows(path: str, content: bytes) -> Iterator[tuple]:
    """(path, sheet, sheet_index, row_index, cells) for every row of every sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("r:Relationship", _PKG_REL)}
        book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        for index, sheet in enumerate(book.find("m:sheets", _NS).findall("m:sheet", _NS)):
            target = targets[sheet.get(_REL_NS)].lstrip("/")
            part = target if target.startswith("xl/") else f"xl/{target}"
            data = ElementTree.fromstring(zf.read(part)).find("m:sheetData", _NS)
            for row_pos, row in enumerate(data.findall("m:row", _NS)):
                cells: list[str | None] = []
                for pos, cell in enumerate(row.findall("m:c", _NS)):
                    ref = cell.get("r")
                    col = _column_number(ref) if ref else pos
                    kind = cell.get("t", "n")
                    if kind == "inlineStr":
                        value = _text(cell)
                    else:
                        v = cell.find("m:v", _NS)
                        raw = v.text if v is not None else None
                        if raw is None:
                            value = None
                        elif kind == "s":
                            value = shared[int(raw)]
                        elif kind == "b":
                            value = "TRUE" if raw == "1" else "FALSE"
                        else:
                            value = raw
                    cells.extend([None] * (col + 1 - len(cells)))
                    cells[col] = value
                row_number = int(row.get("r")) - 1 if row.get("r") else row_pos
                yield path, sheet.get("name"), index, row_number, cells


def _explode_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = [r for path, content in zip(batch["path"], batch["content"]) for r in workbook_rows(path, content)]
        yield pd.DataFrame(out, columns=["path", "sheet", "sheet_index", "row_index", "cells"])


def read_workbooks(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every row of every sheet of the workbooks under ``paths``, read in parallel."""
    files = spark.read.format("binaryFile").load(list(paths) if not isinstance(paths, str) else paths)
    return files.select("path", "content").mapInPandas(_explode_workbooks, CELL_SCHEMA)


def sheet_table(cells: DataFrame, columns: Sequence[str], sheet: str | int = 0, header_row: int = 0) -> DataFrame:
    """One sheet (by name or position) as a table of string columns named by its header row.

    ``columns`` are the header texts to keep, in order; a workbook whose sheet
    lacks one of them yields nulls in that column.  Rows after the header keep
    ``path`` and ``row_index``.
    """
    pick = F.col("sheet") == sheet if isinstance(sheet, str) else F.col("sheet_index") == sheet
    rows = cells.where(pick)
    header = rows.where(F.col("row_index") == header_row).select(
        "path", F.col("cells").alias("_header")
    )
    body = rows.where(F.col("row_index") > header_row).join(header, "path")
    out = []
    for c in columns:
        pos = F.array_position(F.col("_header"), F.lit(c))
        out.append(F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int"))).alias(c))
    return body.select("path", "row_index", *out)
