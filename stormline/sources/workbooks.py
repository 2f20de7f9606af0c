"""A folder of one-sheet spreadsheet workbooks (.xlsx) as export lines.

Spark lists and reads the files (``binaryFile``); each workbook is parsed in
the task that read it, with the standard library's zip and XML modules, into
one row per sheet row: (file_name, line_no, cells). The rows then go through
the same cleaning as CSV exports.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Sheet rows that a task holds as Python objects at a time.
ROWS_AT_ONCE = 1_000

CELLS_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", IntegerType()), StructField("cells", ArrayType(StringType()))]
)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = workbook.find(f"{MAIN}sheets/{MAIN}sheet")
    rel_id = sheet.get(f"{REL}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall(f"{PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _cell_text(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        node = cell.find(f"{MAIN}is")
        return "".join(t.text or "" for t in node.iter(f"{MAIN}t")) if node is not None else None
    value = cell.find(f"{MAIN}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    return value.text


def workbook_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """(row number, cells as text) for each row of the workbook's first sheet, read row by row."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{MAIN}t")) for si in sst.findall(f"{MAIN}si")]
        number, data = 0, None
        with z.open(_first_sheet_path(z)) as sheet:
            for event, element in ElementTree.iterparse(sheet, ("start", "end")):
                if event == "start":
                    data = element if element.tag == f"{MAIN}sheetData" else data
                    continue
                if element.tag != f"{MAIN}row" or data is None:
                    continue
                number = int(element.get("r") or number + 1)  # the attribute is optional: rows then count on
                cells: dict[int, str | None] = {}
                for k, cell in enumerate(element.findall(f"{MAIN}c")):
                    ref = cell.get("r")
                    cells[_column_index(ref) if ref else k] = _cell_text(cell, shared)
                yield number, [cells.get(i) for i in range(max(cells) + 1 if cells else 0)]
                data.clear()  # the rows read so far


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sheet row of every .xlsx workbook in ``folder``."""
    import pyarrow as pa

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content")

    def parse(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                name, rows = posixpath.basename(path.as_py()), workbook_rows(content.as_py())
                while part := list(islice(rows, ROWS_AT_ONCE)):
                    numbers, cells = zip(*part)
                    columns = [pa.array([name] * len(part), pa.string()), pa.array(numbers, pa.int32()), pa.array(cells, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays(columns, names=["file_name", "line_no", "cells"])

    return files.mapInArrow(parse, CELLS_SCHEMA)
