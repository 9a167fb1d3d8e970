"""Partner workbooks (.xlsx): first sheet, first row as header, typed cells.

Workbooks are listed and loaded with Spark's ``binaryFile`` source and decoded on executors,
one workbook per record, with the standard library's zip and XML readers (a workbook is a zip of
XML parts). Header names are normalised; values are converted to the target schema: text stays
text (numeric postal codes are padded to five digits), numbers become integers, and date serials
become dates.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.operators.cleaning import normalize_header
from quire.schemas import PARTNER, PARTNER_FILE_ROWS
from quire.session import ship_package
from quire.sinks.files import exists

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
R_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that display dates (ids 14-22 and 45-47).
DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
EXCEL_EPOCH = dt.date(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for nf in root.iterfind("m:numFmts/m:numFmt", NS):
        code = nf.get("formatCode", "").lower()
        custom[int(nf.get("numFmtId"))] = ("y" in code or "d" in code) and "[" not in code
    dates = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or custom.get(fid, False):
            dates.add(i)
    return dates


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    rid = sheet.get(R_ID)
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iterfind("rel:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("first sheet not found")


def read_workbook(content: bytes) -> tuple[list[str], list[tuple[int, dict]]]:
    """(header names, [(sheet row number, {column index: value})]) of a workbook's first sheet.

    Values are str for text cells, float for numbers, ('date', serial) for date-styled numbers,
    and bool for booleans; empty cells are absent.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    try:
        shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iterfind("m:si", NS)]
    except KeyError:
        shared = []
    dates = _date_styles(zf)
    sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
    rows = []
    for row in sheet.iterfind("m:sheetData/m:row", NS):
        r = int(row.get("r"))
        cells = {}
        for i, c in enumerate(row.iterfind("m:c", NS)):
            ref = c.get("r")
            col = _col_index(_CELL_REF.match(ref).group(1)) if ref else i
            kind = c.get("t", "n")
            v = c.find("m:v", NS)
            if kind == "inlineStr":
                is_ = c.find("m:is", NS)
                value = _text(is_) if is_ is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind in ("str", "e"):
                value = v.text
            elif kind == "b":
                value = v.text == "1"
            else:
                num = float(v.text)
                value = ("date", num) if int(c.get("s", "0")) in dates else num
            if value is not None:
                cells[col] = value
        rows.append((r, cells))
    rows.sort(key=lambda x: x[0])
    if not rows:
        return [], []
    header_cells = rows[0][1]
    width = max(header_cells) + 1 if header_cells else 0
    header = [str(header_cells.get(i, "")) for i in range(width)]
    return header, rows[1:]


def _convert(value, dtype: T.DataType, column: str):
    """A cell as the column's type; NULL if it cannot be read as one, like ``n/a`` for a number."""
    try:
        return _typed(value, dtype, column)
    except (ValueError, OverflowError):
        return None


def _typed(value, dtype: T.DataType, column: str):
    if value is None:
        return None
    if isinstance(dtype, T.StringType):
        if isinstance(value, tuple):
            return (EXCEL_EPOCH + dt.timedelta(days=value[1])).isoformat()
        if isinstance(value, float):
            text = str(int(value)) if value.is_integer() else repr(value)
            return text.zfill(5) if column == "code_postal" else text
        return str(value)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        if isinstance(value, tuple):
            value = value[1]
        if isinstance(value, str):
            value = value.strip()
            if not value:
                return None
            return int(float(value))
        return int(value)
    if isinstance(dtype, T.DateType):
        if isinstance(value, tuple):
            return EXCEL_EPOCH + dt.timedelta(days=int(value[1]))
        if isinstance(value, float):
            return EXCEL_EPOCH + dt.timedelta(days=int(value))
        return dt.date.fromisoformat(str(value).strip()[:10])
    return value


def _decoder(schema: T.StructType):
    fields = {f.name: f.dataType for f in schema.fields}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for name, content in zip(pdf["source_file"], pdf["content"]):
                header, rows = read_workbook(bytes(content))
                names = [normalize_header(h) for h in header]
                for row_no, cells in rows:
                    if not cells:
                        continue
                    rec = {"source_file": name, "row_no": row_no}
                    for i, col in enumerate(names):
                        if col in fields:
                            rec[col] = _convert(cells.get(i), fields[col], col)
                    out.append(rec)
            yield pd.DataFrame(out, columns=["source_file", "row_no", *fields])
    return run


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType = PARTNER) -> DataFrame:
    """Rows of every ``*.xlsx`` under ``path``: source_file, row_no and the schema's columns.

    A folder that does not exist gives an empty table.
    """
    out_schema = T.StructType([T.StructField("source_file", T.StringType()),
                               T.StructField("row_no", T.IntegerType()), *schema.fields])
    if not exists(spark, path):
        return spark.createDataFrame([], out_schema)
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path)
             .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("source_file"), "content"))
    return files.mapInPandas(_decoder(schema), out_schema)


PARTNER_ROWS_SCHEMA = PARTNER_FILE_ROWS
