"""Workbook reports: decoded cells (file, sheet, sheet_name, row, col, text, number,
date_style) turned into grid records, plus a decoder for raw `.xlsx` files.

Only the first sheet (lowest sheet number) of a workbook counts. A grid row becomes one
record whose cells sit at their column; missing cells are blank. Text cells keep their
text, number cells read as their shortest decimal text, and the numbers and date flags
travel alongside so that measures and date-formatted days keep their numeric value.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oeekit.functions.columns import plain_number
from oeekit.schema import WORKBOOK_CELL_SCHEMA
from oeekit.sources.files import empty_files, plain_path


def number_text(number: Column) -> Column:
    """Shortest decimal text of a cell number: integral values print as integers."""
    return F.regexp_replace(plain_number(number), r"\.0$", "")


def first_sheet_cells(cells: DataFrame) -> DataFrame:
    """Cells of the lowest-numbered sheet of each workbook (copies of a cell read once)."""
    cells = cells.dropDuplicates(["file", "sheet", "row", "col"])
    first = cells.groupBy("file").agg(F.min("sheet").alias("sheet"))
    return cells.join(first, ["file", "sheet"], "left_semi")


def workbook_records(cells: DataFrame) -> DataFrame:
    """Grid records of every workbook's first sheet: (file, row, cells, nums, date_flags)."""
    kept = first_sheet_cells(cells)
    value = F.struct(
        F.coalesce(F.col("text"), number_text(F.col("number"))).alias("t"),
        F.when(F.col("text").isNull(), F.col("number")).alias("n"),
        F.coalesce(F.col("date_style"), F.lit(False)).alias("d"),
    )
    rows = kept.groupBy("file", "row").agg(
        F.max("col").alias("_width"), F.map_from_entries(F.collect_list(F.struct("col", value))).alias("_m")
    )
    positions = F.sequence(F.lit(1), F.greatest(F.col("_width"), F.lit(1)))

    def at(field: str):
        return F.transform(positions, lambda i: F.try_element_at(F.col("_m"), i)[field])

    return rows.select(
        "file", F.col("row").cast("int").alias("row"), at("t").alias("cells"), at("n").alias("nums"), at("d").alias("date_flags")
    )


# --- Raw .xlsx decoding -------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
# Built-in number formats that display a date or time (ECMA-376 numFmtId values).
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))
_DATE_TOKENS = re.compile(r"[dmyhs]", re.IGNORECASE)


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _date_styles(zf: zipfile.ZipFile) -> list[bool]:
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return []
    custom = {}
    for fmt in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", fmt.get("formatCode", ""))
        custom[int(fmt.get("numFmtId"))] = bool(_DATE_TOKENS.search(code))
    flags = []
    for xf in root.iterfind("m:cellXfs/m:xf", _NS):
        fid = int(xf.get("numFmtId", "0"))
        flags.append(fid in _DATE_FORMAT_IDS or custom.get(fid, False))
    return flags


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.iterfind("m:si", _NS)]


def _sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    out = []
    for sheet in book.iterfind("m:sheets/m:sheet", _NS):
        target = targets.get(sheet.get(_REL_NS), "")
        path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        out.append((sheet.get("name"), path))
    return out


def decode_xlsx(path: str, content: bytes, sheets: int | None = None) -> list[tuple]:
    """Non-empty cells of a workbook's first `sheets` sheets (default: all), as workbook-cell tuples.

    A file that is not a readable workbook, or is damaged or encrypted, yields no cells; its
    import outcome is then 'rejected' like any workbook without a header.
    """
    try:
        return _cells(path, content, sheets)
    except (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError, LookupError, TypeError, ValueError, ET.ParseError):
        return []


def _cells(path: str, content: bytes, sheets: int | None) -> list[tuple]:
    zf = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(zf)
    styles = _date_styles(zf)
    out = []
    for index, (name, sheet_path) in enumerate(_sheets(zf)[:sheets]):
        root = ET.fromstring(zf.read(sheet_path))
        for cell in root.iterfind("m:sheetData/m:row/m:c", _NS):
            ref = _CELL_REF.match(cell.get("r", ""))
            if ref is None:
                continue
            col, row = _column_number(ref.group(1)), int(ref.group(2))
            kind = cell.get("t", "n")
            v = cell.find("m:v", _NS)
            text = number = None
            if kind == "s" and v is not None:
                text = strings[int(v.text)]
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
            elif kind in ("str", "e") and v is not None:
                text = v.text
            elif kind == "b" and v is not None:
                text = "TRUE" if v.text == "1" else "FALSE"
            elif v is not None and v.text is not None:
                number = float(v.text)
            if text is None and number is None:
                continue
            if text is not None and text == "":
                continue
            style = int(cell.get("s", "0"))
            date_style = number is not None and style < len(styles) and styles[style]
            out.append((path, index, name, row, col, text, number, bool(date_style)))
    return out


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in WORKBOOK_CELL_SCHEMA.fields]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield pd.DataFrame(decode_xlsx(path, bytes(content), sheets=1), columns=columns)


WORKBOOK_GLOB = "*.[xX][lL][sS][xX]"


def list_workbooks(spark: SparkSession, folder: str, glob: str = WORKBOOK_GLOB) -> DataFrame:
    """The workbook files under `folder`, those of 0 bytes included, as (file); none is read."""
    filled = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(F.col("path").alias("file"))
    )
    return filled.union(empty_files(spark, folder, glob).select(plain_path(F.col("file"))))


def read_workbook_cells(spark: SparkSession, folder: str, glob: str = WORKBOOK_GLOB) -> DataFrame:
    """Decode every workbook of a folder into cells, one workbook per task slot.

    Spark's binary-file source lists and reads the files; each file is decoded by the
    Python worker that reads it (Arrow batches), so parallelism is per file.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    return files.mapInPandas(_decode_batches, schema=WORKBOOK_CELL_SCHEMA)
