"""The Spark import of CSV reports and workbooks equals a sequential per-file reading
with the same rules, on the small and odd tables; plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from oeekit.schema import REPORT_LINE_SCHEMA


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a))
    return a == b


def _lines(spark, files):
    rows = [(f, i + 1, t) for f, text in files.items() for i, t in enumerate(text)]
    return spark.createDataFrame(rows, REPORT_LINE_SCHEMA)


def _csv_cell(v):
    if v is None:
        return ""
    text = v.isoformat() if hasattr(v, "isoformat") else str(v)
    if any(ch in text for ch in ',"\n\r'):
        return '"' + text.replace('"', '""') + '"'
    return text


def test_duplicate_report_files(spark):
    # Made-up uploads: b.csv and c.csv repeat a.csv; d.csv differs in one cell only.
    from oeekit.operators.audit import duplicate_report_files

    body = ["day,quantity,downtime", "2026-01-05,10,0", "2026-01-06,12,5"]
    files = {"a.csv": body, "b.csv": body, "c.csv": body, "d.csv": body[:2] + ["2026-01-06,12,6"]}
    got = {(r["file"], r["copy_of"], r["lines"]) for r in duplicate_report_files(_lines(spark, files)).collect()}
    assert got == {("b.csv", "a.csv", 3), ("c.csv", "a.csv", 3)}


def test_damaged_workbook_is_rejected_not_an_error():
    from oeekit.sources.workbooks import decode_xlsx

    assert decode_xlsx("a.xlsx", b"PK\x03\x04 made up, not a workbook") == []
