"""A plain-Python statement of the report import rules, used only to test the Spark jobs.

It reads each file sequentially with the standard `csv` module and applies the header,
date, measure and default rules one row at a time: slow, but short and easy to check.
"""

from __future__ import annotations

import csv
import datetime as dt
import math
import re
from collections import defaultdict

from oeekit.schema import HEADER_ALIASES, LINE_DEFAULT, REQUIRED_HEADER_SETS, TEXT_DEFAULT

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
OTHER_TEXT = ["machine_type", "fault_code", "fault_category", "iso_category", "department", "fault_description"]


def parse_day(text):
    if text is None:
        return None
    head = re.match(r"[^ T]*", text).group(0)
    for fmt in ("%Y-%m-%d", "%m/%d/%Y"):
        try:
            return dt.datetime.strptime(head, fmt).date()
        except ValueError:
            pass
    return None


def measure_text(text):
    if text is None:
        return 0.0
    compact = re.sub(r"\s", "", text)
    if not NUMBER.fullmatch(compact):
        return 0.0
    return measure_number(float(compact))


def measure_number(x):
    return x if math.isfinite(x) and x >= 0 else 0.0


def blank(text):
    return text is None or text.strip() == ""


def is_header(cells):
    norm = {c.strip().lower() for c in cells if c is not None}
    return any(all(n in norm for n in names) for names in REQUIRED_HEADER_SETS)


def column_positions(header):
    pos = {}
    for i, c in enumerate(header):
        name = HEADER_ALIASES.get((c or "").strip().lower())
        if name is not None and name not in pos:
            pos[name] = i
    return pos


def clean(cells, pos, nums=None, dates=None):
    """One record below the header -> (row dict or None when the day does not parse)."""

    def cell(name):
        i = pos.get(name)
        if i is None or i >= len(cells):
            return None
        return cells[i]

    day = None
    i = pos.get("day")
    if nums is not None and i is not None and i < len(nums) and nums[i] is not None and dates[i]:
        day = dt.date(1899, 12, 30) + dt.timedelta(days=math.floor(nums[i]))
    else:
        day = parse_day(cell("day"))
    if day is None:
        return None

    def measure(name):
        if name not in pos:
            return 0.0
        j = pos[name]
        if nums is not None and j < len(nums) and nums[j] is not None:
            return measure_number(nums[j])
        return measure_text(cell(name))

    row = {"day": day}
    if "week" in pos:
        w = cell("week")
        w = w.strip() if w is not None else None
        row["week"] = int(w) if w is not None and INTEGER.fullmatch(w) else None
    else:
        row["week"] = day.isocalendar()[1]
    for name, default in (("line", LINE_DEFAULT), ("machine", TEXT_DEFAULT), ("operator", TEXT_DEFAULT), ("product", TEXT_DEFAULT)):
        c = cell(name)
        row[name] = default if blank(c) else c
    for name in OTHER_TEXT:
        c = cell(name)
        row[name] = TEXT_DEFAULT if name not in pos else (None if blank(c) else c)
    row["quantity"] = measure("quantity")
    row["downtime"] = measure("downtime")
    row["scrap"] = min(measure("scrap"), row["quantity"])
    return row


def import_file(records):
    """records: list of (position, cells[, nums, dates]) in order -> (rows, outcome)."""
    header = None
    for rec in records:
        if is_header(rec[1]):
            header = rec
            break
    if header is None:
        return [], ("rejected", 0, 0, None)
    pos = column_positions(header[1])
    rows, bad = [], 0
    for rec in records:
        if rec[0] <= header[0]:
            continue
        r = clean(rec[1], pos, *rec[2:]) if len(rec) > 2 else clean(rec[1], pos)
        if r is None:
            bad += 1
        else:
            rows.append((rec[0], r))
    return rows, ("imported", len(rows), bad, "scrap" not in pos)


def csv_records(lines):
    """lines: [(line_no, text)] of one file in order -> [(first line_no, cells)]."""
    lines = sorted(dict(lines).items())
    numbers = [n for n, _ in lines]
    reader = csv.reader(iter([t + "\n" for _, t in lines]))
    out, consumed = [], 0
    for cells in reader:
        first = numbers[consumed]
        consumed = reader.line_num
        if cells:
            out.append((first, cells))
    return out


def import_report_lines(rows):
    """rows: iterable of (file, line_no, text) -> (rows by (file, line_no), outcomes by file)."""
    files = defaultdict(list)
    for f, n, t in rows:
        files[f].append((n, t))
    out, outcomes = {}, {}
    for f, lines in files.items():
        kept, outcome = import_file(csv_records(lines))
        outcomes[f] = outcome
        for n, r in kept:
            out[(f, n)] = r
    return out, outcomes


def number_text(x):
    if abs(x) < 1e15 and x == math.floor(x):
        return str(int(x))
    return repr(x)


def import_workbook_cells(rows):
    """rows: iterable of (file, sheet, row, col, text, number, date_style)."""
    cells = {}
    for f, sheet, r, c, text, number, ds in rows:
        cells[(f, sheet, r, c)] = (text, number, ds)
    first = {}
    for f, sheet, _, _ in cells:
        first[f] = min(first.get(f, sheet), sheet)
    grid = defaultdict(dict)
    for (f, sheet, r, c), v in cells.items():
        if sheet == first[f]:
            grid[(f, r)][c] = v
    per_file = defaultdict(list)
    for (f, r), row in grid.items():
        width = max(row)
        texts, nums, dates = [], [], []
        for c in range(1, width + 1):
            text, number, ds = row.get(c, (None, None, False))
            texts.append(text if text is not None else (number_text(number) if number is not None else None))
            nums.append(number if text is None else None)
            dates.append(bool(ds))
        per_file[f].append((r, texts, nums, dates))
    out, outcomes = {}, {}
    for f in first:
        kept, outcome = import_file(sorted(per_file[f], key=lambda x: x[0]))
        outcomes[f] = outcome
        for n, r in kept:
            out[(f, n)] = r
    return out, outcomes
