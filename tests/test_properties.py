"""Properties that must hold for any log, checked on generated logs, plus sketch accuracy,
distributed ranking against a sequential one, and plan shape."""

from __future__ import annotations

import datetime as dt
import io
import math
import random
import zipfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oeekit.functions.columns import plain_number
from oeekit.operators import downtime, kpis, selection
from oeekit.operators.cardinality import approx_distinct_by_line
from oeekit.operators.oee import oee_grain
from oeekit.operators.ordering import ranked_running_total
from oeekit.plans import tables
from oeekit.schema import LOG_SCHEMA
from oeekit.sources.workbooks import decode_xlsx

measure = st.one_of(st.none(), st.floats(min_value=0, max_value=2000, allow_nan=False), st.integers(0, 40000).map(float))
row = st.tuples(
    st.integers(0, 5),
    st.sampled_from(["L1", "L2", None]),
    st.sampled_from(["M1", "m1", "M1 ", None]),
    st.sampled_from(["O1", "O2"]),
    st.sampled_from(["P1", "P2", None]),
    measure,
    measure,
    measure,
)


def _log(spark, rows):
    base = dt.date(2026, 1, 1)
    data = [
        (i + 1, base + dt.timedelta(days=d), None, line, machine, "T", op, "E01", "Electrical", "B", "Maint", "x", dt_, prod, q, s, dt.datetime(2026, 2, 1))
        for i, (d, line, machine, op, prod, dt_, q, s) in enumerate(rows)
    ]
    return spark.createDataFrame(data, LOG_SCHEMA)


@settings(max_examples=15, deadline=None)
@given(st.lists(row, min_size=1, max_size=30))
def test_grain_laws(spark, rows):
    log = _log(spark, rows)
    grain = oee_grain(log).collect()
    # Brute-force sums per key, null keys left out, null measures as 0.
    sums = {}
    for d, line, machine, op, prod, down, q, s in rows:
        if None in (line, machine, prod):
            continue
        key = (d, line, machine, prod, op)
        a = sums.setdefault(key, [0.0, 0.0, 0.0, 0])
        a[0] += down or 0.0
        a[1] += q or 0.0
        a[2] += s or 0.0
        a[3] += 1 if (down or 0) > 0 else 0
    assert len(grain) == len(sums)
    for r in grain:
        for c in ("availability", "performance", "quality", "oee"):
            assert 0.0 <= r[c] <= 1.0
        assert math.isclose(r["availability_loss"] + r["performance_loss"] + r["quality_loss"] + 480 * r["oee"], 480.0, abs_tol=1e-9)
        key = ((r["day"] - dt.date(2026, 1, 1)).days, r["line"], r["machine"], r["product"], r["operator"])
        exp = sums[key]
        assert math.isclose(r["downtime"], exp[0], abs_tol=1e-6) and math.isclose(r["quantity"], exp[1], abs_tol=1e-6)
        assert r["incidents"] == exp[3]
    k = kpis.kpi_summary(log).collect()
    assert len(k) == 1 and 0 <= k[0]["sigma"] <= 6


def test_partitioning_does_not_change_results(spark, small_tables):
    log = spark.read.parquet(f"{small_tables}/production_log.parquet")
    a = kpis.kpi_summary(log.repartition(1)).collect()[0]
    b = kpis.kpi_summary(log.repartition(7, "record_id")).collect()[0]
    for c in a.asDict():
        assert math.isclose(a[c], b[c], rel_tol=1e-12, abs_tol=1e-9)
    p1 = downtime.downtime_pareto(log.repartition(1)).orderBy("rank").collect()
    p2 = downtime.downtime_pareto(log.repartition(9)).orderBy("rank").collect()
    assert [tuple(r)[:6] for r in p1] == [tuple(r)[:6] for r in p2]


def test_ranked_running_total_matches_sequential(spark):
    rnd = random.Random(7)
    data = [(f"k{i:04d}", float(rnd.choice([0, 0.5, 1, 2, 7, 30, 120]))) for i in range(900)]
    df = spark.createDataFrame(data, "key string, v double").repartition(5)
    ranked = ranked_running_total(df, [F.col("v").desc(), F.col("key").asc()], "v", "rank", "running", "total").collect()
    ordered = sorted(data, key=lambda x: (-x[1], x[0]))
    running, expected = 0.0, {}
    for i, (k, v) in enumerate(ordered, start=1):
        running += v
        expected[k] = (i, running)
    assert {r["key"]: (r["rank"], r["running"]) for r in ranked} == expected
    assert {r["total"] for r in ranked} == {sum(v for _, v in data)}


def test_approx_distinct_bounds(spark):
    rows = [("big", f"M{i}", f"O{i % 50}", "P1") for i in range(20000)] + [("small", f"M{i % 97}", None, "P1") for i in range(3000)]
    df = spark.createDataFrame(rows, "line string, machine string, operator string, product string")
    got = {r["line"]: r for r in approx_distinct_by_line(df).collect()}
    assert abs(got["big"]["machines"] - 20000) <= 0.05 * 20000
    assert (got["big"]["operators"], got["big"]["products"], got["big"]["rows"]) == (50, 1, 20000)
    assert (got["small"]["machines"], got["small"]["operators"]) == (97, 0)


def test_percentile_ranks(spark, small_tables):
    log = spark.read.parquet(f"{small_tables}/production_log.parquet")
    stops = {}
    for r in log.where("fault_code IS NOT NULL AND downtime > 0").select("fault_code", "downtime").collect():
        stops.setdefault(r[0], []).append(r[1])
    for r in downtime.downtime_percentiles_by_fault(log).collect():
        values = sorted(stops[r["fault_code"]])
        n = len(values)
        assert r["stops"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_filters_and_prune_columns(spark, small_tables):
    log = spark.read.parquet(f"{small_tables}/production_log.parquet")
    plan = _plan(selection.filter_period(log, "custom", start=dt.date(2025, 3, 1), end=dt.date(2025, 3, 31)))
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day,2025-03-01), LessThanOrEqual(day,2025-03-31)]" in plan
    plan = tables.oee_by_machine_table(spark, small_tables)._jdf.queryExecution().sparkPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read_columns = scan.split("FileScan parquet [", 1)[1].split("]", 1)[0]
    for unused in ("fault_description", "created_at", "record_id", "machine_type"):
        assert unused not in read_columns
    for name in ("oee_grain_table", "kpi_summary_table", "downtime_pareto_table", "machine_status_table", "ingest_csv_reports_table"):
        plan = _plan(getattr(tables, name)(spark, small_tables))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def _sheet_xml(cells):
    body = []
    for (r, c), (kind, value, style) in sorted(cells.items()):
        ref = f"{chr(64 + c)}{r}"
        if kind == "s":
            body.append(f'<c r="{ref}" t="s"><v>{value}</v></c>')
        else:
            body.append(f'<c r="{ref}" s="{style}"><v>{value}</v></c>')
    return '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData><row>' + "".join(body) + "</row></sheetData></worksheet>"


def test_xlsx_decoding():
    # A made-up two-sheet workbook: shared strings, a number, a date-formatted number.
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="Données" sheetId="1" r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>date_jour</t></si><si><t>quantite</t></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", _sheet_xml({(1, 1): ("s", 0, 0), (1, 2): ("s", 1, 0), (2, 1): ("n", 45667, 1), (2, 2): ("n", 1200.5, 0)}))
        z.writestr("xl/worksheets/sheet2.xml", _sheet_xml({(1, 1): ("s", 1, 0)}))
    cells = decode_xlsx("book.xlsx", buf.getvalue())
    assert ("book.xlsx", 0, "Données", 1, 1, "date_jour", None, False) in cells
    assert ("book.xlsx", 0, "Données", 2, 1, None, 45667.0, True) in cells
    assert ("book.xlsx", 0, "Données", 2, 2, None, 1200.5, False) in cells
    assert ("book.xlsx", 1, "Notes", 1, 1, "quantite", None, False) in cells
    assert decode_xlsx("broken.xlsx", b"not a zip") == []


def test_number_text_has_no_exponent_at_any_size(spark):
    values = {
        0.0: "0.0", 21.0: "21.0", 1.5e20: "150000000000000000000.0", -1.5e-19: "-0.00000000000000000015", 12345678.25: "12345678.25",
        1e7: "10000000.0", 0.00012: "0.00012", -2.5e300: "-25" + "0" * 299 + ".0", 3.25e-200: "0." + "0" * 199 + "325",
    }
    rows = spark.createDataFrame([(v,) for v in values], "value double").select("value", plain_number(F.col("value"))).collect()
    assert dict(map(tuple, rows)) == values
