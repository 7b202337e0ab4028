"""A nine-row log with values worked out from the OEE formulas, and edge cases.

The log, codes and names are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from oeekit.operators import breakdowns, downtime, kpis, output, rankings, reliability, selection, trends
from oeekit.operators.oee import oee_grain
from oeekit.schema import LOG_SCHEMA

# Made-up catalogue: code -> (category, description, iso class, department).
CATALOGUE = {
    "E01": ("Electrical", "Sensor fault", "Breakdown", "Maintenance"),
    "M02": ("Mechanical", "Motor overload", "Breakdown", "Maintenance"),
    "P03": ("Process", "Thermal problem", "Process", "Production"),
    "R04": ("Adjustment", "Tool adjustment", "Setup", "Production"),
    "A05": ("Supply", "Material shortage", "Material", "Logistics"),
}

# record_id, day, line, machine, operator, product, fault_code, downtime, quantity, scrap
GOLDEN = [
    (1, "2026-01-05", "L1", "M1", "O1", "P1", "E01", 45, 12500, 150),
    (2, "2026-01-05", "L1", "M1", "O1", "P1", "R04", 15, 6000, 50),
    (3, "2026-01-05", "L2", "M2", "O2", "P2", "P03", 30, 8200, 98),
    (4, "2026-01-06", "L1", "M1", "O1", "P1", "E01", 0, 30000, 0),
    (5, "2026-01-06", "L2", "M2", "O2", "P2", "M02", 500, 0, 0),
    (6, "2026-01-06", "L3", "M3", "O1", "P2", "P03", 0, 24000, 240),
    (7, "2026-01-09", "L1", "M1", "O1", "P1", "A05", 30, 10000, 1000),
    (8, "2026-01-12", "L1", "M1", "O2", "P2", "R04", 59, 20000, 900),
    (9, "2026-01-12", "L2", "M2", "O1", "P1", "E01", 60, 18000, 360),
]


def make_log(spark, rows=GOLDEN):
    out = []
    for rid, day, line, machine, operator, product, code, d, q, s in rows:
        d0 = dt.date.fromisoformat(day)
        cat, desc, iso, dept = CATALOGUE[code]
        out.append(
            (rid, d0, d0.isocalendar()[1], line, machine, "T1", operator, code, cat, iso, dept, desc,
             float(d), product, float(q), float(s), dt.datetime(2026, 1, 13, 8, 0))
        )
    return spark.createDataFrame(out, LOG_SCHEMA)


def by(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def close(a, b, tol=1e-6):
    return abs(a - b) <= tol


@pytest.fixture(scope="module")
def log(spark):
    return make_log(spark)


def test_grain(log):
    got = {(r["day"].isoformat(), r["machine"]): r for r in oee_grain(log).collect()}
    expected = {
        ("2026-01-05", "M1"): (420, 0.875, 0.880952, 0.989189, 0.7625),
        ("2026-01-05", "M2"): (450, 0.9375, 0.364444, 0.988049, 0.337583),
        ("2026-01-06", "M1"): (480, 1, 1, 1, 1),
        ("2026-01-06", "M2"): (0, 0, 0, 1, 0),
        ("2026-01-06", "M3"): (480, 1, 1, 0.99, 0.99),
        ("2026-01-09", "M1"): (450, 0.9375, 0.444444, 0.9, 0.375),
        ("2026-01-12", "M1"): (421, 0.877083, 0.950119, 0.955, 0.795833),
        ("2026-01-12", "M2"): (420, 0.875, 0.857143, 0.98, 0.735),
    }
    assert set(got) == set(expected)
    for key, values in expected.items():
        r = got[key]
        actual = (r["run_time"], r["availability"], r["performance"], r["quality"], r["oee"])
        assert all(close(a, e) for a, e in zip(actual, values)), (key, actual, values)
        # The three losses and T x OEE add up to T.
        total = r["availability_loss"] + r["performance_loss"] + r["quality_loss"] + 480 * r["oee"]
        assert close(total, 480.0, 1e-9)


def test_daily_series_and_moving_average(log):
    daily = breakdowns.oee_by_day(oee_grain(log))
    ma = by(trends.oee_moving_average(daily), "day", "oee", "moving_avg")
    expected = [(0.550042, 0.550042), (0.663333, 0.606688), (0.375, 0.529458), (0.765417, 0.588448)]
    for (day, got), exp in zip(sorted(ma.items()), expected):
        assert close(got[0], exp[0]) and close(got[1], exp[1]), (day, got, exp)
    out = by(output.output_by_day(log), "day", "quantity", "scrap", "scrap_pct")
    assert [tuple(round(x, 6) for x in v) for _, v in sorted(out.items())] == [
        (26700, 298, 1.116105), (54000, 240, 0.444444), (10000, 1000, 10.0), (38000, 1260, 3.315789)
    ]


def test_kpis(log):
    k = kpis.kpi_summary(log).collect()[0]
    expected = {
        "oee": 0.624490, "availability": 0.812760, "performance": 0.687138, "quality": 0.975280,
        "total_quantity": 128700, "total_scrap": 2798, "total_downtime": 739, "incidents": 7, "days": 4,
        "scrap_pct": 2.174048, "mtbf": 168.714286, "mttr": 105.571429, "failures_per_day": 1.75,
        "good_per_hour": 6396.375953, "dpmo": 21740.481740, "sigma": 3.521836,
    }
    for name, value in expected.items():
        assert close(k[name], value), (name, k[name], value)
    steps = [r["minutes"] for r in kpis.loss_waterfall(kpis.kpi_summary(log)).orderBy("step").collect()]
    assert all(close(a, b) for a, b in zip(steps, [480, -89.875, -83.375, -6.995, 299.755]))
    assert close(sum(steps[:4]), steps[4], 1e-9)


def test_rollups_and_rankings(log):
    grain = oee_grain(log)
    machines = by(breakdowns.oee_by_machine(grain), "machine", "oee")
    assert close(machines["M3"][0], 0.99) and close(machines["M1"][0], 0.733333) and close(machines["M2"][0], 0.357528)
    assert [r["machine"] for r in rankings.best_machines(grain).orderBy("rank").collect()] == ["M3", "M1", "M2"]
    worst = rankings.worst_machines(grain, k=2).orderBy("rank").collect()
    assert [(r["rank"], r["machine"], r["below_floor"]) for r in worst] == [(2, "M1", False), (3, "M2", True)]
    products = by(breakdowns.oee_by_product(grain), "product", "oee")
    assert close(products["P1"][0], 0.718125) and close(products["P2"][0], 0.530854)
    ops = by(breakdowns.oee_by_operator(grain), "operator", "oee")
    assert close(ops["O1"][0], 0.7725) and close(ops["O2"][0], 0.377806)
    weeks = {(r["machine"], r["week"]): r["oee"] for r in breakdowns.oee_machine_week(grain).collect()}
    assert set(weeks) == {("M1", 2), ("M2", 2), ("M3", 2), ("M1", 3), ("M2", 3)}
    assert close(weeks[("M1", 2)], 0.7125) and close(weeks[("M2", 2)], 0.168792) and close(weeks[("M2", 3)], 0.735)


def test_scrap_reliability_pareto(log):
    scrap = by(output.scrap_by_product(log), "product", "scrap_pct")
    assert close(scrap["P1"][0], 2.039216) and close(scrap["P2"][0], 2.371648)
    rel = by(reliability.machine_reliability(log), "machine", "failures", "mtbf", "mttr", "availability_pct")
    assert set(rel) == {"M1", "M2"}
    assert rel["M2"][0] == 3 and all(close(a, b) for a, b in zip(rel["M2"][1:], (443.333333, 196.666667, 69.270833)))
    assert rel["M1"][0] == 4 and all(close(a, b) for a, b in zip(rel["M1"][1:], (442.75, 37.25, 92.239583)))
    pareto = [(r["fault_code"], r["downtime"], r["occurrences"], r["cumulative_pct"]) for r in downtime.downtime_pareto(log).orderBy("rank").collect()]
    expected = [("M02", 500, 1, 67.658999), ("E01", 105, 3, 81.867388), ("R04", 74, 2, 91.880920), ("A05", 30, 1, 95.940460), ("P03", 30, 2, 100.0)]
    for g, e in zip(pareto, expected):
        assert g[:3] == e[:3] and close(g[3], e[3])
    assert by(downtime.downtime_by_category(log), "fault_category", "downtime") == {
        "Mechanical": (500.0,), "Electrical": (105.0,), "Adjustment": (74.0,), "Process": (30.0,), "Supply": (30.0,)
    }
    assert by(downtime.downtime_by_department(log), "department", "downtime") == {
        "Logistics": (30.0,), "Production": (104.0,), "Maintenance": (605.0,)
    }


def _edge_log(spark, rows):
    return make_log(spark, [(i + 1,) + r for i, r in enumerate(rows)])


def test_search_folds_case(spark):
    rows = [(1, dt.date(2026, 1, 5), 2, "L1", "M1", "T1", "O1", "E01", "Électrique", "Breakdown", "Maintenance", None, 0.0, "P1", 12500.0, 0.0, dt.datetime(2026, 1, 5, 8))]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    assert selection.search_log(log, "électrique").count() == 1
    assert selection.search_log(log, "12500\\.0").count() == 1
    assert selection.search_log(log, "2026-01-05 08:00:00").count() == 1
    assert selection.search_log(log, "None").count() == 0
    assert selection.search_log(log, "").count() == 1


def test_wide_matrices(log):
    grain = oee_grain(log)
    wide_weeks = {r["machine"]: r for r in breakdowns.oee_machine_week(grain, wide_form=True).collect()}
    assert close(wide_weeks["M1"]["W02"], 0.7125) and wide_weeks["M3"]["W03"] is None
    with_year = {(r["machine"], r["iso_year"], r["week"]) for r in breakdowns.oee_machine_week(grain, with_year=True).collect()}
    assert ("M1", 2026, 2) in with_year
    days = breakdowns.oee_product_day(grain, wide_form=True)
    assert days.columns[0] == "product" and "2026-01-09" in days.columns


def test_facet_cascade(log):
    facets = selection.facet_values(log, lines=["L1"], machines=["M1"])
    got = {(r["facet"], r["value"]): r["rank"] for r in facets.collect()}
    assert got == {
        ("line", "L1"): 1, ("line", "L2"): 2, ("line", "L3"): 3,
        ("machine", "M1"): 1,
        ("operator", "O1"): 1, ("operator", "O2"): 2,
        ("product", "P1"): 1, ("product", "P2"): 2,
    }
    only_o2 = selection.facet_values(log, lines=["L1"], machines=["M1"], operators=["O2"])
    assert {r["value"] for r in only_o2.where("facet = 'product'").collect()} == {"P2"}
    assert selection.facet_values(log, lines=[]).where("facet <> 'line'").count() == 0
