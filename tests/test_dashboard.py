"""The dashboard refresh gives the same tables as the standalone analyses of the same
selection, and its payload holds every row of every table."""

from __future__ import annotations

import datetime as dt
import math

from oeekit.operators import downtime, kpis, reliability
from oeekit.operators.selection import filter_dimensions, filter_period
from oeekit.plans.dashboard import dashboard_payload, dashboard_tables
from oeekit.sources.tables import read_table


def _rows(df):
    # Floats compared to 10 significant digits: sums of sums add in another order.
    return sorted((tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_dashboard_matches_standalone_analyses(spark, small_tables):
    log = read_table(spark, small_tables, "production_log")
    lines = [r["line"] for r in log.where("line IS NOT NULL").select("line").distinct().orderBy("line").limit(2).collect()]
    start, end = dt.date(2025, 6, 1), dt.date(2025, 9, 30)
    tables = dashboard_tables(log, preset="custom", start=start, end=end, lines=lines)
    selection = filter_dimensions(filter_period(log, "custom", start=start, end=end), lines=lines)
    assert _rows(tables["kpi_summary"]) == _rows(kpis.kpi_summary(selection))
    assert _rows(tables["machine_status"]) == _rows(reliability.machine_status(selection))
    assert _rows(tables["downtime_pareto"]) == _rows(downtime.downtime_pareto(selection))
    payload = dashboard_payload(tables)
    counts = {r["table"]: r["count"] for r in payload.groupBy("table").count().collect()}
    for name, df in tables.items():
        assert counts.get(name, 0) == df.count(), name
    k = tables["kpi_summary"].collect()[0]
    assert math.isclose(k["oee"] * 480 + k["availability_loss"] + k["performance_loss"] + k["quality_loss"], 480.0, rel_tol=1e-9)
