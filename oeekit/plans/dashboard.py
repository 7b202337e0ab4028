"""The dashboard refresh: everything the OEE dashboard shows after a filter change.

The selection (period and dimensions) is one filtered scan of the log, with the period
pushed into the Parquet reader. The grain key groups of the selection, the one large
shuffle, are computed once and written as Parquet to the shared checkpoint folder; every
KPI, alert, ranking and trend table then reads the columns it needs from there instead
of the log. Breakdowns that need raw rows (downtime by category, output, Pareto) read the
selection directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oeekit.config import DEFAULT_CONFIG, OeeConfig
from oeekit.operators import alerts, breakdowns, downtime, output, rankings, reliability, trends
from oeekit.operators.kpis import KPI_COLUMNS, kpis_from_groups, loss_waterfall, oee_target_gap
from oeekit.operators.oee import GRAIN_COLUMNS, grain_with_flag
from oeekit.operators.selection import dimension_condition, in_period, period_bounds
from oeekit.plans.scratch import materialize


def dashboard_tables(
    log: DataFrame,
    cfg: OeeConfig = DEFAULT_CONFIG,
    preset: str = "all",
    today: dt.date | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    lines: list[str] | None = None,
    machines: list[str] | None = None,
    operators: list[str] | None = None,
    products: list[str] | None = None,
) -> dict[str, DataFrame]:
    """Every dashboard table for one selection, by name."""
    lo, hi = period_bounds(log, preset, today, start, end)
    dims = F.coalesce(dimension_condition(lines, machines, operators, products), F.lit(False))
    selection = log.where(in_period(lo, hi) & dims)
    groups = materialize(grain_with_flag(selection, cfg), "dashboard-groups")
    grain = groups.where("in_grain").select(*GRAIN_COLUMNS)
    kpis = kpis_from_groups(groups, [], cfg).select(*KPI_COLUMNS)
    daily = breakdowns.oee_by_day(grain)
    trend = trends.oee_trend(daily)
    alert_rows = alerts.threshold_alerts(kpis, selection, cfg)
    tables = {
        "kpi_summary": kpis,
        "loss_waterfall": loss_waterfall(kpis, cfg),
        "oee_target_gap": oee_target_gap(kpis, cfg),
        "threshold_alerts": alert_rows,
        "alert_status": alerts.alert_status(alert_rows),
        "oee_by_day": daily,
        "oee_moving_average": trends.oee_moving_average(daily),
        "oee_trend": trend,
        "oee_forecast": trends.oee_forecast(trend),
        "oee_by_machine": breakdowns.oee_by_machine(grain),
        "best_machines": rankings.best_machines(grain),
        "worst_machines": rankings.worst_machines(grain),
        "machine_status": reliability.machine_status_from_groups(groups, groups.select(F.max("day")).scalar()),
        "oee_by_product": breakdowns.oee_by_product(grain, cfg),
        "oee_by_operator": breakdowns.oee_by_operator(grain, cfg),
        "operator_profile": breakdowns.operator_profile(grain),
        "oee_machine_week": breakdowns.oee_machine_week(grain),
        "oee_product_day": breakdowns.oee_product_day(grain),
        "downtime_by_category": downtime.downtime_by_category(selection),
        "downtime_by_department": downtime.downtime_by_department(selection),
        "downtime_by_day_category": downtime.downtime_by_day_category(selection),
        "downtime_pareto": downtime.downtime_pareto(selection),
        "output_by_day": output.output_by_day(selection, cfg),
        "output_by_day_line": output.output_by_day_line(selection),
        "scrap_by_day": output.scrap_by_day(selection, cfg),
        "scrap_by_product": output.scrap_by_product(selection, cfg),
        "machine_reliability": reliability.machine_reliability(selection, cfg),
    }
    if lo is not None and hi is not None:
        # The chosen dimensions hold for the current period; the one before is the whole plant's.
        compared = log.where(dims | ~in_period(lo, hi))
        tables["compare_periods"] = alerts.compare_periods(compared, lo, hi, cfg=cfg)
    return tables


def dashboard_payload(tables: dict[str, DataFrame]) -> DataFrame:
    """All dashboard tables as one DataFrame of (table, row) with each row as JSON, the
    shape a web front end fetches in one request."""
    parts = [df.select(F.lit(name).alias("table"), F.to_json(F.struct(*df.columns)).alias("row")) for name, df in tables.items()]
    payload = parts[0]
    for part in parts[1:]:
        payload = payload.unionByName(part)
    return payload
