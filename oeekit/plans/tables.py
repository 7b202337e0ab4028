"""Entry points that run one analysis over a folder of Parquet tables.

Each function takes a SparkSession and a folder holding `production_log.parquet` (and,
where needed, `fault_codes.parquet`, `report_lines.parquet`, `workbook_cells.parquet`,
`manual_entries.parquet`) and returns the analysis as a DataFrame, with default plant
parameters. They are thin: the work lives in `oeekit.operators`.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from oeekit.config import DEFAULT_CONFIG
from oeekit.operators import (
    alerts,
    audit,
    breakdowns,
    changes,
    downtime,
    entries,
    kpis,
    oee,
    output,
    rankings,
    recurrence,
    reliability,
    selection,
    trends,
)
from oeekit.plans import ingest
from oeekit.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "production_log")


def _grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oee.oee_grain(_log(spark, tables_dir), DEFAULT_CONFIG)


def _catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fault_codes")


def _kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_summary(_log(spark, tables_dir), DEFAULT_CONFIG)


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.oee_by_day(_grain(spark, tables_dir))


# --- OEE and KPIs --------------------------------------------------------------------


def oee_grain_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OEE and its losses per day, line, machine, product and operator."""
    return _grain(spark, tables_dir)


def kpi_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline KPI record of the whole log."""
    return _kpis(spark, tables_dir)


def kpi_by_month_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline KPIs of each calendar month."""
    return kpis.kpi_by_month(_log(spark, tables_dir))


def kpi_by_machine_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline KPIs of each machine, against its own calendar."""
    return kpis.kpi_by_machine(_log(spark, tables_dir))


def kpi_by_line_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline KPIs of each production line."""
    return kpis.kpi_by_line(_log(spark, tables_dir))


def loss_waterfall_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned time split into the three mean losses and the useful time left."""
    return kpis.loss_waterfall(_kpis(spark, tables_dir))


def oee_target_gap_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of overall OEE from the 80 % target, with its band."""
    return kpis.oee_target_gap(_kpis(spark, tables_dir))


def six_sigma_by_product_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DPMO and sigma level per product."""
    return kpis.six_sigma_by_product(_log(spark, tables_dir))


def period_report_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both tables of the period report to a new folder and return its header table:
    period, days and eight KPIs."""
    from oeekit.plans.report import write_period_report
    from oeekit.plans.scratch import new_scratch_folder

    return write_period_report(_log(spark, tables_dir), new_scratch_folder(spark, "period-report"))[0]


def period_report_daily_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily table of the period report with a colour band."""
    return breakdowns.period_report_daily(_grain(spark, tables_dir))


# --- Rollups of the grain --------------------------------------------------------------


def oee_by_day_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily series of mean OEE factors."""
    return _daily(spark, tables_dir)


def oee_by_machine_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean OEE and factors per machine."""
    return breakdowns.oee_by_machine(_grain(spark, tables_dir))


def oee_by_product_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean OEE per product with the floor flag."""
    return breakdowns.oee_by_product(_grain(spark, tables_dir))


def oee_by_operator_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean OEE per operator with the floor flag."""
    return breakdowns.oee_by_operator(_grain(spark, tables_dir))


def operator_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per operator, the four mean ratios in percent (long form)."""
    return breakdowns.operator_profile(_grain(spark, tables_dir))


def oee_machine_week_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine x ISO week matrix of mean OEE (long form)."""
    return breakdowns.oee_machine_week(_grain(spark, tables_dir))


def oee_product_day_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product x day matrix of mean OEE (long form)."""
    return breakdowns.oee_product_day(_grain(spark, tables_dir))


def oee_by_line_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean OEE and factors per line with its number of machines."""
    return breakdowns.oee_by_line(_grain(spark, tables_dir))


def operator_product_oee_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator x product matrix of mean OEE (long form)."""
    return breakdowns.operator_product_oee(_grain(spark, tables_dir))


def oee_machine_day_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine x day matrix of the four mean ratios (long form)."""
    return breakdowns.oee_machine_day(_grain(spark, tables_dir))


def best_machines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three machines with the highest mean OEE."""
    return rankings.best_machines(_grain(spark, tables_dir))


def worst_machines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three machines with the lowest mean OEE, ranked in the full ranking."""
    return rankings.worst_machines(_grain(spark, tables_dir))


def machine_day_alerts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine-days breaking the OEE floor, availability floor or downtime ceiling."""
    return alerts.machine_day_alerts(_grain(spark, tables_dir))


# --- Downtime, output, reliability -------------------------------------------------------


def downtime_by_category_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downtime and share per fault category."""
    return downtime.downtime_by_category(_log(spark, tables_dir))


def downtime_by_department_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downtime per responsible department."""
    return downtime.downtime_by_department(_log(spark, tables_dir))


def downtime_by_day_category_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downtime per day and fault category."""
    return downtime.downtime_by_day_category(_log(spark, tables_dir))


def downtime_by_machine_type_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downtime, stops and machines per machine type."""
    return downtime.downtime_by_machine_type(_log(spark, tables_dir))


def downtime_by_week_category_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downtime per ISO year, week and fault category."""
    return downtime.downtime_by_week_category(_log(spark, tables_dir))


def downtime_breach_days_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose downtime over all machines exceeds the ceiling."""
    return downtime.downtime_breach_days(_log(spark, tables_dir))


def downtime_pareto_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pareto of stoppage causes with cumulative share."""
    return downtime.downtime_pareto(_log(spark, tables_dir))


def downtime_pareto_by_machine_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine Pareto of fault codes."""
    return downtime.downtime_pareto_by_machine(_log(spark, tables_dir))


def top_faults_per_machine_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each machine's three fault codes with the most downtime."""
    return downtime.top_faults_per_machine(_log(spark, tables_dir))


def downtime_percentiles_by_fault_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate stop-length percentiles per fault code."""
    return downtime.downtime_percentiles_by_fault(_log(spark, tables_dir))


def stoppage_streaks_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive stopped days per machine."""
    return downtime.stoppage_streaks(_log(spark, tables_dir))


def output_by_day_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units, scrap, good units and scrap rate against capacity."""
    return output.output_by_day(_log(spark, tables_dir))


def output_by_day_line_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per day and line."""
    return output.output_by_day_line(_log(spark, tables_dir))


def scrap_by_day_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily scrap rate against the ceiling."""
    return output.scrap_by_day(_log(spark, tables_dir))


def scrap_by_product_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrap rate per product against the ceiling."""
    return output.scrap_by_product(_log(spark, tables_dir))


def scrap_by_machine_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrap rate per machine against the ceiling."""
    return output.scrap_by_machine(_log(spark, tables_dir))


def machine_reliability_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures, MTBF, MTTR and availability per machine that stopped."""
    return reliability.machine_reliability(_log(spark, tables_dir))


def machine_status_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each machine's status on the log's last day."""
    return reliability.machine_status(_log(spark, tables_dir))


def approx_distinct_by_line_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct machines, operators and products per line."""
    from oeekit.operators.cardinality import approx_distinct_by_line

    return approx_distinct_by_line(_log(spark, tables_dir))


# --- Alerts, trends, comparisons -------------------------------------------------------------


def threshold_alerts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant alerts over the KPI record of the whole log."""
    log = _log(spark, tables_dir)
    return alerts.threshold_alerts(kpis.kpi_summary(log), log)


def alert_status_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert badge: CRIT and WARN counts."""
    log = _log(spark, tables_dir)
    return alerts.alert_status(alerts.threshold_alerts(kpis.kpi_summary(log), log))


def oee_moving_average_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OEE with its seven-row moving average."""
    return trends.oee_moving_average(_daily(spark, tables_dir))


def oee_trend_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of daily OEE."""
    return trends.oee_trend(_daily(spark, tables_dir))


def oee_forecast_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day forecast from the trend of daily OEE."""
    return trends.oee_forecast(trends.oee_trend(_daily(spark, tables_dir)))


def machine_oee_trend_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares OEE trend per machine."""
    return trends.machine_oee_trend(_grain(spark, tables_dir))


def _last_month(spark: SparkSession, tables_dir: str) -> tuple[dt.date, dt.date]:
    # A chosen period for the comparison views: the log's last 30 days.
    bounds = selection.period_bounds(_log(spark, tables_dir), "all")
    end = bounds[1] or dt.date.today()
    return end - dt.timedelta(days=29), end


def compare_periods_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four mean ratios of the log's last 30 days against the days before."""
    start, end = _last_month(spark, tables_dir)
    return alerts.compare_periods(_log(spark, tables_dir), start, end)


def forecast_backtest_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors that the seven-day forecast would have had on every past day."""
    return trends.forecast_backtest(_daily(spark, tables_dir))


def oee_by_shift_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean OEE and factors per shift."""
    return changes.oee_by_shift(_log(spark, tables_dir), read_table(spark, tables_dir, "log_shifts"))


def oee_restatements_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far late rows have moved each day's OEE."""
    return changes.oee_restatements(_log(spark, tables_dir))


def oee_change_drivers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The machines behind the change of OEE in the log's last 30 days."""
    start, end = _last_month(spark, tables_dir)
    return changes.oee_change_drivers(_log(spark, tables_dir), start, end)


def recurring_faults_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each machine's faults return within a week."""
    return recurrence.recurring_faults(_log(spark, tables_dir))


def previous_period_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the comparison period before the log's last 30 days."""
    start, end = _last_month(spark, tables_dir)
    return selection.previous_period(_log(spark, tables_dir), start, end)


# --- Selection and browsing ----------------------------------------------------------------------


def log_extent_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and date range of the log."""
    return selection.log_extent(_log(spark, tables_dir))


def filter_period_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the log's last seven days."""
    return selection.filter_period(_log(spark, tables_dir), "last_7_days")


def filter_dimensions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows on the line and product of the first stored row (a sample choice)."""
    # The lines and products of the first log row stand for a user's choice.
    log = _log(spark, tables_dir)
    first = log.orderBy("record_id").select("line", "product").first()
    lines = [first["line"]] if first and first["line"] is not None else []
    products = [first["product"]] if first and first["product"] is not None else []
    return selection.filter_dimensions(log, lines=lines, products=products)


def facet_values_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cascading choice lists for the filters over the whole log."""
    return selection.facet_values(_log(spark, tables_dir))


def search_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows where any field matches 'électrique' or 'capteur', ignoring case."""
    return selection.search_log(_log(spark, tables_dir), "électrique|capteur")


def browse_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole log, newest day first."""
    return selection.browse_log(_log(spark, tables_dir))


# --- Audits -----------------------------------------------------------------------------------


def log_quality_checks_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking the write rules, one row per rule broken."""
    return audit.log_quality_checks(_log(spark, tables_dir), _catalogue(spark, tables_dir))


def duplicate_log_rows_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of re-imported copies."""
    return audit.duplicate_log_rows(_log(spark, tables_dir))


def fault_code_corrections_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault codes that miss the catalogue only by case or padding."""
    return audit.fault_code_corrections(_log(spark, tables_dir), _catalogue(spark, tables_dir))


def duplicate_report_files_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded report files that repeat another file's content under a new name."""
    return audit.duplicate_report_files(read_table(spark, tables_dir, "report_lines"))


def late_rows_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored more than two days after their production day."""
    return audit.late_rows(_log(spark, tables_dir))


def enrich_log_faults_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault details of log rows completed from the catalogue."""
    return entries.enrich_log_faults(_log(spark, tables_dir), _catalogue(spark, tables_dir))


def clean_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A clean copy of the log, stored as a new table with the removed rows beside it."""
    from oeekit.plans.clean import build_clean_log

    return build_clean_log(
        spark, _log(spark, tables_dir), _catalogue(spark, tables_dir), _new_table("clean_log"), _new_table("removed")
    )


# --- Imports ----------------------------------------------------------------------------------


def _new_table(kind: str) -> str:
    return f"{kind}_{uuid.uuid4().hex[:12]}"


def _stored(spark: SparkSession, result: ingest.ImportResult) -> DataFrame:
    ingest.store_import(spark, result, _new_table("log"), _new_table("outcomes"), "all")
    return result.rows


def ingest_csv_reports_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import every uploaded CSV report into a new log and return the cleaned rows."""
    return _stored(spark, ingest.import_csv_reports(read_table(spark, tables_dir, "report_lines")))


def ingest_workbooks_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import every uploaded workbook's first sheet into a new log and return the cleaned rows."""
    return _stored(spark, ingest.import_workbooks(read_table(spark, tables_dir, "workbook_cells")))


def import_outcomes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One import verdict per uploaded file."""
    return ingest.all_import_outcomes(
        read_table(spark, tables_dir, "report_lines"), read_table(spark, tables_dir, "workbook_cells")
    )


def append_manual_entries_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the hand-keyed entries that can be stored to a new log, keep the rejects beside
    it, and return the entries as completed from the catalogue."""
    entered, catalogue = read_table(spark, tables_dir, "manual_entries"), _catalogue(spark, tables_dir)
    ingest.store_entries(spark, entered, catalogue, _new_table("log"), _new_table("rejects"), "all")
    return ingest.check_entries(entered, catalogue).accepted


def manual_entry_rejects_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-keyed entries that cannot be stored, with the first rule broken."""
    return ingest.check_entries(
        read_table(spark, tables_dir, "manual_entries"), _catalogue(spark, tables_dir)
    ).rejects


# --- Streams -----------------------------------------------------------------------------------
# Each runs its streaming job over the table as it stands (available-now trigger) into a
# fresh folder under the session's checkpoint root, then returns the kept result.


def _stream_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    from oeekit.streaming.sources import stream_table, table_schema

    return stream_table(spark, tables_dir, name, table_schema(spark, tables_dir, name))


def refresh_oee_stream_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The OEE grain as kept by its stream over the log."""
    from oeekit.plans.scratch import new_scratch_folder
    from oeekit.streaming.refresh import current_grain, start_grain_refresh

    state = new_scratch_folder(spark, "grain-stream")
    start_grain_refresh(_stream_of(spark, tables_dir, "production_log"), state).awaitTermination()
    return current_grain(spark, state)


def stream_kpi_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI record as kept by its stream over the log."""
    from oeekit.plans.scratch import new_scratch_folder
    from oeekit.streaming.refresh import current_kpis, start_grain_refresh

    state = new_scratch_folder(spark, "kpi-stream")
    start_grain_refresh(_stream_of(spark, tables_dir, "production_log"), state).awaitTermination()
    return current_kpis(spark, state)


def stream_downtime_breaches_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The breach days as kept by their stream over the log."""
    from oeekit.plans.scratch import new_scratch_folder
    from oeekit.streaming.refresh import current_breach_days, start_breach_refresh

    state = new_scratch_folder(spark, "breach-stream")
    start_breach_refresh(_stream_of(spark, tables_dir, "production_log"), state).awaitTermination()
    return current_breach_days(spark, state)


def stream_report_ingest_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the CSV reports into a new log as a stream and return their cleaned rows."""
    from oeekit.plans.scratch import new_scratch_folder
    from oeekit.streaming.ingest import ingested, start_report_ingest

    out = new_scratch_folder(spark, "report-stream")
    start_report_ingest(_stream_of(spark, tables_dir, "report_lines"), out, _new_table("log")).awaitTermination()
    rows = ingested(spark, out, "rows")
    return rows if rows is not None else spark.createDataFrame([], _REPORT_ROW_SCHEMA)


def stream_entry_ingest_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the hand-keyed entries in a new log as a stream and return them as completed."""
    from oeekit.plans.scratch import new_scratch_folder
    from oeekit.streaming.ingest import ingested, start_entry_ingest

    out = new_scratch_folder(spark, "entry-stream")
    catalogue = _catalogue(spark, tables_dir)
    start_entry_ingest(_stream_of(spark, tables_dir, "manual_entries"), catalogue, out, _new_table("log")).awaitTermination()
    rows = ingested(spark, out, "accepted")
    return rows if rows is not None else spark.createDataFrame([], _ACCEPTED_ENTRY_SCHEMA)


# Shapes of the streaming ingest results when nothing has arrived yet.
_REPORT_ROW_SCHEMA = (
    "file string, line_no int, day date, week int, line string, machine string, machine_type string, "
    "operator string, fault_code string, fault_category string, iso_category string, department string, "
    "fault_description string, downtime double, quantity double, scrap double"
)
_ACCEPTED_ENTRY_SCHEMA = (
    "entry_id bigint, day date, week int, line string, machine string, machine_type string, operator string, "
    "product string, fault_code string, fault_category string, iso_category string, department string, "
    "fault_description string, downtime double, quantity double, scrap double"
)


# --- Dashboard, export and report ---------------------------------------------------------------


def dashboard_refresh_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dashboard table for the whole log, as (table, row JSON)."""
    from oeekit.plans.dashboard import dashboard_payload, dashboard_tables

    return dashboard_payload(dashboard_tables(_log(spark, tables_dir)))


def export_log_csv_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the whole log to one CSV file in a fresh folder under the checkpoint root
    and return the rows as read back from it."""
    from oeekit.plans.scratch import new_scratch_folder
    from oeekit.sinks.store import export_log_csv

    return export_log_csv(_log(spark, tables_dir), new_scratch_folder(spark, "export"))
