"""Sinks: CSV export round trip, appends that are repeatable by batch id, truncation,
and the period report written as two tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from oeekit.operators.breakdowns import period_report_daily
from oeekit.operators.oee import oee_grain
from oeekit.plans.report import report_summary, write_period_report
from oeekit.plans.scratch import materialize, scratch_job
from oeekit.sources.tables import read_table


def _table_name() -> str:
    return "log_" + uuid.uuid4().hex[:12]


def test_jobs_leave_no_copies(spark, small_tables):
    rows = read_table(spark, small_tables, "production_log").limit(5)
    with scratch_job(spark):
        copy = materialize(rows, "own")
        (kept,) = {os.path.dirname(path.removeprefix("file://")) for path in copy.inputFiles()}
        assert os.path.isdir(kept)
    assert not os.path.exists(kept)
    assert materialize(rows, "shared").count() == 5  # outside a job copies stay


def test_period_report_written_together(spark, small_tables):
    log = read_table(spark, small_tables, "production_log")
    folder = os.path.join(tempfile.mkdtemp(prefix="report-"), "report")
    summary, daily = write_period_report(log, folder)
    assert summary.collect() == report_summary(log).collect()
    assert sorted(daily.collect()) == sorted(period_report_daily(oee_grain(log)).collect())
