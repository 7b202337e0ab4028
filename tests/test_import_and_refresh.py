"""Importing everything that waits into a log with rows, twice under one batch id."""

from __future__ import annotations

import datetime as dt
import uuid

from oeekit.operators.corrections import later_imports
from oeekit.plans.clean import build_clean_log
from oeekit.sources.tables import read_table


def test_cleaning_a_clean_log_changes_nothing(spark, odd_tables):
    run = uuid.uuid4().hex[:8]
    log, catalogue = (read_table(spark, odd_tables, n) for n in ("production_log", "fault_codes"))
    once = build_clean_log(spark, log, catalogue, f"clean_{run}", f"removed_{run}")
    twice = build_clean_log(spark, once, catalogue, f"clean2_{run}", f"removed2_{run}")
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    removed = spark.table(f"removed_{run}")
    assert removed.count() + once.count() == log.count()
    assert removed.join(once, removed.kept_record_id == once.record_id, "left_anti").isEmpty()
    assert later_imports(once).isEmpty()
