"""Streams fed in several appends, restarted between them, end equal to the batch
analyses over all rows; back-dated and repeated rows included."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from oeekit.operators.downtime import downtime_breach_days
from oeekit.operators.kpis import kpi_summary
from oeekit.operators.oee import oee_grain
from oeekit.sources.tables import read_table
from oeekit.streaming.refresh import (
    current_breach_days,
    current_grain,
    current_kpis,
    start_breach_refresh,
    start_grain_refresh,
)
from oeekit.streaming.sources import stream_folder


def _rows(df):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def _feed_in_parts(df, order_col, folder, parts):
    """Write `df` into `folder` as `parts` files in `order_col` order, yielding after each."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)
        yield p


def test_grain_and_kpis_follow_appends_and_restarts(spark, small_tables):
    log = read_table(spark, small_tables, "production_log")
    # Rows arrive in storage order, so back-dated rows land in groups already seen.
    source = tempfile.mkdtemp(prefix="log-stream-")
    state = tempfile.mkdtemp(prefix="grain-state-")
    for _ in _feed_in_parts(log, "record_id", os.path.join(source, "log"), 3):
        stream = stream_folder(spark, os.path.join(source, "log"), log.schema)
        start_grain_refresh(stream, state).awaitTermination()
    assert _rows(current_grain(spark, state)) == _rows(oee_grain(log))
    assert _rows(current_kpis(spark, state)) == _rows(kpi_summary(log))


def test_bounded_state_forgets_storage_days_but_no_row(spark, small_tables):
    log = read_table(spark, small_tables, "production_log").where("created_at IS NOT NULL")
    source = os.path.join(tempfile.mkdtemp(prefix="log-stream-"), "log")
    grain, days = tempfile.mkdtemp(prefix="grain-state-"), tempfile.mkdtemp(prefix="day-state-")
    held = []
    for _ in _feed_in_parts(log, "created_at", source, 3):
        stream = start_grain_refresh(stream_folder(spark, source, log.schema), grain, stored_within="1 day")
        stream.awaitTermination()
        held.append(stream.lastProgress["stateOperators"][0]["numRowsTotal"])
        start_breach_refresh(stream_folder(spark, source, log.schema), days, stored_within="1 day").awaitTermination()
    assert _rows(current_grain(spark, grain)) == _rows(oee_grain(log))
    assert _rows(current_breach_days(spark, days)) == _rows(downtime_breach_days(log))
    assert max(held) < oee_grain(log).count() / 10


def test_replayed_input_counts_as_new_rows(spark, small_tables):
    # The same rows stored twice (a re-import) are counted twice, as in the batch grain.
    log = read_table(spark, small_tables, "production_log").limit(200)
    source = os.path.join(tempfile.mkdtemp(prefix="log-stream-"), "log")
    state = tempfile.mkdtemp(prefix="grain-state-")
    log.coalesce(1).write.parquet(source)
    start_grain_refresh(stream_folder(spark, source, log.schema), state).awaitTermination()
    log.coalesce(1).write.mode("append").parquet(source)
    start_grain_refresh(stream_folder(spark, source, log.schema), state).awaitTermination()
    assert _rows(current_grain(spark, state)) == _rows(oee_grain(log.unionByName(log)))


def test_breach_days_follow_appends(spark, small_tables):
    log = read_table(spark, small_tables, "production_log")
    source = tempfile.mkdtemp(prefix="log-stream-")
    state = tempfile.mkdtemp(prefix="breach-state-")
    for _ in _feed_in_parts(log, "record_id", os.path.join(source, "log"), 2):
        start_breach_refresh(stream_folder(spark, os.path.join(source, "log"), log.schema), state).awaitTermination()
    assert _rows(current_breach_days(spark, state)) == _rows(downtime_breach_days(log))
