"""Streaming refresh of the OEE grain, the daily downtime breaches and the KPI record.

The log is read as a stream of appended rows. A stateful aggregation (no watermark, so a
back-dated or re-imported row always updates its group, however late) keeps per-key
running sums in the checkpointed state store; in update mode each micro-batch emits only
the keys it changed, and `foreachBatch` upserts them into a keyed table (see
`oeekit.streaming.state`). Restarting from the checkpoint neither loses nor double-counts
rows: the state and the source offsets are committed together, and a replayed batch
overwrites its own output.

Rows of the stored log carry its generation, which is part of every key. So when the log is emptied
or merged under a running stream, sums start from nothing, and readers that name the log see only
those of its newest generation, even before a new row has arrived.

State grows with the number of grain keys, unless a job names how late rows may reach it
(`stored_within`). Rows are then summed by the day on which the log stored them, too, and once that
long has passed, a storage day's sums leave the state; readers add the storage days up. However
far a row is back-dated, it counts. Only rows that reach the stream later than agreed, counted from
their `created_at`, or that have none, don't.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from oeekit.config import DEFAULT_CONFIG, OeeConfig
from oeekit.functions.columns import nz
from oeekit.operators.kpis import KPI_COLUMNS, kpis_from_groups
from oeekit.operators.oee import GRAIN_COLUMNS, keys_present, oee_factors, oee_losses
from oeekit.schema import GRAIN_KEYS
from oeekit.sinks.store import GENERATION_COLUMN, log_generation
from oeekit.streaming.state import read_latest, write_batch


#: Day on which the log stored the rows of a sum.
STORED_COLUMN = "stored_on"


def _generation(log_stream: DataFrame) -> Column:
    """The generation of each row; streams of plain folders have only one."""
    known = GENERATION_COLUMN in log_stream.columns
    return F.col(GENERATION_COLUMN) if known else F.lit(0).alias(GENERATION_COLUMN)


def _summed(log_stream: DataFrame, keys: list[str], stored_within: str | None, *sums: Column) -> DataFrame:
    """Running sums per generation and key and, with `stored_within`, per storage day."""
    if stored_within is None:
        return log_stream.groupBy(_generation(log_stream), *keys).agg(*sums)
    bounded = log_stream.withWatermark("created_at", stored_within)
    stored = F.window("created_at", "1 day").alias(STORED_COLUMN)
    by_day = bounded.groupBy(_generation(log_stream), stored, *keys).agg(*sums)
    return by_day.withColumn(STORED_COLUMN, F.col(STORED_COLUMN)["start"])


def _running_sums(log_stream: DataFrame, stored_within: str | None) -> DataFrame:
    # Per grain key, null keys included (whole-log totals count those rows too).
    return _summed(
        log_stream,
        GRAIN_KEYS,
        stored_within,
        F.sum(nz("downtime")).alias("downtime"),
        F.sum(nz("quantity")).alias("quantity"),
        F.sum(nz("scrap")).alias("scrap"),
        F.count_if(F.col("downtime") > 0).alias("incidents"),
        F.count(F.lit(1)).alias("log_rows"),
    )


def start_grain_refresh(
    log_stream: DataFrame,
    state_dir: str,
    trigger_available_now: bool = True,
    query_name: str | None = None,
    every: str = "1 minute",
    stored_within: str | None = None,
) -> StreamingQuery:
    """Start keeping the grain key groups of a log stream current.

    `state_dir` holds the checkpoint (`checkpoint/`) and the upserted group sums
    (`groups/`). Read results with `current_grain` or `current_kpis`. `stored_within`, such as
    "2 days", bounds the state; it can't change once the stream has begun.
    """
    groups_path = posixpath.join(state_dir, "groups")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, groups_path, batch_id)

    writer = (
        _running_sums(log_stream, stored_within)
        .writeStream.outputMode("update")
        .option("checkpointLocation", posixpath.join(state_dir, "checkpoint"))
        .foreachBatch(upsert)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer.trigger(processingTime=every)
    return writer.start()


def _current(spark: SparkSession, path: str, keys: list[str], log_table: str | None) -> DataFrame | None:
    """The newest sums of each key in the log's generation or, without a log, the newest kept."""
    kept = read_latest(spark, path, [GENERATION_COLUMN, *keys], STORED_COLUMN)
    if kept is None:
        return None
    if STORED_COLUMN in kept.columns:
        sums = [c for c in kept.columns if c not in (GENERATION_COLUMN, STORED_COLUMN, *keys)]
        kept = kept.groupBy(GENERATION_COLUMN, *keys).agg(*[F.sum(c).alias(c) for c in sums])
    newest = log_generation(spark, log_table) if log_table else kept.agg(F.max(GENERATION_COLUMN)).first()[0]
    return kept.where(F.col(GENERATION_COLUMN) == F.lit(newest)).drop(GENERATION_COLUMN)


def current_grain(
    spark: SparkSession, state_dir: str, cfg: OeeConfig = DEFAULT_CONFIG, log_table: str | None = None
) -> DataFrame:
    """The OEE grain as kept by the stream: equal to `oee_grain` over every row so far. A stream
    over a stored log names it as `log_table`, so that an emptied log has an empty grain at once."""
    groups = _current(spark, posixpath.join(state_dir, "groups"), GRAIN_KEYS, log_table)
    if groups is None:
        return spark.createDataFrame([], _empty_grain_schema())
    return oee_losses(oee_factors(groups.where(keys_present()), cfg), cfg).select(*GRAIN_COLUMNS)


def current_kpis(
    spark: SparkSession, state_dir: str, cfg: OeeConfig = DEFAULT_CONFIG, log_table: str | None = None
) -> DataFrame:
    """The KPI record as kept by the stream: equal to `kpi_summary` over every row so far.
    Means come from the current grain, so a late row joining a group changes that group's
    ratios rather than adding a row."""
    groups = _current(spark, posixpath.join(state_dir, "groups"), GRAIN_KEYS, log_table)
    if groups is None:
        return spark.createDataFrame([], _empty_kpi_schema())
    flagged = oee_losses(oee_factors(groups, cfg), cfg).withColumn("in_grain", keys_present())
    return kpis_from_groups(flagged, [], cfg).select(*KPI_COLUMNS)


def start_breach_refresh(
    log_stream: DataFrame,
    state_dir: str,
    trigger_available_now: bool = True,
    stored_within: str | None = None,
) -> StreamingQuery:
    """Start keeping each day's total downtime current (late rows included). `stored_within`
    bounds the state as in `start_grain_refresh`."""
    days_path = posixpath.join(state_dir, "days")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, days_path, batch_id)

    writer = (
        _summed(log_stream, ["day"], stored_within, F.sum(nz("downtime")).alias("downtime"))
        .writeStream.outputMode("update")
        .option("checkpointLocation", posixpath.join(state_dir, "checkpoint"))
        .foreachBatch(upsert)
    )
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_breach_days(
    spark: SparkSession, state_dir: str, cfg: OeeConfig = DEFAULT_CONFIG, log_table: str | None = None
) -> DataFrame:
    """Days whose kept downtime total exceeds the daily ceiling."""
    days = _current(spark, posixpath.join(state_dir, "days"), ["day"], log_table)
    if days is None:
        return spark.createDataFrame([], "day date, downtime double")
    return days.where(F.col("downtime") > F.lit(float(cfg.max_daily_downtime))).select("day", "downtime")


def _empty_grain_schema() -> str:
    keys = ", ".join(f"{k} {'date' if k == 'day' else 'string'}" for k in GRAIN_KEYS)
    values = ", ".join(f"{c} {'bigint' if c == 'incidents' else 'double'}" for c in GRAIN_COLUMNS[len(GRAIN_KEYS):])
    return f"{keys}, {values}"


def _empty_kpi_schema() -> str:
    return ", ".join(f"{c} {'bigint' if c in ('incidents', 'days') else 'double'}" for c in KPI_COLUMNS)
