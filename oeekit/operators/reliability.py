"""Machine reliability (MTBF, MTTR, availability) and the status board of the last day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oeekit.config import DEFAULT_CONFIG, OeeConfig
from oeekit.functions.columns import clip01, nz
from oeekit.operators.oee import grain_with_flag, with_grain


def log_days(log: DataFrame):
    """max(1, distinct days of the log) as a scalar-subquery column."""
    return log.select(F.greatest(F.lit(1), F.count_distinct("day")).cast("double")).scalar()


def machine_reliability(log: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Failures, downtime, MTBF, MTTR and availability per machine that stopped.

    Each machine's calendar is N x T with N the distinct days of the whole log; MTBF is
    not clipped, so a machine down longer than its calendar gets a negative MTBF.
    """
    stops = log.where(F.col("machine").isNotNull() & (F.col("downtime") > 0))
    per_machine = stops.groupBy("machine").agg(
        F.count(F.lit(1)).alias("failures"), F.sum("downtime").alias("downtime")
    )
    return reliability_from_stops(per_machine, log_days(log), cfg)


def reliability_from_stops(per_machine: DataFrame, days, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """MTBF, MTTR and availability from per-machine (machine, failures, downtime) and the
    number of calendar days N (a number or a scalar column)."""
    calendar = (days if not isinstance(days, (int, float)) else F.lit(float(days))) * F.lit(float(cfg.planned_minutes))
    dm, n = F.col("downtime"), F.col("failures")
    return per_machine.select(
        "machine",
        "failures",
        "downtime",
        ((calendar - dm) / n).alias("mtbf"),
        (dm / n).alias("mttr"),
        (F.lit(100.0) * clip01(F.lit(1.0) - dm / calendar)).alias("availability_pct"),
    )


def machine_status(log: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Status of every machine on the log's last day, with its mean OEE over the log.

    'running' when it had no downtime that day (or no row), 'partial' under 60 minutes,
    else 'stopped'. One aggregation over the grain key groups yields both the last-day
    figures and the mean grain OEE.
    """
    last_day = log.select(F.max("day")).scalar()
    groups = grain_with_flag(log.where(F.col("machine").isNotNull()), cfg)
    return machine_status_from_groups(groups, last_day)


def machine_status_from_groups(groups: DataFrame, last_day) -> DataFrame:
    """`machine_status` from flagged grain key groups (see `grain_with_flag`) that are
    already at hand, and the log's last day (a date or a scalar column)."""
    on_last = F.col("day") == last_day
    per_machine = groups.where(F.col("machine").isNotNull()).groupBy("machine").agg(
        F.coalesce(F.avg(F.when(F.col("in_grain"), F.col("oee"))), F.lit(0.0)).alias("mean_oee"),
        F.sum(F.when(on_last, nz("downtime")).otherwise(0.0)).alias("downtime_last_day"),
        F.sum(F.when(on_last, F.col("incidents")).otherwise(0)).cast("bigint").alias("incidents_last_day"),
    )
    d = F.col("downtime_last_day")
    return per_machine.withColumn(
        "status", F.when(d == 0, "running").when(d < 60, "partial").otherwise("stopped")
    )


# DuckDB statements of the reliability views (expected results for tests).
MACHINE_RELIABILITY_SQL = """
WITH n AS (SELECT GREATEST(1, COUNT(DISTINCT day))::DOUBLE * 480 AS cal FROM production_log),
m AS (SELECT machine, COUNT(*)::BIGINT AS failures, SUM(downtime)::DOUBLE AS downtime
      FROM production_log WHERE machine IS NOT NULL AND downtime > 0 GROUP BY machine)
SELECT machine, failures, downtime, (cal - downtime) / failures AS mtbf, downtime / failures AS mttr,
       100 * LEAST(GREATEST(1 - downtime / cal, 0::DOUBLE), 1::DOUBLE) AS availability_pct
FROM m, n
"""
MACHINE_STATUS_SQL = with_grain(
    """
, last AS (SELECT MAX(day) AS l FROM production_log)
, today AS (
  SELECT machine, SUM(COALESCE(downtime, 0))::DOUBLE AS d, COUNT(*) FILTER (WHERE downtime > 0)::BIGINT AS i
  FROM production_log, last WHERE day = l AND machine IS NOT NULL GROUP BY machine
)
, means AS (SELECT machine, AVG(oee) AS mean_oee FROM grain GROUP BY machine)
, machines AS (SELECT DISTINCT machine FROM production_log WHERE machine IS NOT NULL)
SELECT machines.machine, COALESCE(mean_oee, 0::DOUBLE) AS mean_oee, COALESCE(d, 0::DOUBLE) AS downtime_last_day,
       COALESCE(i, 0)::BIGINT AS incidents_last_day,
       CASE WHEN COALESCE(d, 0) = 0 THEN 'running' WHEN d < 60 THEN 'partial' ELSE 'stopped' END AS status
FROM machines LEFT JOIN today USING (machine) LEFT JOIN means USING (machine)
"""
)
