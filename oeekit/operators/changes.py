"""What changed OEE: late or imported rows, the mix of machines, and the shift worked."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oeekit.config import DEFAULT_CONFIG, OeeConfig
from oeekit.functions.columns import nz, utc_date
from oeekit.operators.oee import RATIOS, grain_sums, keys_present, oee_factors, oee_grain, with_grain
from oeekit.operators.selection import in_period, previous_bounds
from oeekit.schema import GRAIN_KEYS, MEASURE_COLUMNS, TEXT_DEFAULT


def oee_by_shift(log: DataFrame, shifts: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean OEE and its factors per shift, with the sums behind them.

    `shifts` names the shift of each record_id; log rows without one, or with an empty one,
    count as 'N/A'. The shift is a further key of the OEE grain, and each group is planned for
    the full planned time.
    """
    known = shifts.where("shift <> ''").select("record_id", "shift")
    shifted = log.join(known, "record_id", "left").withColumn("shift", F.coalesce("shift", F.lit(TEXT_DEFAULT)))
    groups = oee_factors(grain_sums(shifted, ["shift"]).where(keys_present()), cfg)
    return groups.groupBy("shift").agg(
        *[F.avg(r).alias(r) for r in RATIOS],
        F.count(F.lit(1)).alias("grain_rows"),
        *[F.sum(m).alias(m) for m in ("downtime", "quantity", "scrap")],
    )


def oee_with_and_without(
    log: DataFrame, added: Column, cfg: OeeConfig = DEFAULT_CONFIG, log_rows: Column | None = None
) -> DataFrame:
    """Each day's mean OEE over all log rows and over those that aren't `added`.

    Returns day, other_rows, added_rows, oee_without and oee_with; a mean is null when the day
    has no OEE grain over those rows. An added row joins the sums of the grain group that it
    belongs to. Both versions come from one aggregation of the log.

    `log` may also hold sums of log rows by grain key, each counting for `log_rows` rows.
    """
    count = F.lit(1) if log_rows is None else log_rows
    groups = (
        log.withColumn("_added", F.coalesce(added, F.lit(False)))
        .groupBy(*GRAIN_KEYS)
        .agg(
            F.sum(F.when(F.col("_added"), count).otherwise(0)).alias("added_rows"),
            F.sum(F.when(F.col("_added"), 0).otherwise(count)).alias("other_rows"),
            *[F.sum(nz(m)).alias(f"_all_{m}") for m in MEASURE_COLUMNS],
            *[F.sum(F.when(F.col("_added"), 0.0).otherwise(nz(m))).alias(f"_other_{m}") for m in MEASURE_COLUMNS],
        )
    )
    versions = F.array(
        *[
            F.struct(F.lit(name == "_all").alias("_whole"), *[F.col(f"{name}_{m}").alias(m) for m in MEASURE_COLUMNS])
            for name in ("_all", "_other")
        ]
    )
    both = oee_factors(groups.select(*GRAIN_KEYS, "added_rows", "other_rows", F.inline(versions)), cfg)
    whole, other = F.col("_whole") & keys_present(), ~F.col("_whole") & keys_present() & (F.col("other_rows") > 0)
    return both.groupBy("day").agg(
        F.sum(F.when(F.col("_whole"), F.col("other_rows")).otherwise(0)).alias("other_rows"),
        F.sum(F.when(F.col("_whole"), F.col("added_rows")).otherwise(0)).alias("added_rows"),
        F.avg(F.when(other, F.col("oee"))).alias("oee_without"),
        F.avg(F.when(whole, F.col("oee"))).alias("oee_with"),
    )


def oee_restatements(log: DataFrame, max_lag_days: int = 2, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """How far the OEE of each day with late rows has moved since its on-time rows gave it.

    A row is late when it was stored more than `max_lag_days` after its day.
    """
    late = F.datediff(utc_date(F.col("created_at")), F.col("day")) > max_lag_days
    return (
        oee_with_and_without(log, late, cfg)
        .where("added_rows > 0")
        .select(
            "day",
            F.col("added_rows").alias("late_rows"),
            F.col("oee_without").alias("oee_first"),
            F.col("oee_with").alias("oee_now"),
            (F.lit(100.0) * (F.col("oee_with") - F.col("oee_without"))).alias("change_points"),
        )
    )


def oee_change_drivers(log: DataFrame, start: dt.date, end: dt.date, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which machines moved mean OEE between the period before [start, end] and that period.

    A machine's own points come from running better or worse at its present share of the OEE
    grain, its mix points from having a larger or smaller share. Summed over all machines they
    are the change in points. There are no rows when either period is empty.
    """
    grain = oee_grain(log.where(in_period(previous_bounds(start, end)[0], end)), cfg)
    now = F.col("day") >= F.lit(start)
    machines = grain.groupBy("machine").agg(
        F.count_if(now).alias("_now"),
        F.count_if(~now).alias("_before"),
        F.avg(F.when(now, F.col("oee"))).alias("oee_current"),
        F.avg(F.when(~now, F.col("oee"))).alias("oee_previous"),
    )
    totals = grain.agg(
        F.struct(
            F.count_if(now).alias("now"), F.count_if(~now).alias("before"), F.avg(F.when(~now, F.col("oee"))).alias("oee")
        )
    ).scalar()
    shares = machines.withColumn("_total", totals).where("_total.now > 0 AND _total.before > 0").withColumns(
        {
            "share_current": F.col("_now") / F.col("_total.now"),
            "share_previous": F.col("_before") / F.col("_total.before"),
        }
    )
    own = F.col("share_current") * (F.col("oee_current") - F.col("oee_previous"))
    mix = (F.col("share_current") - F.col("share_previous")) * (
        F.coalesce("oee_previous", "oee_current") - F.col("_total.oee")
    )
    return shares.select(
        "machine",
        "oee_current",
        "oee_previous",
        "share_current",
        "share_previous",
        F.coalesce(F.lit(100.0) * own, F.lit(0.0)).alias("own_points"),
        (F.lit(100.0) * mix).alias("mix_points"),
    )


# DuckDB statements of these analyses (expected results for tests).
def _grain_over(rows: str) -> str:
    return with_grain("SELECT * FROM grain").replace("FROM production_log", f"FROM {rows}")


OEE_BY_SHIFT_SQL = """
WITH shifted AS (
  SELECT p.*, COALESCE(NULLIF(s.shift, ''), 'N/A') AS shift
  FROM production_log p LEFT JOIN log_shifts s USING (record_id)
), sums AS (
  SELECT shift, SUM(COALESCE(downtime, 0)) AS downtime, SUM(COALESCE(quantity, 0)) AS quantity,
         SUM(COALESCE(scrap, 0)) AS scrap
  FROM shifted
  WHERE line IS NOT NULL AND machine IS NOT NULL AND product IS NOT NULL AND operator IS NOT NULL
  GROUP BY day, shift, line, machine, product, operator
), factors AS (
  SELECT *, LEAST(1, GREATEST(0, 480 - downtime) / 480) AS availability,
         LEAST(1, GREATEST(0, quantity / 50 / GREATEST(1, 480 - downtime))) AS performance,
         CASE WHEN quantity > 0 THEN LEAST(1, GREATEST(0, quantity - scrap) / quantity) ELSE 1 END AS quality
  FROM sums
)
SELECT shift, AVG(availability * performance * quality)::DOUBLE AS oee, AVG(availability)::DOUBLE AS availability,
       AVG(performance)::DOUBLE AS performance, AVG(quality)::DOUBLE AS quality, COUNT(*)::BIGINT AS grain_rows,
       SUM(downtime)::DOUBLE AS downtime, SUM(quantity)::DOUBLE AS quantity, SUM(scrap)::DOUBLE AS scrap
FROM factors GROUP BY shift
"""
_LATE = "datediff('day', day, CAST(timezone('UTC', created_at) AS DATE)) > 2"
OEE_RESTATEMENTS_SQL = f"""
WITH late AS (SELECT day, COUNT(*)::BIGINT AS late_rows FROM production_log WHERE {_LATE} GROUP BY day),
punctual AS (SELECT * FROM production_log WHERE NOT {_LATE}),
first AS (SELECT day, AVG(oee) AS oee FROM ({_grain_over("punctual")}) GROUP BY day),
latest AS (SELECT day, AVG(oee) AS oee FROM ({_grain_over("production_log")}) GROUP BY day)
SELECT late.day, late_rows, first.oee AS oee_first, latest.oee AS oee_now, 100 * (latest.oee - first.oee) AS change_points
FROM late LEFT JOIN first USING (day) LEFT JOIN latest ON latest.day = late.day
"""
OEE_CHANGE_DRIVERS_LAST_30_DAYS_SQL = with_grain(
    """
, last AS (SELECT MAX(day) AS d FROM production_log)
, rated AS (SELECT machine, oee, day > d - 30 AS now FROM grain, last WHERE day > d - 59)
, total AS (SELECT COUNT(*) FILTER (WHERE now) AS n, COUNT(*) FILTER (WHERE NOT now) AS p, AVG(oee) FILTER (WHERE NOT now) AS oee FROM rated)
, machines AS (
  SELECT machine, AVG(oee) FILTER (WHERE now) AS oee_current, AVG(oee) FILTER (WHERE NOT now) AS oee_previous,
         COUNT(*) FILTER (WHERE now) AS n, COUNT(*) FILTER (WHERE NOT now) AS p
  FROM rated GROUP BY machine
)
SELECT machine, oee_current, oee_previous, m.n / t.n AS share_current, m.p / t.p AS share_previous,
       COALESCE(100 * (m.n / t.n) * (oee_current - oee_previous), 0) AS own_points,
       100 * (m.n / t.n - m.p / t.p) * (COALESCE(oee_previous, oee_current) - t.oee) AS mix_points
FROM machines m, total t WHERE t.n > 0 AND t.p > 0
"""
)
