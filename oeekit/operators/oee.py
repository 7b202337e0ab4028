"""The OEE grain: availability, performance, quality and losses per
(day, line, machine, product, operator).

The grain is the one large shuffle of every OEE analysis: a hash aggregation on the five
keys with a partial (map-side) aggregation first, so even a key that holds a large share
of the log only ships one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oeekit.config import DEFAULT_CONFIG, OeeConfig
from oeekit.functions.columns import clip01, nz
from oeekit.schema import GRAIN_KEYS

GRAIN_COLUMNS = GRAIN_KEYS + [
    "downtime",
    "quantity",
    "scrap",
    "incidents",
    "run_time",
    "availability",
    "performance",
    "good",
    "quality",
    "oee",
    "availability_loss",
    "performance_loss",
    "quality_loss",
]

RATIOS = ["oee", "availability", "performance", "quality"]
LOSSES = ["availability_loss", "performance_loss", "quality_loss"]


def keys_present(keys: list[str] = GRAIN_KEYS) -> Column:
    """True when none of the grain keys is null; other rows have no grain row."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def grain_sums(log: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Per grain key (null keys kept as their own groups): summed measures, the number
    of rows with downtime and the row count.

    Keeping the null-key groups lets one aggregation feed both the grain (which drops
    them) and whole-log totals (which count them), so the log is scanned once.
    """
    keys = GRAIN_KEYS + list(extra_keys or [])
    return log.groupBy(*keys).agg(
        F.sum(nz("downtime")).alias("downtime"),
        F.sum(nz("quantity")).alias("quantity"),
        F.sum(nz("scrap")).alias("scrap"),
        F.count_if(F.col("downtime") > 0).alias("incidents"),
        F.count(F.lit(1)).alias("log_rows"),
    )


def oee_factors(sums: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add run time, good units, availability, performance, quality and OEE.

    Every grain row is planned for a full `planned_minutes`, even when a machine ran
    several products that day.
    """
    t = F.lit(float(cfg.planned_minutes))
    rate = F.lit(float(cfg.ideal_rate))
    run_time = F.greatest(F.lit(0.0), t - F.col("downtime"))
    availability = clip01(F.col("run_time") / t)
    performance = clip01(F.col("quantity") / rate / F.greatest(F.lit(1.0), F.col("run_time")))
    good = F.greatest(F.lit(0.0), F.col("quantity") - F.col("scrap"))
    quality = F.when(F.col("quantity") > 0, clip01(F.col("good") / F.col("quantity"))).otherwise(
        F.lit(1.0)
    )
    return (
        sums.withColumn("run_time", run_time)
        .withColumns({"availability": availability, "performance": performance, "good": good})
        .withColumn("quality", quality)
        .withColumn("oee", clip01(F.col("availability") * F.col("performance") * F.col("quality")))
    )


def oee_losses(factors: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the minutes lost to availability, performance and quality.

    Together with T * oee they add up to the planned time T.
    """
    t = F.lit(float(cfg.planned_minutes))
    a, p, q = F.col("availability"), F.col("performance"), F.col("quality")
    return factors.withColumns(
        {
            "availability_loss": (F.lit(1.0) - a) * t,
            "performance_loss": a * (F.lit(1.0) - p) * t,
            "quality_loss": a * p * (F.lit(1.0) - q) * t,
        }
    )


def oee_grain(log: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """OEE and its losses per (day, line, machine, product, operator).

    Rows with a null key have no grain row. Measures are summed with null as 0 and every
    repeated row counted; `incidents` counts rows with downtime > 0.
    """
    sums = grain_sums(log).where(keys_present())
    return oee_losses(oee_factors(sums, cfg), cfg).select(*GRAIN_COLUMNS)


def grain_with_flag(log: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG, extra_keys=None) -> DataFrame:
    """Grain factors for every key group, null keys included, with `in_grain` marking
    the groups that are real grain rows. Used where whole-log totals and grain means are
    computed in a single aggregation."""
    sums = grain_sums(log, extra_keys)
    return oee_losses(oee_factors(sums, cfg), cfg).withColumn("in_grain", keys_present())


def mean_ratios(grain: DataFrame, keys: list[str], ratios: list[str] = RATIOS) -> DataFrame:
    """Plain (unweighted) means of grain ratios per key, with the number of grain rows."""
    aggs = [F.avg(r).alias(r) for r in ratios] + [F.count(F.lit(1)).alias("grain_rows")]
    return grain.groupBy(*keys).agg(*aggs)


# DuckDB statement of the grain over a `production_log` view: the expected result the
# Spark plan is tested against. Other statements build on it as a `grain` CTE.
OEE_GRAIN_SQL = """
WITH sums AS (
  SELECT day, line, machine, product, operator,
         SUM(COALESCE(downtime, 0))::DOUBLE AS downtime,
         SUM(COALESCE(quantity, 0))::DOUBLE AS quantity,
         SUM(COALESCE(scrap, 0))::DOUBLE AS scrap,
         COUNT(*) FILTER (WHERE downtime > 0)::BIGINT AS incidents
  FROM production_log
  WHERE day IS NOT NULL AND line IS NOT NULL AND machine IS NOT NULL
    AND product IS NOT NULL AND operator IS NOT NULL
  GROUP BY day, line, machine, product, operator
), run AS (
  SELECT *, GREATEST(0::DOUBLE, 480::DOUBLE - downtime) AS run_time FROM sums
), factors AS (
  SELECT *,
         LEAST(GREATEST(run_time / 480::DOUBLE, 0::DOUBLE), 1::DOUBLE) AS availability,
         LEAST(GREATEST(quantity / 50::DOUBLE / GREATEST(1::DOUBLE, run_time), 0::DOUBLE), 1::DOUBLE) AS performance,
         GREATEST(0::DOUBLE, quantity - scrap) AS good
  FROM run
), q AS (
  SELECT *, CASE WHEN quantity > 0 THEN LEAST(GREATEST(good / quantity, 0::DOUBLE), 1::DOUBLE)
                 ELSE 1::DOUBLE END AS quality
  FROM factors
), o AS (
  SELECT *, LEAST(GREATEST(availability * performance * quality, 0::DOUBLE), 1::DOUBLE) AS oee FROM q
)
SELECT day, line, machine, product, operator, downtime, quantity, scrap, incidents, run_time,
       availability, performance, good, quality, oee,
       (1 - availability) * 480::DOUBLE AS availability_loss,
       availability * (1 - performance) * 480::DOUBLE AS performance_loss,
       availability * performance * (1 - quality) * 480::DOUBLE AS quality_loss
FROM o
"""


def with_grain(select_sql: str) -> str:
    """A DuckDB statement that can read the grain as `grain`."""
    return f"WITH grain AS ({OEE_GRAIN_SQL})\n{select_sql}"
