"""Headline KPIs: mean OEE factors and losses, totals, reliability, hourly output and
sigma level, for the whole log or per group (month, machine).

Means come from the grain; totals come from every log row, null keys included. Both are
computed in one aggregation over the grain key groups, so the log is read and shuffled
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oeekit.config import DEFAULT_CONFIG, OeeConfig
from oeekit.functions.columns import dpmo, ratio_or_zero, sigma_level
from oeekit.operators.oee import LOSSES, RATIOS, grain_with_flag, with_grain

KPI_COLUMNS = [
    "oee",
    "availability",
    "performance",
    "quality",
    "availability_loss",
    "performance_loss",
    "quality_loss",
    "total_quantity",
    "total_scrap",
    "total_downtime",
    "incidents",
    "days",
    "uptime",
    "scrap_pct",
    "mtbf",
    "mttr",
    "failures_per_day",
    "good_per_hour",
    "dpmo",
    "sigma",
]

# The subset reported per month or per machine.
GROUP_KPI_COLUMNS = [
    "oee",
    "availability",
    "performance",
    "quality",
    "total_quantity",
    "total_scrap",
    "total_downtime",
    "incidents",
    "days",
    "scrap_pct",
    "mtbf",
    "mttr",
    "dpmo",
    "sigma",
]


def _grain_mean(name: str) -> Column:
    # Mean over real grain rows only; a selection without any grain row has mean 0.
    return F.coalesce(F.avg(F.when(F.col("in_grain"), F.col(name))), F.lit(0.0)).alias(name)


def _distinct_days(by: list[str]) -> Column:
    # For the whole log or a month, the set of days is bounded by the calendar, and
    # collecting it needs no extra shuffle. For groups that grow with the data (machines,
    # lines) a distinct count keeps per-task memory flat instead.
    if set(by) <= {"month"}:
        return F.size(F.collect_set("day"))
    return F.count_distinct("day")


def kpis_from_groups(
    groups: DataFrame, by: list[str], cfg: OeeConfig = DEFAULT_CONFIG, extra_aggs: list[Column] | None = None
) -> DataFrame:
    """KPI rows per `by` from the flagged grain groups of `grain_with_flag`, with any
    `extra_aggs` computed in the same aggregation."""
    t = float(cfg.planned_minutes)
    agg = groups.groupBy(*by).agg(
        *[_grain_mean(r) for r in RATIOS + LOSSES],
        F.sum("quantity").alias("total_quantity"),
        F.sum("scrap").alias("total_scrap"),
        F.sum("downtime").alias("total_downtime"),
        F.sum("incidents").alias("incidents"),
        F.greatest(F.lit(1), _distinct_days(by)).cast("bigint").alias("days"),
        F.sum("log_rows").alias("log_rows"),
        *(extra_aggs or []),
    )
    q, s, d, i, n = (F.col(c) for c in ("total_quantity", "total_scrap", "total_downtime", "incidents", "days"))
    return (
        agg.where(F.col("log_rows") > 0)
        .withColumn("uptime", F.greatest(F.lit(0.0), n * F.lit(t) - d))
        .withColumns(
            {
                "scrap_pct": ratio_or_zero(F.lit(100.0) * s, q),
                "mtbf": ratio_or_zero(F.col("uptime"), i.cast("double")),
                "mttr": ratio_or_zero(d, i.cast("double")),
                "failures_per_day": i / n,
                "good_per_hour": F.greatest(F.lit(0.0), q - s)
                / F.greatest(F.lit(0.001), F.col("uptime") / F.lit(60.0)),
                "dpmo": dpmo(s, q),
            }
        )
        .withColumn("sigma", sigma_level(F.col("dpmo")))
    )


def kpi_summary(log: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """One KPI row over the whole log, none when the log is empty."""
    return kpis_from_groups(grain_with_flag(log, cfg), [], cfg).select(*KPI_COLUMNS)


def kpi_by_month(log: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """The KPIs of each calendar month on its own; `month` is the month's first day."""
    groups = grain_with_flag(log, cfg).withColumn("month", F.trunc("day", "month"))
    return kpis_from_groups(groups, ["month"], cfg).select("month", *GROUP_KPI_COLUMNS)


def kpi_by_machine(log: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """The KPIs of each machine on its own: a fair fleet view of reliability, since each
    machine's uptime is measured against its own calendar."""
    groups = grain_with_flag(log.where(F.col("machine").isNotNull()), cfg)
    return kpis_from_groups(groups, ["machine"], cfg).select("machine", *GROUP_KPI_COLUMNS)


def kpi_by_line(log: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """The KPIs of each production line on its own (rows without a line left out)."""
    groups = grain_with_flag(log.where(F.col("line").isNotNull()), cfg)
    return kpis_from_groups(groups, ["line"], cfg).select("line", *GROUP_KPI_COLUMNS)


def loss_waterfall(kpis: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Planned time, the three mean losses as negative steps and the useful time left."""
    t = float(cfg.planned_minutes)
    def step(n: int, name: str, minutes: Column) -> Column:
        return F.struct(F.lit(n).alias("step"), F.lit(name).alias("name"), minutes.cast("double").alias("minutes"))

    a, p, q = F.col("availability_loss"), F.col("performance_loss"), F.col("quality_loss")
    steps = F.array(
        step(1, "planned", F.lit(t)),
        step(2, "availability_loss", -a),
        step(3, "performance_loss", -p),
        step(4, "quality_loss", -q),
        step(5, "useful", F.lit(t) - a - p - q),
    )
    return kpis.select(F.inline(steps)).select(
        F.col("step").cast("int"), F.col("name"), F.col("minutes").cast("double")
    )


def oee_target_gap(kpis: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distance of overall OEE from the target, with its band and the floor test."""
    pct = F.lit(100.0) * F.col("oee")
    return kpis.select(
        pct.alias("oee_pct"),
        F.lit(float(cfg.target_oee_pct)).alias("target_pct"),
        (pct - F.lit(float(cfg.target_oee_pct))).alias("gap_points"),
        F.when(pct < cfg.min_oee_pct, "low")
        .when(pct < cfg.target_oee_pct, "medium")
        .otherwise("high")
        .alias("band"),
        (pct < cfg.min_oee_pct).alias("below_floor"),
    )


def six_sigma_by_product(log: DataFrame) -> DataFrame:
    """Defects per million and sigma level per product."""
    sums = (
        log.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(
            F.sum(F.coalesce("quantity", F.lit(0.0))).alias("quantity"),
            F.sum(F.coalesce("scrap", F.lit(0.0))).alias("scrap"),
        )
    )
    return sums.withColumn("dpmo", dpmo(F.col("scrap"), F.col("quantity"))).withColumn(
        "sigma", sigma_level(F.col("dpmo"))
    )


def _kpi_sql(by: str, where: str, select_by: str) -> str:
    # Grain means per group plus totals over every log row of the group (DuckDB).
    group = f"GROUP BY {by}" if by else ""
    grain_filter = f"WHERE {where}" if where else ""
    log_filter = f"WHERE {where}" if where else ""
    join = f"USING ({by})" if by else "ON TRUE"
    return with_grain(
        f"""
, means AS (
  SELECT {by + ',' if by else ''}
         AVG(oee) AS oee, AVG(availability) AS availability, AVG(performance) AS performance,
         AVG(quality) AS quality, AVG(availability_loss) AS availability_loss,
         AVG(performance_loss) AS performance_loss, AVG(quality_loss) AS quality_loss
  FROM (SELECT *, {select_by} FROM grain) g {grain_filter} {group}
), totals AS (
  SELECT {by + ',' if by else ''}
         SUM(COALESCE(quantity, 0))::DOUBLE AS total_quantity,
         SUM(COALESCE(scrap, 0))::DOUBLE AS total_scrap,
         SUM(COALESCE(downtime, 0))::DOUBLE AS total_downtime,
         COUNT(*) FILTER (WHERE downtime > 0)::BIGINT AS incidents,
         GREATEST(1, COUNT(DISTINCT day))::BIGINT AS days,
         COUNT(*) AS n
  FROM (SELECT *, {select_by} FROM production_log) l {log_filter} {group}
), k AS (
  SELECT {by + ',' if by else ''}
         COALESCE(m.oee, 0) AS oee, COALESCE(m.availability, 0) AS availability,
         COALESCE(m.performance, 0) AS performance, COALESCE(m.quality, 0) AS quality,
         COALESCE(m.availability_loss, 0) AS availability_loss,
         COALESCE(m.performance_loss, 0) AS performance_loss,
         COALESCE(m.quality_loss, 0) AS quality_loss,
         t.total_quantity, t.total_scrap, t.total_downtime, t.incidents, t.days,
         GREATEST(0::DOUBLE, t.days * 480::DOUBLE - t.total_downtime) AS uptime
  FROM totals t LEFT JOIN means m {join}
  WHERE t.n > 0
), d AS (
  SELECT *,
         CASE WHEN total_quantity = 0 THEN 0::DOUBLE ELSE 100 * total_scrap / total_quantity END AS scrap_pct,
         CASE WHEN incidents = 0 THEN 0::DOUBLE ELSE uptime / incidents END AS mtbf,
         CASE WHEN incidents = 0 THEN 0::DOUBLE ELSE total_downtime / incidents END AS mttr,
         incidents / days::DOUBLE AS failures_per_day,
         GREATEST(0::DOUBLE, total_quantity - total_scrap) / GREATEST(0.001::DOUBLE, uptime / 60) AS good_per_hour,
         1000000 * total_scrap / GREATEST(1::DOUBLE, total_quantity) AS dpmo
  FROM k
)
SELECT *,
       CASE WHEN 29.37 - 2.221 * LN(GREATEST(1::DOUBLE, dpmo)) < 0 THEN 0::DOUBLE
            ELSE LEAST(GREATEST(0.8406 + SQRT(29.37 - 2.221 * LN(GREATEST(1::DOUBLE, dpmo))), 0::DOUBLE), 6::DOUBLE)
       END AS sigma
FROM d
"""
    )


_KPI_LIST = ", ".join(KPI_COLUMNS)
_GROUP_KPI_LIST = ", ".join(GROUP_KPI_COLUMNS)

# DuckDB statements of the KPI records (expected results for tests).
KPI_SUMMARY_SQL = f"SELECT {_KPI_LIST} FROM ({_kpi_sql('', '', '1 AS one')})"
KPI_BY_MONTH_SQL = f"SELECT month, {_GROUP_KPI_LIST} FROM ({_kpi_sql('month', '', "date_trunc('month', day)::DATE AS month")})"
KPI_BY_MACHINE_SQL = f"SELECT machine, {_GROUP_KPI_LIST} FROM ({_kpi_sql('machine', 'machine IS NOT NULL', '1 AS one')})"
KPI_BY_LINE_SQL = f"SELECT line, {_GROUP_KPI_LIST} FROM ({_kpi_sql('line', 'line IS NOT NULL', '1 AS one')})"
LOSS_WATERFALL_SQL = f"""
SELECT * FROM (
  SELECT 1 AS step, 'planned' AS name, 480::DOUBLE AS minutes FROM ({KPI_SUMMARY_SQL})
  UNION ALL SELECT 2, 'availability_loss', -availability_loss FROM ({KPI_SUMMARY_SQL})
  UNION ALL SELECT 3, 'performance_loss', -performance_loss FROM ({KPI_SUMMARY_SQL})
  UNION ALL SELECT 4, 'quality_loss', -quality_loss FROM ({KPI_SUMMARY_SQL})
  UNION ALL SELECT 5, 'useful', 480 - availability_loss - performance_loss - quality_loss FROM ({KPI_SUMMARY_SQL})
)
"""
OEE_TARGET_GAP_SQL = f"""
SELECT 100 * oee AS oee_pct, 80::DOUBLE AS target_pct, 100 * oee - 80 AS gap_points,
       CASE WHEN 100 * oee < 60 THEN 'low' WHEN 100 * oee < 80 THEN 'medium' ELSE 'high' END AS band,
       100 * oee < 60 AS below_floor
FROM ({KPI_SUMMARY_SQL})
"""
SIX_SIGMA_BY_PRODUCT_SQL = """
WITH s AS (
  SELECT product, SUM(COALESCE(quantity, 0))::DOUBLE AS quantity, SUM(COALESCE(scrap, 0))::DOUBLE AS scrap
  FROM production_log WHERE product IS NOT NULL GROUP BY product
), d AS (SELECT *, 1000000 * scrap / GREATEST(1::DOUBLE, quantity) AS dpmo FROM s)
SELECT *, CASE WHEN 29.37 - 2.221 * LN(GREATEST(1::DOUBLE, dpmo)) < 0 THEN 0::DOUBLE
               ELSE LEAST(GREATEST(0.8406 + SQRT(29.37 - 2.221 * LN(GREATEST(1::DOUBLE, dpmo))), 0::DOUBLE), 6::DOUBLE)
          END AS sigma
FROM d
"""
