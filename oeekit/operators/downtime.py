"""Where the minutes go: downtime per category, department, machine type, week and day,
Pareto tables of stoppage causes, daily breaches, stop-length percentiles and runs of
consecutive stopped days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oeekit.config import DEFAULT_CONFIG, OeeConfig
from oeekit.functions.columns import iso_week, iso_year, nz, ratio_or_null
from oeekit.operators.ordering import ranked_running_total


def _downtime_by(log: DataFrame, keys: list[str]) -> DataFrame:
    kept = log
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(F.sum(nz("downtime")).alias("downtime"))


def downtime_by_category(log: DataFrame) -> DataFrame:
    """Downtime minutes and share per fault category (null categories left out).

    The share divides by the total over the kept rows (a scalar subquery over the
    per-category sums); it is null when that total is 0.
    """
    sums = _downtime_by(log, ["fault_category"])
    total = sums.select(F.sum("downtime")).scalar()
    return sums.withColumn("share", ratio_or_null(F.col("downtime"), total))


def downtime_by_department(log: DataFrame) -> DataFrame:
    """Downtime minutes per responsible department."""
    return _downtime_by(log, ["department"])


def downtime_by_day_category(log: DataFrame) -> DataFrame:
    """Downtime minutes per day and fault category (zero sums stay)."""
    return _downtime_by(log, ["day", "fault_category"])


def downtime_by_machine_type(log: DataFrame) -> DataFrame:
    """Downtime, stoppages and distinct machines per machine type."""
    return (
        log.where(F.col("machine_type").isNotNull())
        .groupBy("machine_type")
        .agg(
            F.sum(nz("downtime")).alias("downtime"),
            F.count_if(F.col("downtime") > 0).alias("incidents"),
            F.count_distinct("machine").alias("machines"),
        )
    )


def downtime_by_week_category(log: DataFrame) -> DataFrame:
    """Weekly downtime per fault category, weeks of different years kept apart (ISO
    week-based year and week of the production day; the stored week is ignored)."""
    keyed = log.where(F.col("fault_category").isNotNull()).select(
        iso_year(F.col("day")).alias("iso_year"),
        iso_week(F.col("day")).alias("week"),
        "fault_category",
        "downtime",
    )
    return keyed.groupBy("iso_year", "week", "fault_category").agg(F.sum(nz("downtime")).alias("downtime"))


def daily_downtime(log: DataFrame) -> DataFrame:
    """Downtime summed over every row of each day (all machines)."""
    return log.groupBy("day").agg(F.sum(nz("downtime")).alias("downtime"))


def downtime_breach_days(log: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days whose total downtime strictly exceeds the daily ceiling."""
    return daily_downtime(log).where(F.col("downtime") > F.lit(float(cfg.max_daily_downtime)))


PARETO_KEYS = ["fault_code", "fault_description", "fault_category"]


def downtime_pareto(log: DataFrame) -> DataFrame:
    """Pareto of stoppage causes per (fault_code, fault_description, fault_category).

    Groups are ranked by downtime descending, ties by the three keys ascending, and carry
    the cumulative share of total downtime (null when the total is 0). The count of rows
    includes zero-downtime rows. Because free-text descriptions make the number of groups
    grow with the log, rank and running total are computed with a range-partitioned sort
    rather than a single-partition window.
    """
    groups = _kept(log, PARETO_KEYS).groupBy(*PARETO_KEYS).agg(
        F.sum(nz("downtime")).alias("downtime"), F.count("downtime").alias("occurrences")
    )
    return pareto_from_groups(groups)


def pareto_from_groups(groups: DataFrame) -> DataFrame:
    """Rank and cumulative share of Pareto groups (PARETO_KEYS, downtime, occurrences)."""
    order = [F.col("downtime").desc(), *[F.col(k).asc() for k in PARETO_KEYS]]
    ranked = ranked_running_total(groups, order, "downtime", "rank", "running", "total")
    return _with_cumulative_pct(ranked, F.col("total")).select(
        "rank", *PARETO_KEYS, "downtime", "occurrences", "cumulative_pct"
    )


def _with_cumulative_pct(ranked: DataFrame, total) -> DataFrame:
    return ranked.withColumn("_total", total).withColumn(
        "cumulative_pct",
        F.when(F.col("_total") == 0, F.lit(None).cast("double")).otherwise(
            F.lit(100.0) * F.col("running") / F.col("_total")
        ),
    ).drop("_total", "running", "total")


def _kept(log: DataFrame, keys: list[str]) -> DataFrame:
    for k in keys:
        log = log.where(F.col(k).isNotNull())
    return log


def downtime_pareto_by_machine(log: DataFrame) -> DataFrame:
    """Per machine Pareto of fault codes with the cumulative share within the machine.

    The window is partitioned by machine and runs over (machine, code) groups only.
    """
    groups = _kept(log, ["machine", "fault_code"]).groupBy("machine", "fault_code").agg(
        F.sum(nz("downtime")).alias("downtime"), F.count(F.lit(1)).alias("occurrences")
    )
    by_machine = Window.partitionBy("machine")
    ordered = by_machine.orderBy(F.col("downtime").desc(), F.col("fault_code").asc())
    ranked = groups.withColumns(
        {
            "rank": F.row_number().over(ordered).cast("bigint"),
            "running": F.sum("downtime").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        }
    )
    return _with_cumulative_pct(ranked, F.sum("downtime").over(by_machine)).select(
        "machine", "fault_code", "rank", "downtime", "occurrences", "cumulative_pct"
    )


def top_faults_per_machine(log: DataFrame, k: int = 3) -> DataFrame:
    """For each machine, its k fault codes with the most downtime (stops only)."""
    stops = _kept(log, ["machine", "fault_code"]).where(F.col("downtime") > 0)
    groups = stops.groupBy("machine", "fault_code").agg(
        F.sum("downtime").alias("downtime"), F.count(F.lit(1)).alias("stops")
    )
    ordered = Window.partitionBy("machine").orderBy(F.col("downtime").desc(), F.col("fault_code").asc())
    return (
        groups.withColumn("rank", F.row_number().over(ordered))
        .where(F.col("rank") <= k)
        .select("machine", "rank", "fault_code", "downtime", "stops")
    )


def downtime_percentiles_by_fault(log: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stop length per fault code.

    `percentile_approx` keeps a bounded sketch per code and merges partial sketches, so a
    code holding a large share of all stops costs no more than any other. With accuracy
    A the returned value's rank is within stops / A of the exact rank; the default keeps
    ranks within 0.1 % of the stops while each sketch stays a few kilobytes, which matters
    when free-typed codes make the groups many.
    """
    stops = log.where(F.col("fault_code").isNotNull() & (F.col("downtime") > 0))
    pct = F.percentile_approx("downtime", [0.5, 0.9, 0.99], accuracy)
    return (
        stops.groupBy("fault_code")
        .agg(F.count(F.lit(1)).alias("stops"), pct.alias("_p"))
        .select(
            "fault_code",
            "stops",
            F.col("_p")[0].alias("p50"),
            F.col("_p")[1].alias("p90"),
            F.col("_p")[2].alias("p99"),
        )
    )


def stoppage_streaks(log: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days on which a machine stopped.

    Gaps-and-islands: after reducing the log to one row per stopped machine-day, the day
    minus its position in the machine's ordered days is constant within a run. The window
    is partitioned by machine and sees at most one row per calendar day.
    """
    stopped = (
        log.where(F.col("machine").isNotNull())
        .groupBy("machine", "day")
        .agg(F.sum(nz("downtime")).alias("downtime"))
        .where(F.col("downtime") > 0)
    )
    pos = F.row_number().over(Window.partitionBy("machine").orderBy("day"))
    islands = stopped.withColumn("_run", F.date_sub(F.col("day"), pos))
    return (
        islands.groupBy("machine", "_run")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.sum("downtime").alias("downtime"),
        )
        .select(
            "machine",
            "start_day",
            "end_day",
            (F.datediff("end_day", "start_day") + 1).cast("int").alias("days"),
            "downtime",
        )
    )


# DuckDB statements of the downtime views (expected results for tests).
DOWNTIME_BY_CATEGORY_SQL = """
WITH s AS (SELECT fault_category, SUM(COALESCE(downtime, 0))::DOUBLE AS downtime
           FROM production_log WHERE fault_category IS NOT NULL GROUP BY fault_category)
SELECT fault_category, downtime,
       CASE WHEN SUM(downtime) OVER () = 0 THEN NULL ELSE downtime / SUM(downtime) OVER () END AS share
FROM s
"""
DOWNTIME_BY_DEPARTMENT_SQL = """
SELECT department, SUM(COALESCE(downtime, 0))::DOUBLE AS downtime
FROM production_log WHERE department IS NOT NULL GROUP BY department
"""
DOWNTIME_BY_DAY_CATEGORY_SQL = """
SELECT day, fault_category, SUM(COALESCE(downtime, 0))::DOUBLE AS downtime
FROM production_log WHERE fault_category IS NOT NULL GROUP BY day, fault_category
"""
DOWNTIME_BY_MACHINE_TYPE_SQL = """
SELECT machine_type, SUM(COALESCE(downtime, 0))::DOUBLE AS downtime,
       COUNT(*) FILTER (WHERE downtime > 0)::BIGINT AS incidents, COUNT(DISTINCT machine)::BIGINT AS machines
FROM production_log WHERE machine_type IS NOT NULL GROUP BY machine_type
"""
DOWNTIME_BY_WEEK_CATEGORY_SQL = """
SELECT isoyear(day)::INTEGER AS iso_year, weekofyear(day)::INTEGER AS week, fault_category,
       SUM(COALESCE(downtime, 0))::DOUBLE AS downtime
FROM production_log WHERE fault_category IS NOT NULL GROUP BY 1, 2, 3
"""
DOWNTIME_BREACH_DAYS_SQL = """
SELECT day, SUM(COALESCE(downtime, 0))::DOUBLE AS downtime FROM production_log GROUP BY day
HAVING SUM(COALESCE(downtime, 0)) > 120
"""
DOWNTIME_PARETO_SQL = """
WITH g AS (
  SELECT fault_code, fault_description, fault_category, SUM(COALESCE(downtime, 0))::DOUBLE AS downtime,
         COUNT(downtime)::BIGINT AS occurrences
  FROM production_log
  WHERE fault_code IS NOT NULL AND fault_description IS NOT NULL AND fault_category IS NOT NULL
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, ROW_NUMBER() OVER w AS rank, SUM(downtime) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         SUM(downtime) OVER () AS total
  FROM g WINDOW w AS (ORDER BY downtime DESC, fault_code, fault_description, fault_category)
)
SELECT rank::BIGINT AS rank, fault_code, fault_description, fault_category, downtime, occurrences,
       CASE WHEN total = 0 THEN NULL ELSE 100 * running / total END AS cumulative_pct
FROM r
"""
DOWNTIME_PARETO_BY_MACHINE_SQL = """
WITH g AS (
  SELECT machine, fault_code, SUM(COALESCE(downtime, 0))::DOUBLE AS downtime, COUNT(*)::BIGINT AS occurrences
  FROM production_log WHERE machine IS NOT NULL AND fault_code IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, ROW_NUMBER() OVER w AS rank,
         SUM(downtime) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         SUM(downtime) OVER (PARTITION BY machine) AS total
  FROM g WINDOW w AS (PARTITION BY machine ORDER BY downtime DESC, fault_code)
)
SELECT machine, fault_code, rank::BIGINT AS rank, downtime, occurrences,
       CASE WHEN total = 0 THEN NULL ELSE 100 * running / total END AS cumulative_pct
FROM r
"""
TOP_FAULTS_PER_MACHINE_SQL = """
WITH g AS (
  SELECT machine, fault_code, SUM(downtime)::DOUBLE AS downtime, COUNT(*)::BIGINT AS stops
  FROM production_log WHERE machine IS NOT NULL AND fault_code IS NOT NULL AND downtime > 0 GROUP BY 1, 2
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY machine ORDER BY downtime DESC, fault_code)::INTEGER AS rank FROM g
)
SELECT machine, rank, fault_code, downtime, stops FROM r WHERE rank <= 3
"""
STOPPAGE_STREAKS_SQL = """
WITH d AS (
  SELECT machine, day, SUM(COALESCE(downtime, 0))::DOUBLE AS downtime
  FROM production_log WHERE machine IS NOT NULL GROUP BY 1, 2 HAVING SUM(COALESCE(downtime, 0)) > 0
), i AS (
  SELECT *, day - (ROW_NUMBER() OVER (PARTITION BY machine ORDER BY day))::INTEGER AS run FROM d
)
SELECT machine, MIN(day) AS start_day, MAX(day) AS end_day, (MAX(day) - MIN(day) + 1)::INTEGER AS days,
       SUM(downtime) AS downtime
FROM i GROUP BY machine, run
"""
