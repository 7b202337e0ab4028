"""Faults that come back on the same machine soon after a stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def recurring_faults(log: DataFrame, window: int = 7) -> DataFrame:
    """How often a fault stops the same machine again within `window` days.

    Per machine and fault code: the days with such a stop, those of them followed by another
    one 1 to `window` days later, and their share in percent. Stops of the log's last `window`
    days aren't judged, since their time isn't over. Rows are reduced to one per machine, code
    and day before they are put in order.
    """
    stops = log.where("machine IS NOT NULL AND fault_code IS NOT NULL AND downtime > 0")
    days = stops.select("machine", "fault_code", "day").distinct()
    following = F.lead("day").over(Window.partitionBy("machine", "fault_code").orderBy("day"))
    last_day = log.select(F.max("day")).scalar()
    judged = days.withColumn("_next", following).where(F.col("day") <= F.date_sub(last_day, window))
    return (
        judged.groupBy("machine", "fault_code")
        .agg(
            F.count(F.lit(1)).alias("stop_days"),
            F.count_if(F.col("_next") <= F.date_add("day", window)).alias("returned"),
        )
        .withColumn("return_pct", F.lit(100.0) * F.col("returned") / F.col("stop_days"))
    )


# DuckDB statement of the analysis (expected result for tests).
RECURRING_FAULTS_SQL = """
WITH days AS (
  SELECT DISTINCT machine, fault_code, day FROM production_log
  WHERE machine IS NOT NULL AND fault_code IS NOT NULL AND downtime > 0
), judged AS (
  SELECT *, EXISTS (
    SELECT 1 FROM days n WHERE n.machine = d.machine AND n.fault_code = d.fault_code
      AND n.day BETWEEN d.day + 1 AND d.day + 7
  ) AS returned
  FROM days d WHERE day <= (SELECT MAX(day) FROM production_log) - 7
)
SELECT machine, fault_code, COUNT(*)::BIGINT AS stop_days, COUNT(*) FILTER (WHERE returned)::BIGINT AS returned,
       100.0 * COUNT(*) FILTER (WHERE returned)::DOUBLE / COUNT(*) AS return_pct
FROM judged GROUP BY machine, fault_code
"""
