"""Global rank and running total over a sorted DataFrame without funnelling it through
one task.

A window with an ORDER BY but no PARTITION BY moves every row to a single partition. For
tables whose size grows with the log (such as Pareto groups keyed by free-text fault
descriptions) this helper instead:

1. sorts with a range-partitioned shuffle (Spark samples the keys to balance the ranges),
2. stores each row once with its partition and its position inside it, since another run of
   the sort could draw other ranges,
3. aggregates per partition a row count and a value sum (one row per partition),
4. turns those into offsets with a window over the per-partition rows only (their number
   is bounded by the shuffle partition count, so broadcasting them is safe), and
5. adds the offsets to the position and to a running sum inside each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oeekit.plans.scratch import materialize


def ranked_running_total(
    df: DataFrame,
    order: list[Column],
    value: str,
    rank_col: str = "rank",
    running_col: str = "running",
    total_col: str | None = None,
) -> DataFrame:
    """Add a 1-based global `rank_col` in `order` and `running_col`, the sum of `value`
    over all rows ranked at or before each row; with `total_col`, also the sum of `value`
    over all rows."""
    numbered = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    tagged = materialize(numbered, "ranked")
    per_part = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.coalesce(F.col(value), F.lit(0.0))).alias("_s")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_s0"),
        F.sum("_s").over(Window.partitionBy()).alias("_total"),
    )
    inside = Window.partitionBy("_part").orderBy("_pos")
    running_inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumns(
        {
            "_r": F.row_number().over(inside),
            "_run": F.sum(F.coalesce(F.col(value), F.lit(0.0))).over(running_inside),
        }
    )
    joined = local.join(F.broadcast(offsets), "_part")
    out = joined.withColumns(
        {rank_col: (F.col("_n0") + F.col("_r")).cast("bigint"), running_col: F.col("_s0") + F.col("_run")}
    )
    if total_col is not None:
        out = out.withColumnRenamed("_total", total_col)
    return out.drop("_part", "_pos", "_n0", "_s0", "_r", "_run", "_total")
