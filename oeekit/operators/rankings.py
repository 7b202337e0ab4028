"""Best and worst machines by mean OEE.

Both use a distributed top-k (`orderBy(...).limit(k)` plans as TakeOrderedAndProject), so
the machine list is never sorted in one task however many machines there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oeekit.operators.breakdowns import oee_by_machine
from oeekit.operators.oee import with_grain

# Means that agree to 9 decimals count as a tie; ties go to the smaller machine code.
_TIE_DECIMALS = 9


def _rank_key():
    return F.round(F.col("oee"), _TIE_DECIMALS)


def best_machines(grain: DataFrame, k: int = 3) -> DataFrame:
    """The k machines with the highest mean OEE, flagged when they meet the 80 % target."""
    means = oee_by_machine(grain).withColumn("_key", _rank_key())
    top = means.orderBy(F.col("_key").desc(), F.col("machine").asc()).limit(k)
    pos = F.row_number().over(Window.orderBy(F.col("_key").desc(), F.col("machine").asc()))
    return top.select(
        pos.cast("int").alias("rank"), "machine", "oee", (F.col("oee") >= 0.8).alias("meets_target")
    )


def worst_machines(grain: DataFrame, k: int = 3) -> DataFrame:
    """The k machines at the bottom of the best-first ranking, with their position in the
    full ranking (the lowest OEE has the largest rank), flagged when below the 60 % floor."""
    means = oee_by_machine(grain).withColumn("_key", _rank_key())
    total = means.select(F.count(F.lit(1))).scalar()
    bottom = means.orderBy(F.col("_key").asc(), F.col("machine").desc()).limit(k)
    from_end = F.row_number().over(Window.orderBy(F.col("_key").asc(), F.col("machine").desc()))
    return bottom.select(
        (total - from_end + 1).cast("int").alias("rank"),
        "machine",
        "oee",
        (F.col("oee") < 0.6).alias("below_floor"),
    )


# DuckDB statements of the rankings (expected results for tests).
_RANKED_MACHINES = """
, means AS (SELECT machine, AVG(oee) AS oee FROM grain GROUP BY machine)
, ranked AS (
  SELECT ROW_NUMBER() OVER (ORDER BY ROUND(oee, 9) DESC, machine ASC)::INTEGER AS rank, machine, oee,
         COUNT(*) OVER () AS n
  FROM means
)
"""
BEST_MACHINES_SQL = with_grain(
    _RANKED_MACHINES + "SELECT rank, machine, oee, oee >= 0.8 AS meets_target FROM ranked WHERE rank <= 3"
)
WORST_MACHINES_SQL = with_grain(
    _RANKED_MACHINES + "SELECT rank, machine, oee, oee < 0.6 AS below_floor FROM ranked WHERE rank > n - 3"
)
