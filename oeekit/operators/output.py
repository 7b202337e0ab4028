"""Output and scrap: units made per day and line, scrap rates per day, product and machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oeekit.config import DEFAULT_CONFIG, OeeConfig
from oeekit.functions.columns import nz, ratio_or_zero


def _output_by(log: DataFrame, keys: list[str]) -> DataFrame:
    kept = log
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(
        F.sum(nz("quantity")).alias("quantity"), F.sum(nz("scrap")).alias("scrap")
    )


def _scrap_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("scrap_pct", ratio_or_zero(F.lit(100.0) * F.col("scrap"), F.col("quantity")))


def output_by_day(log: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily quantity, scrap, good units and scrap rate against the daily capacity T x R."""
    sums = _scrap_pct(_output_by(log, ["day"]))
    return sums.select(
        "day",
        "quantity",
        "scrap",
        (F.col("quantity") - F.col("scrap")).alias("good"),
        "scrap_pct",
        F.lit(float(cfg.daily_capacity)).alias("capacity"),
    )


def output_by_day_line(log: DataFrame) -> DataFrame:
    """Units produced per day and line."""
    return _output_by(log, ["day", "line"]).select("day", "line", "quantity")


def _flagged(log: DataFrame, key: str, cfg: OeeConfig) -> DataFrame:
    return _scrap_pct(_output_by(log, [key])).withColumn(
        "above_ceiling", F.col("scrap_pct") > F.lit(float(cfg.max_scrap_pct))
    )


def scrap_by_day(log: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily scrap rate as a ratio of sums, flagged against the scrap ceiling."""
    return _flagged(log, "day", cfg).select("day", "scrap_pct", "above_ceiling")


def scrap_by_product(log: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scrap rate per product, flagged when strictly above the ceiling."""
    return _flagged(log, "product", cfg)


def scrap_by_machine(log: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scrap rate per machine, flagged when strictly above the ceiling."""
    return _flagged(log, "machine", cfg)


# DuckDB statements of the output views (expected results for tests).
OUTPUT_BY_DAY_SQL = """
WITH s AS (SELECT day, SUM(COALESCE(quantity, 0))::DOUBLE AS quantity, SUM(COALESCE(scrap, 0))::DOUBLE AS scrap
           FROM production_log GROUP BY day)
SELECT day, quantity, scrap, quantity - scrap AS good,
       CASE WHEN quantity = 0 THEN 0::DOUBLE ELSE 100 * scrap / quantity END AS scrap_pct, 24000::DOUBLE AS capacity
FROM s
"""
OUTPUT_BY_DAY_LINE_SQL = """
SELECT day, line, SUM(COALESCE(quantity, 0))::DOUBLE AS quantity
FROM production_log WHERE line IS NOT NULL GROUP BY day, line
"""
SCRAP_BY_DAY_SQL = """
WITH s AS (SELECT day, SUM(COALESCE(quantity, 0))::DOUBLE AS quantity, SUM(COALESCE(scrap, 0))::DOUBLE AS scrap
           FROM production_log GROUP BY day),
p AS (SELECT day, CASE WHEN quantity = 0 THEN 0::DOUBLE ELSE 100 * scrap / quantity END AS scrap_pct FROM s)
SELECT day, scrap_pct, scrap_pct > 3 AS above_ceiling FROM p
"""


def _scrap_by_sql(key: str) -> str:
    return f"""
WITH s AS (SELECT {key}, SUM(COALESCE(quantity, 0))::DOUBLE AS quantity, SUM(COALESCE(scrap, 0))::DOUBLE AS scrap
           FROM production_log WHERE {key} IS NOT NULL GROUP BY {key}),
p AS (SELECT *, CASE WHEN quantity = 0 THEN 0::DOUBLE ELSE 100 * scrap / quantity END AS scrap_pct FROM s)
SELECT {key}, quantity, scrap, scrap_pct, scrap_pct > 3 AS above_ceiling FROM p
"""


SCRAP_BY_PRODUCT_SQL = _scrap_by_sql("product")
SCRAP_BY_MACHINE_SQL = _scrap_by_sql("machine")
