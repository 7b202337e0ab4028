"""Moving average, least-squares trend and forecast of daily OEE, and per-machine trends.

The series have one row per calendar day with data, so the ordered windows here run over
at most a few hundred rows per series whatever the size of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oeekit.operators.oee import with_grain


def oee_moving_average(daily: DataFrame, rows: int = 7) -> DataFrame:
    """Daily OEE with its trailing mean over `rows` rows (gaps between days are skipped;
    the first rows average fewer values)."""
    frame = Window.orderBy("day").rowsBetween(-(rows - 1), Window.currentRow)
    return daily.select("day", "oee", F.avg("oee").over(frame).alias("moving_avg"))


def _indexed(series: DataFrame, by: list[str]) -> DataFrame:
    order = Window.partitionBy(*by).orderBy("day") if by else Window.orderBy("day")
    return series.withColumn("i", (F.row_number().over(order) - 1).cast("double"))


def _fit(indexed: DataFrame, by: list[str]) -> DataFrame:
    return (
        indexed.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.max("day").alias("last_day"),
            F.regr_slope("oee", "i").alias("slope"),
            F.regr_intercept("oee", "i").alias("intercept"),
        )
        .where(F.col("days") >= 3)
        .withColumn("direction", F.when(F.col("slope") > 0, "up").otherwise("down"))
    )


def oee_trend(daily: DataFrame) -> DataFrame:
    """Ordinary least-squares line of daily OEE on the row index 0..n-1; one row when the
    series has at least 3 days."""
    return _fit(_indexed(daily, []), []).select("days", "last_day", "slope", "intercept", "direction")


def oee_forecast(trend: DataFrame, horizon: int = 7) -> DataFrame:
    """Extend the trend line `horizon` days past the last day (not clipped to [0, 1])."""
    steps = trend.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return steps.select(
        F.col("h").cast("int"),
        F.date_add("last_day", F.col("h")).alias("day"),
        (F.col("intercept") + F.col("slope") * (F.col("days") - 1 + F.col("h"))).alias("forecast"),
    )


def forecast_backtest(daily: DataFrame, horizon: int = 7) -> DataFrame:
    """How far the trend forecast would have been off, had it been made on every past day.

    Each day with at least two earlier ones gets the line through the series so far, extended
    `horizon` calendar days, and is compared with the days that the series has. Returns, per
    distance h, the number of comparisons, the mean absolute and the mean signed error, and the
    mean absolute error of repeating the last value instead.
    """
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = _indexed(daily, []).withColumns(
        {"slope": F.regr_slope("oee", "i").over(so_far), "intercept": F.regr_intercept("oee", "i").over(so_far)}
    )
    steps = lines.where("i >= 2").select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    forecasts = steps.select(
        F.col("h").cast("int").alias("h"),
        F.date_add("day", F.col("h")).alias("day"),
        (F.col("intercept") + F.col("slope") * (F.col("i") + F.col("h"))).alias("forecast"),
        F.col("oee").alias("last_value"),
    )
    error = F.col("forecast") - F.col("oee")
    return (
        forecasts.join(daily.select("day", "oee"), "day")
        .groupBy("h")
        .agg(
            F.count(F.lit(1)).alias("comparisons"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(F.col("last_value") - F.col("oee"))).alias("last_value_error"),
        )
    )


def machine_oee_trend(grain: DataFrame) -> DataFrame:
    """Per machine, the least-squares trend of its daily mean OEE over its own days.

    The series is built with one aggregation per machine-day; the index window is
    partitioned by machine.
    """
    series = grain.groupBy("machine", "day").agg(F.avg("oee").alias("oee"))
    return _fit(_indexed(series, ["machine"]), ["machine"]).select(
        "machine", "days", "slope", "intercept", "direction"
    )


# DuckDB statements of the trend views over the daily series (expected results for tests).
_DAILY = """
, daily AS (SELECT day, AVG(oee) AS oee FROM grain GROUP BY day)
, indexed AS (SELECT *, (ROW_NUMBER() OVER (ORDER BY day) - 1)::DOUBLE AS i FROM daily)
, fit AS (
  SELECT COUNT(*)::BIGINT AS days, MAX(day) AS last_day, REGR_SLOPE(oee, i) AS slope, REGR_INTERCEPT(oee, i) AS intercept
  FROM indexed
)
"""
OEE_MOVING_AVERAGE_SQL = with_grain(
    _DAILY
    + "SELECT day, oee, AVG(oee) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg FROM daily"
)
OEE_TREND_SQL = with_grain(
    _DAILY
    + "SELECT days, last_day, slope, intercept, CASE WHEN slope > 0 THEN 'up' ELSE 'down' END AS direction "
    "FROM fit WHERE days >= 3"
)
OEE_FORECAST_SQL = with_grain(
    _DAILY
    + """
SELECT h::INTEGER AS h, (last_day + h::INTEGER) AS day, intercept + slope * (days - 1 + h) AS forecast
FROM fit, range(1, 8) t(h) WHERE days >= 3
"""
)
FORECAST_BACKTEST_SQL = with_grain(
    """
, daily AS (SELECT day, AVG(oee) AS oee FROM grain GROUP BY day)
, indexed AS (SELECT *, (ROW_NUMBER() OVER (ORDER BY day) - 1)::DOUBLE AS i FROM daily)
, forecasts AS (
  SELECT (k.day + h::INTEGER) AS day, h, ANY_VALUE(k.oee) AS last_value,
         REGR_INTERCEPT(p.oee, p.i) + REGR_SLOPE(p.oee, p.i) * (k.i + h) AS forecast
  FROM indexed k JOIN indexed p ON p.i <= k.i, range(1, 8) t(h)
  WHERE k.i >= 2 GROUP BY k.day, k.i, h
)
SELECT h::INTEGER AS h, COUNT(*)::BIGINT AS comparisons, AVG(ABS(forecast - oee)) AS mean_abs_error,
       AVG(forecast - oee) AS bias, AVG(ABS(last_value - oee)) AS last_value_error
FROM forecasts JOIN daily USING (day) GROUP BY h
"""
)
MACHINE_OEE_TREND_SQL = with_grain(
    """
, series AS (SELECT machine, day, AVG(oee) AS oee FROM grain GROUP BY machine, day)
, indexed AS (SELECT *, (ROW_NUMBER() OVER (PARTITION BY machine ORDER BY day) - 1)::DOUBLE AS i FROM series)
, fit AS (SELECT machine, COUNT(*)::BIGINT AS days, REGR_SLOPE(oee, i) AS slope, REGR_INTERCEPT(oee, i) AS intercept
          FROM indexed GROUP BY machine)
SELECT machine, days, slope, intercept, CASE WHEN slope > 0 THEN 'up' ELSE 'down' END AS direction
FROM fit WHERE days >= 3
"""
)
