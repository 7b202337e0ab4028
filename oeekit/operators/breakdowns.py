"""Rollups of the OEE grain: per day, machine, product, operator, line and the long-form
matrices (machine x week, product x day, operator x product, machine x day).

All of them average grain rows directly (never averaging an earlier rollup), so a rolled-up
OEE is the plain mean of grain OEE values, not the product of mean factors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oeekit.config import DEFAULT_CONFIG, OeeConfig
from oeekit.functions.columns import iso_week, iso_year
from oeekit.operators.oee import RATIOS, mean_ratios, with_grain


def oee_by_day(grain: DataFrame) -> DataFrame:
    """Mean of the four ratios per day: the daily series behind trends and forecasts.
    Days without grain rows are absent (gaps are not filled)."""
    return mean_ratios(grain, ["day"]).select("day", *RATIOS)


def oee_by_machine(grain: DataFrame) -> DataFrame:
    """Mean OEE and its three factors per machine, with the number of grain rows."""
    return mean_ratios(grain, ["machine"]).select("machine", *RATIOS, "grain_rows")


def _mean_oee_flagged(grain: DataFrame, key: str, cfg: OeeConfig) -> DataFrame:
    return (
        grain.groupBy(key)
        .agg(F.avg("oee").alias("oee"))
        .withColumn("meets_floor", F.lit(100.0) * F.col("oee") >= F.lit(float(cfg.min_oee_pct)))
    )


def oee_by_product(grain: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean OEE per product, flagged when it meets the OEE floor."""
    return _mean_oee_flagged(grain, "product", cfg)


def oee_by_operator(grain: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean OEE per operator, flagged when it meets the OEE floor."""
    return _mean_oee_flagged(grain, "operator", cfg)


def operator_profile(grain: DataFrame) -> DataFrame:
    """Per operator, the four mean ratios in percent as a long table (radar data)."""
    means = mean_ratios(grain, ["operator"])
    pct = means.select("operator", *[(F.lit(100.0) * F.col(r)).alias(r) for r in RATIOS])
    return pct.unpivot("operator", RATIOS, "factor", "pct")


def oee_machine_week(grain: DataFrame, with_year: bool = False, wide_form: bool = False) -> DataFrame:
    """Mean OEE per machine and ISO week of the grain day.

    Without `with_year`, equal week numbers of different years merge (iso_year is null);
    with it, weeks are kept apart by their ISO week-based year. The long form (one row per
    machine and week) is the default; `wide_form` pivots to one column per week.
    """
    year = iso_year(F.col("day")) if with_year else F.lit(None).cast("int")
    keyed = grain.select("machine", year.alias("iso_year"), iso_week(F.col("day")).alias("week"), "oee")
    long_form = keyed.groupBy("machine", "iso_year", "week").agg(F.avg("oee").alias("oee"))
    if not wide_form:
        return long_form
    # Columns read W02 (or 2026-W02 with the year).
    week_label = F.concat(F.lit("W"), F.lpad(F.col("week").cast("string"), 2, "0"))
    column = F.concat_ws("-", F.col("iso_year").cast("string"), week_label)
    return wide(long_form.withColumn("_col", column), "machine", "_col", "oee")


def oee_product_day(grain: DataFrame, wide_form: bool = False) -> DataFrame:
    """Mean OEE per product and day; missing cells are absent (long form) or null (with
    `wide_form`, one column per day)."""
    long_form = grain.groupBy("product", "day").agg(F.avg("oee").alias("oee"))
    if not wide_form:
        return long_form
    return wide(long_form.withColumn("_col", F.date_format("day", "yyyy-MM-dd")), "product", "_col", "oee")


def oee_by_line(grain: DataFrame) -> DataFrame:
    """Mean OEE and factors per production line, with its number of distinct machines."""
    return grain.groupBy("line").agg(
        *[F.avg(r).alias(r) for r in RATIOS], F.count_distinct("machine").alias("machines")
    )


def operator_product_oee(grain: DataFrame) -> DataFrame:
    """Operator x product matrix of mean OEE in long form, with grain row counts."""
    return mean_ratios(grain, ["operator", "product"], ["oee"])


def oee_machine_day(grain: DataFrame) -> DataFrame:
    """Machine x day matrix of the four mean ratios, in long form."""
    return mean_ratios(grain, ["machine", "day"]).select("machine", "day", *RATIOS)


def period_report_daily(grain: DataFrame) -> DataFrame:
    """Daily table of the period report: mean factors with a colour band."""
    band = F.when(F.col("oee") >= 0.8, "good").when(F.col("oee") >= 0.6, "fair").otherwise("poor")
    return oee_by_day(grain).withColumn("band", band)


def wide(long_df: DataFrame, row_key: str, column_key: str, value: str, column_values=None) -> DataFrame:
    """Pivot a long matrix to one column per `column_key` value.

    Pass `column_values` to skip the extra pass that discovers them; the long form stays
    the main output because a day or week axis grows without bound.
    """
    grouped = long_df.groupBy(row_key)
    pivoted = grouped.pivot(column_key, column_values) if column_values is not None else grouped.pivot(column_key)
    return pivoted.agg(F.first(value))


# DuckDB statements of the rollups (expected results for tests); `grain` is the grain CTE.
OEE_BY_DAY_SQL = with_grain(
    "SELECT day, AVG(oee) AS oee, AVG(availability) AS availability, AVG(performance) AS performance, "
    "AVG(quality) AS quality FROM grain GROUP BY day"
)
OEE_BY_MACHINE_SQL = with_grain(
    "SELECT machine, AVG(oee) AS oee, AVG(availability) AS availability, AVG(performance) AS performance, "
    "AVG(quality) AS quality, COUNT(*) AS grain_rows FROM grain GROUP BY machine"
)
OEE_BY_PRODUCT_SQL = with_grain(
    "SELECT product, AVG(oee) AS oee, 100 * AVG(oee) >= 60 AS meets_floor FROM grain GROUP BY product"
)
OEE_BY_OPERATOR_SQL = with_grain(
    "SELECT operator, AVG(oee) AS oee, 100 * AVG(oee) >= 60 AS meets_floor FROM grain GROUP BY operator"
)
OPERATOR_PROFILE_SQL = with_grain(
    """
SELECT operator, 'oee' AS factor, 100 * AVG(oee) AS pct FROM grain GROUP BY operator
UNION ALL SELECT operator, 'availability', 100 * AVG(availability) FROM grain GROUP BY operator
UNION ALL SELECT operator, 'performance', 100 * AVG(performance) FROM grain GROUP BY operator
UNION ALL SELECT operator, 'quality', 100 * AVG(quality) FROM grain GROUP BY operator
"""
)
OEE_MACHINE_WEEK_SQL = with_grain(
    "SELECT machine, NULL::INTEGER AS iso_year, weekofyear(day)::INTEGER AS week, AVG(oee) AS oee "
    "FROM grain GROUP BY machine, weekofyear(day)"
)
OEE_PRODUCT_DAY_SQL = with_grain("SELECT product, day, AVG(oee) AS oee FROM grain GROUP BY product, day")
OEE_BY_LINE_SQL = with_grain(
    "SELECT line, AVG(oee) AS oee, AVG(availability) AS availability, AVG(performance) AS performance, "
    "AVG(quality) AS quality, COUNT(DISTINCT machine) AS machines FROM grain GROUP BY line"
)
OPERATOR_PRODUCT_OEE_SQL = with_grain(
    "SELECT operator, product, AVG(oee) AS oee, COUNT(*) AS grain_rows FROM grain GROUP BY operator, product"
)
OEE_MACHINE_DAY_SQL = with_grain(
    "SELECT machine, day, AVG(oee) AS oee, AVG(availability) AS availability, AVG(performance) AS performance, "
    "AVG(quality) AS quality FROM grain GROUP BY machine, day"
)
PERIOD_REPORT_DAILY_SQL = with_grain(
    """
SELECT day, AVG(oee) AS oee, AVG(availability) AS availability, AVG(performance) AS performance,
       AVG(quality) AS quality,
       CASE WHEN AVG(oee) >= 0.8 THEN 'good' WHEN AVG(oee) >= 0.6 THEN 'fair' ELSE 'poor' END AS band
FROM grain GROUP BY day
"""
)
