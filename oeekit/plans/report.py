"""The period report: a summary table (period, day count and eight headline KPIs) and a
daily table (mean factors with a colour band), written together."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oeekit.config import DEFAULT_CONFIG, OeeConfig
from oeekit.operators.breakdowns import period_report_daily
from oeekit.operators.kpis import kpis_from_groups
from oeekit.operators.oee import grain_with_flag, oee_grain

SUMMARY_COLUMNS = [
    "first_day",
    "last_day",
    "days",
    "oee",
    "availability",
    "performance",
    "quality",
    "total_quantity",
    "scrap_pct",
    "sigma",
    "mtbf",
]


def report_summary(log: DataFrame, cfg: OeeConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: the log's first and last day with the KPI values of the same names."""
    bounds = [F.min("day").alias("first_day"), F.max("day").alias("last_day")]
    return kpis_from_groups(grain_with_flag(log, cfg), [], cfg, bounds).select(*SUMMARY_COLUMNS)


def write_period_report(log: DataFrame, folder: str, cfg: OeeConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """Write the summary and daily tables as Parquet under `folder` (`summary/`, `daily/`)
    and return them as read back."""
    spark = log.sparkSession
    summary = report_summary(log, cfg)
    daily = period_report_daily(oee_grain(log, cfg))
    summary.coalesce(1).write.mode("errorifexists").parquet(posixpath.join(folder, "summary"))
    daily.write.mode("errorifexists").parquet(posixpath.join(folder, "daily"))
    return (
        spark.read.parquet(posixpath.join(folder, "summary")),
        spark.read.parquet(posixpath.join(folder, "daily")),
    )
