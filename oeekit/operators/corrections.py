"""Correcting stored log rows: one spelling per name, catalogue fault codes, valid measures,
and re-imported rows told apart from the first import."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oeekit.functions.columns import iso_week
from oeekit.operators.entries import complete_faults
from oeekit.schema import CONTENT_COLUMNS, MEASURE_COLUMNS

NAME_COLUMNS = ["line", "machine", "operator", "product"]


def name_key(name: Column) -> Column:
    """What equal names have in common: lower case, without spaces, tabs and line breaks around."""
    return F.lower(F.btrim(name, F.lit(" \t\r\n")))


def spelling_corrections(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The texts of names and fault codes that need another spelling: (field, text, correct).

    A name takes its spelling on most log rows, the smallest of equally frequent ones. A fault
    code that the catalogue lacks takes the only catalogue code that it equals as a name.
    """
    fields = [*NAME_COLUMNS, "fault_code"]
    texts = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("text")) for c in fields])
    counts = (
        log.select(F.inline(texts))
        .where("text IS NOT NULL")
        .groupBy("field", "text")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("key", name_key(F.col("text")))
    )
    names = counts.where("field <> 'fault_code'").groupBy("field", "key").agg(
        F.min(F.struct(-F.col("rows"), F.col("text").alias("text")))["text"].alias("correct")
    )
    codes = catalogue.select(F.col("fault_code").alias("correct")).where("correct IS NOT NULL").distinct()
    single = codes.groupBy(name_key(F.col("correct")).alias("key")).agg(
        F.min("correct").alias("correct"), F.count(F.lit(1)).alias("codes")
    )
    known = names.union(single.where("codes = 1").select(F.lit("fault_code"), "key", "correct"))
    unlisted = counts.join(codes.select(F.lit("fault_code").alias("field"), F.col("correct").alias("text")), ["field", "text"], "left_anti")
    return unlisted.join(known, ["field", "key"]).where("text <> correct").select("field", "text", "correct")


def correct_rows(log: DataFrame, corrections: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Log rows with corrected names and codes, completed fault details, the ISO week of their
    day, and measures that are finite, not negative and, for scrap, at most the quantity."""
    rows = log
    for field in [*NAME_COLUMNS, "fault_code"]:
        found = corrections.where(F.col("field") == field).select(F.col("text").alias(field), F.col("correct").alias("_correct"))
        rows = rows.join(found, field, "left").withColumn(field, F.coalesce("_correct", field)).drop("_correct")
    valid = {}
    for name in MEASURE_COLUMNS:
        value = F.col(name)
        valid[name] = F.when(F.isnan(value) | (value < 0) | (value == float("inf")), 0.0).otherwise(value)
    capped = F.when(F.col("scrap") > F.col("quantity"), F.col("quantity")).otherwise(F.col("scrap"))
    cleaned = complete_faults(rows, catalogue).withColumns(valid).withColumns({"scrap": capped, "week": iso_week(F.col("day"))})
    return cleaned.select(log.columns)


def later_imports(log: DataFrame) -> DataFrame:
    """Rows whose content was stored before, with `kept_record_id`, the smallest id among the
    rows stored first.

    Content is everything but record_id and created_at, and nulls agree. Groups are aggregated
    to one row before they meet the log again.
    """
    content = F.xxhash64(*CONTENT_COLUMNS)
    groups = (
        log.groupBy(*CONTENT_COLUMNS)
        .agg(F.min(F.struct("created_at", "record_id")).alias("_first"), F.max("created_at").alias("_last"))
        .where("_last > _first.created_at")
        .withColumn("_content", content)
        .alias("g")
    )
    rows = log.withColumn("_content", content).alias("l")
    same = F.col("l._content") == F.col("g._content")
    for name in CONTENT_COLUMNS:
        same = same & F.col(f"l.{name}").eqNullSafe(F.col(f"g.{name}"))
    return (
        rows.join(groups, same)
        .where("l.created_at > g._first.created_at")
        .select(*[F.col(f"l.{c}") for c in log.columns], F.col("g._first.record_id").alias("kept_record_id"))
    )


# DuckDB statement of the clean log (expected result for tests).
_KEY = "lower(trim({}, ' ' || chr(9) || chr(10) || chr(13)))"


def _spelling(name: str) -> str:
    key = _KEY.format(name)
    return f"""
{name}s AS (
  SELECT {name} AS text, first_value({name}) OVER (PARTITION BY {key} ORDER BY COUNT(*) DESC, {name}) AS correct
  FROM production_log WHERE {name} IS NOT NULL GROUP BY {name}
)"""


CLEAN_LOG_SQL = f"""
WITH {",".join(_spelling(name) for name in NAME_COLUMNS)},
codes AS (
  SELECT {_KEY.format("fault_code")} AS key, MIN(fault_code) AS correct FROM fault_codes
  GROUP BY 1 HAVING COUNT(DISTINCT fault_code) = 1
), coded AS (
  SELECT p.* REPLACE (
    lines.correct AS line, machines.correct AS machine, operators.correct AS operator, products.correct AS product,
    CASE WHEN p.fault_code IN (SELECT fault_code FROM fault_codes) THEN p.fault_code
         ELSE COALESCE(codes.correct, p.fault_code) END AS fault_code,
    weekofyear(day)::INTEGER AS week,
    CASE WHEN isnan(downtime) OR isinf(downtime) OR downtime < 0 THEN 0 ELSE downtime END AS downtime,
    CASE WHEN isnan(quantity) OR isinf(quantity) OR quantity < 0 THEN 0 ELSE quantity END AS quantity,
    CASE WHEN isnan(scrap) OR isinf(scrap) OR scrap < 0 THEN 0 ELSE scrap END AS scrap)
  FROM production_log p
  LEFT JOIN lines ON p.line = lines.text LEFT JOIN machines ON p.machine = machines.text
  LEFT JOIN operators ON p.operator = operators.text LEFT JOIN products ON p.product = products.text
  LEFT JOIN codes ON {_KEY.format("p.fault_code")} = codes.key
), corrected AS (
  SELECT c.* REPLACE (
    CASE WHEN f.fault_code IS NOT NULL AND COALESCE(c.fault_category, 'N/A') = 'N/A' THEN f.fault_category ELSE c.fault_category END AS fault_category,
    CASE WHEN f.fault_code IS NOT NULL AND COALESCE(c.iso_category, 'N/A') = 'N/A' THEN f.iso_category ELSE c.iso_category END AS iso_category,
    CASE WHEN f.fault_code IS NOT NULL AND COALESCE(c.department, 'N/A') = 'N/A' THEN f.department ELSE c.department END AS department,
    LEAST(c.scrap, COALESCE(c.quantity, c.scrap)) AS scrap)
  FROM coded c LEFT JOIN fault_codes f ON c.fault_code = f.fault_code
)
SELECT * FROM corrected
QUALIFY created_at = MIN(created_at) OVER (PARTITION BY {", ".join(CONTENT_COLUMNS)})
"""
