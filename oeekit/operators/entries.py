"""Hand-keyed entries and fault enrichment from the catalogue.

The catalogue is a small dimension: joins on the fault code are equi-joins that Spark
broadcasts from its size statistics, with a sort-merge join beyond the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oeekit.functions.columns import iso_week
from oeekit.schema import TEXT_DEFAULT

ACCEPTED_COLUMNS = [
    "entry_id",
    "day",
    "week",
    "line",
    "machine",
    "machine_type",
    "operator",
    "product",
    "fault_code",
    "fault_category",
    "iso_category",
    "department",
    "fault_description",
    "downtime",
    "quantity",
    "scrap",
]


def _catalogue_cols(catalogue: DataFrame) -> DataFrame:
    return catalogue.select(
        F.col("fault_code").alias("_code"),
        F.col("fault_category").alias("_category"),
        F.col("iso_category").alias("_iso"),
        F.col("department").alias("_department"),
        F.col("fault_description").alias("_description"),
    )


def judge_entries(entries: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Entries with their catalogue row (if any) and `reason`, the first rule they break,
    or null when they can be stored: negative_measure, scrap_above_quantity,
    unknown_fault_code (null or not exactly a catalogue code)."""
    cat = _catalogue_cols(catalogue)
    joined = entries.join(cat, entries["fault_code"] == cat["_code"], "left")
    q, s, d = F.col("quantity"), F.col("scrap"), F.col("downtime")
    reason = (
        F.when((q < 0) | (s < 0) | (d < 0), "negative_measure")
        .when(s > q, "scrap_above_quantity")
        .when(F.col("_code").isNull(), "unknown_fault_code")
    )
    return joined.withColumn("reason", reason)


def accepted_entries(judged: DataFrame) -> DataFrame:
    """Log-shaped rows for the storable entries.

    machine_type is 'N/A'; category, ISO class and department come from the catalogue;
    the description is the entry's note unless it is null or empty (whitespace-only notes
    are kept); measures become doubles; week is the ISO week of the day.
    """
    note = F.col("fault_description")
    return judged.where(F.col("reason").isNull()).select(
        "entry_id",
        "day",
        iso_week(F.col("day")).alias("week"),
        "line",
        "machine",
        F.lit(TEXT_DEFAULT).alias("machine_type"),
        "operator",
        "product",
        "fault_code",
        F.col("_category").alias("fault_category"),
        F.col("_iso").alias("iso_category"),
        F.col("_department").alias("department"),
        F.when(note.isNull() | (note == ""), F.col("_description")).otherwise(note).alias("fault_description"),
        F.col("downtime").cast("double"),
        F.col("quantity").cast("double"),
        F.col("scrap").cast("double"),
    )


def entry_rejects(judged: DataFrame) -> DataFrame:
    """Entries that cannot be stored, with the first rule each breaks."""
    return judged.where(F.col("reason").isNotNull()).select("entry_id", "reason")


def enrich_log_faults(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Complete missing fault category, ISO class and department of log rows.

    For rows whose code is exactly a catalogue code, each of the three that is null or
    'N/A' takes the catalogue value; everything else stays as stored.
    """
    return complete_faults(log, catalogue).select("record_id", "fault_code", "fault_category", "iso_category", "department")


def complete_faults(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Log rows with all their columns, completed as `enrich_log_faults` says."""
    cat = _catalogue_cols(catalogue)
    joined = log.join(cat, log["fault_code"] == cat["_code"], "left")

    def fill(col: str, cat_col: str):
        c = F.col(col)
        missing = c.isNull() | (c == TEXT_DEFAULT)
        return F.when(F.col("_code").isNotNull() & missing, F.col(cat_col)).otherwise(c)

    filled = {"fault_category": "_category", "iso_category": "_iso", "department": "_department"}
    return joined.withColumns({col: fill(col, cat_col) for col, cat_col in filled.items()}).select(log.columns)


# DuckDB statements of entry checks and fault enrichment (expected results for tests).
ENRICH_LOG_FAULTS_SQL = """
SELECT p.record_id, p.fault_code,
       CASE WHEN c.fault_code IS NOT NULL AND (p.fault_category IS NULL OR p.fault_category = 'N/A')
            THEN c.fault_category ELSE p.fault_category END AS fault_category,
       CASE WHEN c.fault_code IS NOT NULL AND (p.iso_category IS NULL OR p.iso_category = 'N/A')
            THEN c.iso_category ELSE p.iso_category END AS iso_category,
       CASE WHEN c.fault_code IS NOT NULL AND (p.department IS NULL OR p.department = 'N/A')
            THEN c.department ELSE p.department END AS department
FROM production_log p LEFT JOIN fault_codes c ON p.fault_code = c.fault_code
"""
_JUDGED_ENTRIES = """
WITH j AS (
  SELECT e.*, c.fault_code AS known, c.fault_category AS c_category, c.iso_category AS c_iso,
         c.department AS c_department, c.fault_description AS c_description,
         CASE WHEN e.quantity < 0 OR e.scrap < 0 OR e.downtime < 0 THEN 'negative_measure'
              WHEN e.scrap > e.quantity THEN 'scrap_above_quantity'
              WHEN c.fault_code IS NULL THEN 'unknown_fault_code' END AS reason
  FROM manual_entries e LEFT JOIN fault_codes c ON e.fault_code = c.fault_code
)
"""
APPEND_MANUAL_ENTRIES_SQL = (
    _JUDGED_ENTRIES
    + """
SELECT entry_id, day, weekofyear(day)::INTEGER AS week, line, machine, 'N/A' AS machine_type, operator, product,
       fault_code, c_category AS fault_category, c_iso AS iso_category, c_department AS department,
       CASE WHEN fault_description IS NULL OR fault_description = '' THEN c_description ELSE fault_description END
         AS fault_description,
       downtime::DOUBLE AS downtime, quantity::DOUBLE AS quantity, scrap::DOUBLE AS scrap
FROM j WHERE reason IS NULL
"""
)
MANUAL_ENTRY_REJECTS_SQL = _JUDGED_ENTRIES + "SELECT entry_id, reason FROM j WHERE reason IS NOT NULL"
