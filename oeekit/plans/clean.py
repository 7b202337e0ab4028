"""Building a clean copy of the stored log, with the removed rows kept beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oeekit.operators.corrections import correct_rows, later_imports, spelling_corrections
from oeekit.plans.scratch import materialize


def build_clean_log(spark: SparkSession, log: DataFrame, catalogue: DataFrame, clean_table: str, removed_table: str) -> DataFrame:
    """Store corrected log rows without re-imports as the new table `clean_table` and return it.

    `removed_table` takes the re-imported rows, each with the smallest record_id of the equal
    rows that stayed. The log itself isn't changed, and cleaning a clean log changes nothing.
    """
    corrections = materialize(spelling_corrections(log, catalogue), "corrections")
    corrected = materialize(correct_rows(log, corrections, catalogue), "corrected-log")
    later_imports(corrected).write.saveAsTable(removed_table)
    corrected.join(spark.table(removed_table).select("record_id"), "record_id", "left_anti").select(
        log.columns
    ).write.saveAsTable(clean_table)
    return spark.table(clean_table)
