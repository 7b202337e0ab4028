"""Checks on the stored log: rows that break the write rules, re-imported copies and rows
stored long after the day they describe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oeekit.functions.columns import iso_week, strip_ws, utc_date
from oeekit.schema import CONTENT_COLUMNS


def _bad_measure(name: str) -> Column:
    c = F.col(name)
    return c.isNull() | F.isnan(c) | (c < 0) | (c == F.lit(float("inf")))


def log_quality_checks(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per log row and rule it breaks.

    bad_measure: a null, negative, NaN or infinite measure; scrap_above_quantity;
    unknown_fault_code: a code other than null, '' and 'N/A' missing from the catalogue
    (exact text); week_mismatch: a null week or one that is not the ISO week of the day.
    The catalogue join is an equi-join on the code; Spark broadcasts the catalogue when its
    size statistics are under the broadcast threshold and falls back to a sort-merge join
    otherwise.
    """
    codes = catalogue.select(F.col("fault_code").alias("_known")).distinct()
    joined = log.join(codes, log["fault_code"] == codes["_known"], "left")
    code = F.col("fault_code")
    rules = F.array(
        F.when(_bad_measure("downtime") | _bad_measure("quantity") | _bad_measure("scrap"), F.lit("bad_measure")),
        F.when(F.col("scrap") > F.col("quantity"), F.lit("scrap_above_quantity")),
        F.when(
            code.isNotNull() & (code != "") & (code != "N/A") & F.col("_known").isNull(),
            F.lit("unknown_fault_code"),
        ),
        F.when(
            F.col("week").isNull() | (F.col("week") != iso_week(F.col("day"))), F.lit("week_mismatch")
        ),
    )
    return joined.select("record_id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


def fault_code_corrections(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Log fault codes that miss the catalogue only by letter case or surrounding
    whitespace, with the catalogue code they stand for, their row count and downtime.

    Such rows are left out of every per-code analysis (codes compare exactly), so this is
    the list to clean. Codes are counted first (one row per distinct code), then matched
    against the catalogue on the normalised code.
    """

    def norm(c: Column) -> Column:
        return F.upper(strip_ws(c))

    codes = (
        log.where(F.col("fault_code").isNotNull())
        .groupBy("fault_code")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.coalesce("downtime", F.lit(0.0))).alias("downtime"))
    )
    known = catalogue.groupBy(norm(F.col("fault_code")).alias("_norm")).agg(F.min("fault_code").alias("catalogue_code"))
    exact = catalogue.select(F.col("fault_code").alias("_exact"))
    return (
        codes.join(known, norm(codes["fault_code"]) == known["_norm"])
        .join(exact, codes["fault_code"] == exact["_exact"], "left_anti")
        .select("fault_code", "catalogue_code", "rows", "downtime")
    )


def duplicate_report_files(report_lines: DataFrame) -> DataFrame:
    """Uploaded report files whose content repeats another file's exactly, under another
    name: importing both stores every row twice. One row per such file with `copy_of`,
    the smallest file name holding the same content, and its number of lines.

    Files are first grouped by a fingerprint (line count and sums of independent hashes
    of their (line_no, text) pairs), computed by partial aggregation, so no file is
    gathered in one task. Within a fingerprint group every file is then compared line by
    line with the group's first file through an equi-join on (fingerprint, line_no, text),
    so only exact copies are reported and no pairs of files are formed.
    """
    lines = report_lines.select("file", "line_no", "text").distinct()
    pair = F.struct("line_no", "text")
    low32 = F.lit(0xFFFFFFFF)
    h64 = F.xxhash64(pair)
    # Sums of 32-bit pieces cannot overflow a bigint below 2^31 lines per file.
    prints = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(h64.bitwiseAND(low32)).alias("_h1"),
        F.sum(F.shiftrightunsigned(h64, 32)).alias("_h2"),
        F.sum(F.hash(pair).cast("bigint").bitwiseAND(low32)).alias("_h3"),
    )
    fp = ["lines", "_h1", "_h2", "_h3"]
    firsts = prints.groupBy(*fp).agg(F.min("file").alias("copy_of"), F.count(F.lit(1)).alias("_files"))
    candidates = prints.join(firsts.where(F.col("_files") > 1), fp).where(F.col("file") != F.col("copy_of"))
    cand_lines = lines.join(candidates.select("file", "copy_of", "lines"), "file")
    first_lines = lines.select(F.col("file").alias("copy_of"), "line_no", F.col("text").alias("_first_text"))
    matched = (
        cand_lines.join(first_lines, ["copy_of", "line_no"])
        .where(F.col("text") == F.col("_first_text"))
        .groupBy("file", "copy_of", "lines")
        .agg(F.count(F.lit(1)).alias("_matched"))
    )
    return matched.where(F.col("_matched") == F.col("lines")).select("file", "copy_of", "lines")


def duplicate_log_rows(log: DataFrame) -> DataFrame:
    """Groups of two or more rows with identical content (all columns but record_id and
    created_at; two nulls agree): first id, number of copies, all ids ascending and the
    first and last storage time.

    A count of content hashes, combined before its shuffle, finds the rows that can have a
    copy; ids are gathered for those only.
    """
    hashed = log.withColumn("_content", F.xxhash64(*CONTENT_COLUMNS))
    repeated = hashed.groupBy("_content").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_content")
    groups = hashed.join(repeated, "_content", "left_semi").groupBy(*CONTENT_COLUMNS).agg(
        F.min("record_id").alias("first_record_id"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("record_id")).alias("record_ids"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "first_record_id", "copies", "record_ids", "first_created_at", "last_created_at"
    )


def duplicate_copies(log: DataFrame) -> DataFrame:
    """Long form of `duplicate_log_rows`: one row per row that has an identical copy,
    with the first id of its group and the group's size. Nothing is collected into an
    array, so a very large group costs no more than a count."""
    groups = log.groupBy(*CONTENT_COLUMNS).agg(
        F.min("record_id").alias("first_record_id"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") >= 2)
    return log.join(groups, [log[c].eqNullSafe(groups[c]) for c in CONTENT_COLUMNS], "inner").select(
        log["record_id"], "first_record_id", "copies"
    )


def late_rows(log: DataFrame, max_lag_days: int = 2) -> DataFrame:
    """Rows stored more than `max_lag_days` after their production day (UTC calendar)."""
    lag = F.datediff(utc_date(F.col("created_at")), F.col("day")).cast("int")
    return log.select("record_id", "day", "created_at", lag.alias("lag_days")).where(
        F.col("lag_days") > max_lag_days
    )


# DuckDB statements of the audits (expected results for tests).
LOG_QUALITY_CHECKS_SQL = """
WITH l AS (
  SELECT p.*, c.fault_code AS known FROM production_log p LEFT JOIN fault_codes c ON p.fault_code = c.fault_code
)
SELECT record_id, 'bad_measure' AS rule FROM l
WHERE downtime IS NULL OR quantity IS NULL OR scrap IS NULL OR isnan(downtime) OR isnan(quantity) OR isnan(scrap)
   OR isinf(downtime) OR isinf(quantity) OR isinf(scrap) OR downtime < 0 OR quantity < 0 OR scrap < 0
UNION ALL SELECT record_id, 'scrap_above_quantity' FROM l WHERE scrap > quantity
UNION ALL SELECT record_id, 'unknown_fault_code' FROM l
WHERE fault_code IS NOT NULL AND fault_code <> '' AND fault_code <> 'N/A' AND known IS NULL
UNION ALL SELECT record_id, 'week_mismatch' FROM l WHERE week IS NULL OR week <> weekofyear(day)
"""
DUPLICATE_LOG_ROWS_SQL = """
SELECT MIN(record_id) AS first_record_id, COUNT(*)::BIGINT AS copies, list(record_id ORDER BY record_id) AS record_ids,
       MIN(created_at) AS first_created_at, MAX(created_at) AS last_created_at
FROM production_log
GROUP BY day, week, line, machine, machine_type, operator, fault_code, fault_category, iso_category,
         department, fault_description, downtime, product, quantity, scrap
HAVING COUNT(*) >= 2
"""
LATE_ROWS_SQL = """
SELECT record_id, day, created_at, datediff('day', day, CAST(timezone('UTC', created_at) AS DATE))::INTEGER AS lag_days
FROM production_log
WHERE datediff('day', day, CAST(timezone('UTC', created_at) AS DATE)) > 2
"""
FAULT_CODE_CORRECTIONS_SQL = """
WITH codes AS (
  SELECT fault_code, COUNT(*)::BIGINT AS rows, SUM(COALESCE(downtime, 0))::DOUBLE AS downtime
  FROM production_log WHERE fault_code IS NOT NULL GROUP BY fault_code
), known AS (
  SELECT upper(trim(fault_code, ' \t\n\r' || chr(11) || chr(12))) AS norm, MIN(fault_code) AS catalogue_code
  FROM fault_codes GROUP BY 1
)
SELECT c.fault_code, k.catalogue_code, c.rows, c.downtime
FROM codes c JOIN known k ON upper(trim(c.fault_code, ' \t\n\r' || chr(11) || chr(12))) = k.norm
WHERE c.fault_code NOT IN (SELECT fault_code FROM fault_codes)
"""
DUPLICATE_REPORT_FILES_SQL = """
WITH lines AS (SELECT DISTINCT file, line_no, text FROM report_lines),
content AS (
  SELECT file, COUNT(*)::BIGINT AS lines, string_agg(line_no || chr(1) || text, chr(2) ORDER BY line_no) AS body
  FROM lines GROUP BY file
),
firsts AS (SELECT body, MIN(file) AS copy_of FROM content GROUP BY body)
SELECT c.file, f.copy_of, c.lines FROM content c JOIN firsts f USING (body) WHERE c.file <> f.copy_of
"""
