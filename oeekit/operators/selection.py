"""Narrowing the log: extent, reporting periods, dimension filters, cascading facet
values, the comparison period and full-text search.

Period filters are plain date ranges on `day` with literal bounds, so Spark pushes them
into the Parquet scan (row groups outside the range are skipped, and a log partitioned by
month prunes whole folders).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oeekit.functions.columns import plain_number, utc_wall_clock
from oeekit.operators.ordering import ranked_running_total
from oeekit.schema import LOG_SCHEMA

PRESETS = ("all", "last_7_days", "this_month", "quarter", "custom")


def log_extent(log: DataFrame) -> DataFrame:
    """Row count, first day and last day of the log before any filter (one row)."""
    return log.agg(
        F.count(F.lit(1)).alias("rows"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


def period_bounds(
    log: DataFrame,
    preset: str,
    today: dt.date | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> tuple[dt.date | None, dt.date | None]:
    """Inclusive (start, end) of a reporting period.

    'all': the log's first to last day; 'last_7_days': last day - 6 to last day (anchored
    on the data); 'this_month': first of today's month to today; 'quarter': today - 90 to
    today; 'custom': the given bounds. Presets anchored on the data fetch one row of date
    bounds; the others need no action.
    """
    if preset not in PRESETS:
        raise ValueError(f"unknown period preset {preset!r}; expected one of {PRESETS}")
    if preset in ("this_month", "quarter") and today is None:
        raise ValueError(f"preset {preset!r} needs today")
    if preset == "custom":
        if start is None or end is None:
            raise ValueError("preset 'custom' needs start and end")
        return start, end
    if preset == "this_month":
        return today.replace(day=1), today
    if preset == "quarter":
        return today - dt.timedelta(days=90), today
    bounds = log.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if bounds is None or bounds["hi"] is None:
        return None, None
    if preset == "all":
        return bounds["lo"], bounds["hi"]
    return bounds["hi"] - dt.timedelta(days=6), bounds["hi"]


def in_period(start: dt.date | None, end: dt.date | None) -> Column:
    """`day` within [start, end]; an undefined period matches nothing."""
    if start is None or end is None:
        return F.lit(False)
    return F.col("day").between(F.lit(start), F.lit(end))


def filter_period(
    log: DataFrame,
    preset: str = "all",
    today: dt.date | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Log rows whose day lies within the chosen period; all columns unchanged."""
    lo, hi = period_bounds(log, preset, today, start, end)
    return log.where(in_period(lo, hi))


def dimension_condition(
    lines: list[str] | None = None,
    machines: list[str] | None = None,
    operators: list[str] | None = None,
    products: list[str] | None = None,
) -> Column:
    """AND of exact IN-lists; None places no condition and an empty list keeps nothing.
    A null value never matches a list."""
    cond = F.lit(True)
    for col, values in (("line", lines), ("machine", machines), ("operator", operators), ("product", products)):
        if values is None:
            continue
        cond = cond & (F.col(col).isin(list(values)) if values else F.lit(False))
    return cond


def filter_dimensions(
    log: DataFrame,
    lines: list[str] | None = None,
    machines: list[str] | None = None,
    operators: list[str] | None = None,
    products: list[str] | None = None,
) -> DataFrame:
    """Log rows on the chosen lines, machines, operators and products."""
    return log.where(F.coalesce(dimension_condition(lines, machines, operators, products), F.lit(False)))


def facet_values(
    log: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    lines: list[str] | None = None,
    machines: list[str] | None = None,
    operators: list[str] | None = None,
) -> DataFrame:
    """Cascading choice lists: every line in the period; machines on the chosen lines;
    operators on the chosen lines and machines; products on the chosen lines, machines and
    operators. One row per facet and distinct non-null value with its 1-based position in
    code-point order.

    All four facets come from one scan (each row emits its facet values), and positions
    are computed with a range-partitioned sort rather than one window per facet.
    """
    rows = log
    if start is not None:
        rows = rows.where(F.col("day") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("day") <= F.lit(end))

    def chosen(col: str, values):
        # No choice places no condition, as in `filter_dimensions`.
        if values is None:
            return F.lit(True)
        return F.coalesce(F.col(col).isin(list(values)), F.lit(False)) if values else F.lit(False)

    line_ok = chosen("line", lines)
    machine_ok = line_ok & chosen("machine", machines)
    operator_ok = machine_ok & chosen("operator", operators)
    def pair(facet: str, value: Column) -> Column:
        return F.struct(F.lit(facet).alias("facet"), value.alias("value"))

    pairs = F.array(
        pair("line", F.col("line")),
        pair("machine", F.when(line_ok, F.col("machine"))),
        pair("operator", F.when(machine_ok, F.col("operator"))),
        pair("product", F.when(operator_ok, F.col("product"))),
    )
    distinct = rows.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
    ranked = ranked_running_total(
        distinct.withColumn("_one", F.lit(1.0)), [F.col("facet"), F.col("value")], "_one", "_g", "_run"
    )
    first = ranked.groupBy("facet").agg(F.min("_g").alias("_first"))
    return ranked.join(F.broadcast(first), "facet").select(
        "facet", "value", (F.col("_g") - F.col("_first") + 1).cast("int").alias("rank")
    )


def previous_bounds(start: dt.date, end: dt.date, aligned: bool = False) -> tuple[dt.date, dt.date]:
    """The comparison period just before [start, end].

    By default it has n = max(1, end - start) days, one fewer than the current period
    unless that is a single day; with `aligned` it has the same length.
    """
    if start > end:
        raise ValueError("start must not be after end")
    span = (end - start).days
    n = span + 1 if aligned else max(1, span)
    return start - dt.timedelta(days=n), start - dt.timedelta(days=1)


def previous_period(log: DataFrame, start: dt.date, end: dt.date, aligned: bool = False) -> DataFrame:
    """Log rows of the comparison period, ignoring dimension filters."""
    lo, hi = previous_bounds(start, end, aligned)
    return log.where(in_period(lo, hi))


def browse_log(log: DataFrame) -> DataFrame:
    """The whole log, newest day first, then by record id (a distributed sort)."""
    return log.orderBy(F.col("day").desc(), F.col("record_id").asc())


def _text_form(name: str, dtype) -> Column:
    col = F.col(name)
    type_name = dtype.typeName()
    if type_name == "date":
        return F.date_format(col, "yyyy-MM-dd")
    if type_name == "timestamp":
        return F.date_format(utc_wall_clock(col), "yyyy-MM-dd HH:mm:ss")
    if type_name == "double":
        return plain_number(col)
    return col.cast("string")


def search_log(log: DataFrame, pattern: str) -> DataFrame:
    """Rows where the text form of any value contains a match of `pattern`.

    Case is ignored with Unicode case folding ('électrique' finds 'Électrique'); dates
    read yyyy-MM-dd, doubles keep a decimal point and timestamps read yyyy-MM-dd HH:mm:ss
    in UTC. A null never matches; an empty pattern keeps every row.
    """
    if pattern == "":
        return log
    regex = "(?iu)" + pattern
    found = [F.coalesce(_text_form(f.name, f.dataType).rlike(regex), F.lit(False)) for f in LOG_SCHEMA.fields]
    return log.where(reduce(or_, found))


# DuckDB statements of the selection views used by the table entry points (expected
# results for tests).
LOG_EXTENT_SQL = "SELECT COUNT(*)::BIGINT AS rows, MIN(day) AS first_day, MAX(day) AS last_day FROM production_log"
FILTER_LAST_7_DAYS_SQL = """
SELECT * FROM production_log
WHERE day BETWEEN (SELECT MAX(day) - 6 FROM production_log) AND (SELECT MAX(day) FROM production_log)
"""
PREVIOUS_OF_LAST_30_DAYS_SQL = """
SELECT * FROM production_log
WHERE day BETWEEN (SELECT MAX(day) - 58 FROM production_log) AND (SELECT MAX(day) - 30 FROM production_log)
"""
FILTER_FIRST_ROW_LINE_PRODUCT_SQL = """
WITH f AS (SELECT line, product FROM production_log ORDER BY record_id LIMIT 1)
SELECT l.* FROM production_log l, f WHERE l.line = f.line AND l.product = f.product
"""
FACET_VALUES_SQL = """
WITH v AS (
  SELECT DISTINCT 'line' AS facet, line AS value FROM production_log WHERE line IS NOT NULL
  UNION SELECT DISTINCT 'machine', machine FROM production_log WHERE machine IS NOT NULL
  UNION SELECT DISTINCT 'operator', operator FROM production_log WHERE operator IS NOT NULL
  UNION SELECT DISTINCT 'product', product FROM production_log WHERE product IS NOT NULL
)
SELECT facet, value, ROW_NUMBER() OVER (PARTITION BY facet ORDER BY value)::INTEGER AS rank FROM v
"""
SEARCH_ELECTRIQUE_OR_CAPTEUR_SQL = """
SELECT * FROM production_log
WHERE list_bool_or([
  regexp_matches(CAST(record_id AS VARCHAR), '(?i)électrique|capteur'),
  regexp_matches(strftime(day, '%Y-%m-%d'), '(?i)électrique|capteur'),
  regexp_matches(CAST(week AS VARCHAR), '(?i)électrique|capteur'),
  regexp_matches(line, '(?i)électrique|capteur'),
  regexp_matches(machine, '(?i)électrique|capteur'),
  regexp_matches(machine_type, '(?i)électrique|capteur'),
  regexp_matches(operator, '(?i)électrique|capteur'),
  regexp_matches(fault_code, '(?i)électrique|capteur'),
  regexp_matches(fault_category, '(?i)électrique|capteur'),
  regexp_matches(iso_category, '(?i)électrique|capteur'),
  regexp_matches(department, '(?i)électrique|capteur'),
  regexp_matches(fault_description, '(?i)électrique|capteur'),
  regexp_matches(CAST(downtime AS VARCHAR), '(?i)électrique|capteur'),
  regexp_matches(product, '(?i)électrique|capteur'),
  regexp_matches(CAST(quantity AS VARCHAR), '(?i)électrique|capteur'),
  regexp_matches(CAST(scrap AS VARCHAR), '(?i)électrique|capteur'),
  regexp_matches(strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S'), '(?i)électrique|capteur')
])
"""
BROWSE_LOG_SQL = "SELECT * FROM production_log ORDER BY day DESC, record_id ASC"
