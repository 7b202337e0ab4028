"""Small column expressions built only from Spark's built-in functions.

Everything here stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip01(c: Column) -> Column:
    """Limit a ratio to [0, 1]."""
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def nz(c: Column | str) -> Column:
    """Null as 0.0 (measures are summed with missing values counting as nothing)."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0.0))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0 (ANSI-safe)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(F.try_divide(num, den))


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den, or null when den is 0."""
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(F.try_divide(num, den))


def dpmo(scrap: Column, quantity: Column) -> Column:
    """Defects per million opportunities, one opportunity per unit made."""
    return F.lit(1_000_000.0) * scrap / F.greatest(F.lit(1.0), quantity)


def sigma_level(dpmo_col: Column) -> Column:
    """Short-term sigma level from DPMO (Schmidt-Launsby approximation).

    0.8406 + sqrt(29.37 - 2.221 * ln(max(1, dpmo))), limited to [0, 6]; when the square
    root's argument is negative (very poor quality) the level is 0 rather than NaN.
    """
    radicand = F.lit(29.37) - F.lit(2.221) * F.log(F.greatest(F.lit(1.0), dpmo_col))
    raw = F.lit(0.8406) + F.sqrt(radicand)
    return F.when(radicand < 0, F.lit(0.0)).otherwise(
        F.least(F.greatest(raw, F.lit(0.0)), F.lit(6.0))
    )


def iso_week(day: Column) -> Column:
    """ISO-8601 week number of a date."""
    return F.weekofyear(day)


def iso_year(day: Column) -> Column:
    """ISO-8601 week-based year of a date (2025-12-29 belongs to 2026)."""
    return F.extract(F.lit("YEAROFWEEK"), day).cast("int")


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ, whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


# The characters Java's regex class \s matches: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITESPACE = " \t\n\u000b\f\r"


def strip_ws(c: Column) -> Column:
    """Text without leading and trailing whitespace."""
    return F.btrim(c, F.lit(WHITESPACE))


def drop_ws(c: Column) -> Column:
    """Text with every whitespace character removed."""
    return F.translate(c, WHITESPACE, "")


def blank(c: Column) -> Column:
    """True for null, empty or whitespace-only text."""
    return c.isNull() | (F.length(strip_ws(c)) == 0)


def plain_number(value: Column) -> Column:
    """The shortest decimal text of a double, with a decimal point and never an exponent."""
    text = value.cast("string")
    digits = F.rtrim(F.replace(F.regexp_extract(text, r"^-?([\d.]+)E", 1), F.lit("."), F.lit("")), F.lit("0"))
    point = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int") + 1  # digits before the decimal point
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    large = F.concat(F.rpad(digits, point, "0"), F.lit("."), F.greatest(F.substr(digits, point + 1), F.lit("0")))
    moved = F.concat(F.regexp_extract(text, "^-?", 0), F.when(point <= 0, small).otherwise(large))
    return F.when(F.contains(text, F.lit("E")), moved).otherwise(text)
