"""Date rules: release-date parsing, integer day keys and track age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

# Whole-text patterns with ASCII digits only; \A and \z so a final line break never matches.
FULL_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
BARE_YEAR_PATTERN = r"\A[0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_kind(c) -> Column:
    """Classify release text: 'full', 'year', 'error' (well-shaped, no such day) or 'none'."""
    col = _col(c)
    full_shape = col.rlike(FULL_DATE_PATTERN)
    year_shape = col.rlike(BARE_YEAR_PATTERN)
    year_zero = F.substring(col, 1, 4) == F.lit("0000")
    parsed = F.try_to_date(col, "yyyy-MM-dd")
    return (F.when(col.isNull(), F.lit("none"))
             .when(full_shape & year_zero, F.lit("none"))
             .when(full_shape & parsed.isNotNull(), F.lit("full"))
             .when(full_shape, F.lit("error"))
             .when(year_shape & ~year_zero, F.lit("year"))
             .otherwise(F.lit("none")))


def parse_release_date(c) -> Column:
    """Full dates as themselves, a bare year as 1 January, anything else null."""
    col = _col(c)
    kind = release_kind(col)
    return (F.when(kind == "full", F.try_to_date(col, "yyyy-MM-dd"))
             .when(kind == "year", F.try_to_date(F.concat(col, F.lit("-01-01")), "yyyy-MM-dd")))


def date_key(c) -> Column:
    """The calendar day of a date or timestamp as the integer yyyymmdd."""
    col = _col(c)
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def date_key_text(c) -> Column:
    """The same key written as eight digits, as text."""
    return F.date_format(_col(c), "yyyyMMdd")


def track_age(release_date, in_year: int = 2024) -> Column:
    """Years between the release year and ``in_year``; null for an unknown release."""
    return (F.lit(in_year) - F.year(_col(release_date))).cast("int")


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-free timestamp literal with exactly this wall-clock value.

    Built from text, so neither the Python process's nor the session's time zone can shift it
    (a Python datetime literal is read in the process's local zone).
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def month_start(batch: int, year: int = 2024) -> dt.datetime:
    """First instant of the month after monthly load ``batch`` (batch b stands for month b)."""
    month = batch + 1
    return dt.datetime(year + (month - 1) // 12, (month - 1) % 12 + 1, 1)
