"""Date and time expressions.

Release dates arrive as free text. A value counts as a date only when, with
outer white space removed, it reads ``Y-M-D`` with a four-digit year and a one-
or two-digit month and day that name a real calendar day. ``try_cast`` alone is
too lenient (it accepts ``2019`` and ``2019-03-07 10:00``), so one regular
expression picks out text of that shape (empty otherwise) and only that is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# The same shape with optional outer white space; group 1 is the date text.
PADDED_YMD_PATTERN = r"^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$"
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Removes leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_ymd_date(c) -> Column:
    """Text to a date when it is a real ``Y-M-D`` calendar day, else NULL."""
    return F.regexp_extract(_col(c), PADDED_YMD_PATTERN, 1).try_cast("date")


def decade(date_col) -> Column:
    """``floor(year / 10) * 10`` as a bigint."""
    return (F.floor(F.year(_col(date_col)) / 10) * 10).cast("bigint")


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")
