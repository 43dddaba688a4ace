"""Column expressions: integer means, month-first dates, ages and LIKE patterns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/four-digit year, one or two digits for month and day.
MONTH_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_mean(column: str) -> Column:
    """Mean of the non-null values as an integer: sum divided by count, truncated toward zero.

    Null when there is no value.  Exact for any count, since it uses integral
    division.  Use inside ``agg``.
    """
    c = f"CAST(`{column}` AS BIGINT)"
    return F.expr(f"CASE WHEN count({c}) > 0 THEN sum({c}) div count({c}) END")


def parse_month_first(c) -> Column:
    """Read ``M/D/YYYY`` text (one or two digits for month and day) as a date.

    Anything else, impossible calendar dates included, gives null.  No blanks
    are allowed around the text.
    """
    c = _col(c)
    return F.when(c.rlike(MONTH_FIRST_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def format_month_first(c) -> Column:
    """Print a date as ``MM/DD/YYYY``."""
    return F.date_format(_col(c), "MM/dd/yyyy")


def years_before(as_of, years: int) -> Column:
    """``as_of`` minus whole calendar years; February 29 becomes February 28."""
    return F.add_months(date_lit(as_of), -12 * int(years))


def completed_years(born, on) -> Column:
    """Age in completed years on a day."""
    born, on = _col(born), _col(on)
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))
    )
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def date_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def like_any(c, patterns) -> Column:
    """True when the text matches any of the case-sensitive ``%`` wildcard patterns."""
    c = _col(c)
    out = F.lit(False)
    for p in patterns:
        out = out | c.like(p)
    return out


def month_start(c) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(c), "month")


MICROS_PER_DAY = 86_400_000_000


def delay_micros(recorded_at, day) -> Column:
    """Microseconds from 00:00 UTC of ``day`` to the timestamp ``recorded_at``."""
    return F.unix_micros(_col(recorded_at)) - F.unix_date(_col(day)).cast("bigint") * MICROS_PER_DAY


def whole_days(micros) -> Column:
    """A duration in microseconds as whole days, rounded down (toward minus infinity)."""
    m = _col(micros)
    return ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint")


def several_values(column: str) -> Column:
    """Aggregate: whether a group holds more than one non-null value; cheaper than counting distinct ones."""
    return F.min(column) < F.max(column)
