"""Date and time columns. Results never depend on the session time zone: days and hours are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

# A post time: year-month-day hour:minute:second, numeric fields with optional zero padding,
# one space between date and time.
POST_TIME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
# Month/day/year with optional zero padding.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def mdy_date(text) -> Column:
    """Date from ``M/d/yyyy`` text (padding optional); NULL when not a real date."""
    t = _col(text)
    return F.when(t.rlike(MDY_PATTERN), F.try_to_date(t, "M/d/yyyy"))


def compact_date(code) -> Column:
    """Date from a ``yyyyMMdd`` number or text; NULL when not a real date."""
    t = _col(code).cast("string")
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def post_time(text) -> Column:
    """UTC timestamp of a post time text; NULL for null, empty, date-only, 'T'-separated,
    doubly spaced or impossible values (such as 30 February)."""
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit("yyyy-M-d H:m:sXXX"))
    return F.when(t.rlike(POST_TIME_PATTERN), parsed)


def year_month_text(day) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(_col(day), "yyyy-MM")


def month_end(day) -> Column:
    """True when the date is the last calendar day of its month (29 February counts)."""
    d = _col(day)
    return d == F.last_day(d)


def week_start(day) -> Column:
    """The Monday on or before the date (date arithmetic only: dayofweek is 1 for Sunday,
    2 for Monday, ...)."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def quarter_label(day) -> Column:
    """``q<year>_<quarter>`` label of a date, such as ``q2020_3``."""
    d = _col(day)
    return F.format_string("q%d_%d", F.year(d), F.quarter(d))
