"""UTC calendar fields computed from epoch arithmetic.

Every report in the archive is stated in UTC. Spark's ``hour``/``date_format`` follow the
session time zone, and a round trip through ``TIMESTAMP_NTZ`` is ambiguous in a daylight-saving
fall-back hour, so these helpers derive the fields from ``unix_micros`` instead. The result does
not depend on ``spark.sql.session.timeZone`` and stays inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# English weekday names, Monday first (index 1 is Monday, 7 is Sunday).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _micros(ts: Column, shift_hours: int = 0) -> Column:
    micros = F.unix_micros(ts)
    if shift_hours:
        micros = micros - F.lit(shift_hours * MICROS_PER_HOUR)
    return micros


def utc_day_number(ts: Column, shift_hours: int = 0) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of ``ts - shift_hours``.

    The numerator is an exact multiple of the divisor, so the double division is exact.
    """
    micros = _micros(ts, shift_hours)
    whole = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return (whole / F.lit(MICROS_PER_DAY)).cast("long")


def utc_date(ts: Column, shift_hours: int = 0) -> Column:
    """UTC calendar date of ``ts`` shifted back by ``shift_hours`` (a day that starts later)."""
    return F.date_from_unix_date(utc_day_number(ts, shift_hours).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day in UTC, 0 to 23, as ``int``."""
    return (F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_hour_text(ts: Column) -> Column:
    """Hour of day in UTC as two digits, ``'00'`` to ``'23'``."""
    return F.lpad(utc_hour(ts).cast("string"), 2, "0")


def utc_day_index(ts: Column) -> Column:
    """Weekday in UTC, 1 for Monday up to 7 for Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(utc_day_number(ts) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def weekday_name_of_index(day_index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), day_index)


def utc_weekday_name(ts: Column) -> Column:
    """English weekday name in UTC, unpadded (``'Monday'``)."""
    return weekday_name_of_index(utc_day_index(ts))


def utc_month_name(ts: Column) -> Column:
    """English month name in UTC, unpadded (``'January'``)."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(utc_date(ts)))


def utc_year_text(ts: Column) -> Column:
    """Four-digit UTC year as a string."""
    return F.lpad(F.year(utc_date(ts)).cast("string"), 4, "0")


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of ``ts``, as a date."""
    return F.trunc(utc_date(ts), "month")


def utc_day_start(ts: Column, shift_hours: int = 0) -> Column:
    """Start instant of the (shifted) UTC day holding ``ts``."""
    start = utc_day_number(ts, shift_hours) * F.lit(MICROS_PER_DAY) + F.lit(shift_hours * MICROS_PER_HOUR)
    return F.timestamp_micros(start)


def utc_instant(text: str) -> Column:
    """A timestamp literal for an ISO date or date-time read as UTC, whatever the session zone."""
    value = datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))
