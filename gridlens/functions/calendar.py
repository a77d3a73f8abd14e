"""Calendar columns in UTC.

Stored times are instants.  These builders derive calendar fields from epoch
microseconds, so the result is UTC whatever the session time zone is, and every
expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_MS = 1_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_ms(ts: Column | str) -> Column:
    """Timestamp truncated to the millisecond: the precision of a stored key."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_MS)))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC clock hour holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def date_start(d: Column) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * _MICROS_PER_DAY)


def month_start(ts: Column | str) -> Column:
    """Midnight UTC on the first day of the month holding ``ts``."""
    return date_start(F.trunc(utc_date(ts), "month"))


def hour_of_day(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_month(ts: Column | str) -> Column:
    """UTC month number, 1 to 12."""
    return F.month(utc_date(ts))


def is_weekend(ts: Column | str) -> Column:
    """True on Saturday and Sunday (UTC)."""
    # dayofweek: 1 = Sunday ... 7 = Saturday
    return F.dayofweek(utc_date(ts)).isin(1, 7)


def season_factor(ts: Column | str) -> Column:
    """1.2 in December to February and June to August, otherwise 0.9."""
    return F.when(utc_month(ts).isin(12, 1, 2, 6, 7, 8), F.lit(1.2)).otherwise(F.lit(0.9))


def daily_factor(ts: Column | str) -> Column:
    """Time-of-day load factor: 0.6 for hours 0-5, 1.3 for 6-9, 1.5 for 18-21, else 1.0."""
    h = hour_of_day(ts)
    return (
        F.when(h.between(0, 5), F.lit(0.6))
        .when(h.between(6, 9), F.lit(1.3))
        .when(h.between(18, 21), F.lit(1.5))
        .otherwise(F.lit(1.0))
    )


def weekend_factor(ts: Column | str, consumer_type: Column | str = "consumer_type") -> Column:
    """1.0 on weekdays; at weekends 0.6 for ``industrial`` and 1.2 for any other type."""
    ctype = _col(consumer_type)
    weekend = F.when(ctype.eqNullSafe("industrial"), F.lit(0.6)).otherwise(F.lit(1.2))
    return F.when(is_weekend(ts), weekend).otherwise(F.lit(1.0))
