"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Timestamps are ``TIMESTAMP_NTZ`` (the collector's stored clock): differences
are taken in microseconds with ``timestamp_diff``, which never applies a time
zone or a daylight-saving shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_DAY = 86_400_000_000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` on the stored clock (NULL if either is NULL)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def days_between(start: str | Column, end: str | Column) -> Column:
    return micros_between(start, end) / F.lit(MICROS_PER_DAY)


def hours_between(start: str | Column, end: str | Column) -> Column:
    return micros_between(start, end) / F.lit(MICROS_PER_HOUR)


def haversine_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance in km; NULL if any coordinate is NULL.

    The haversine term is clamped to at most 1, so rounding noise on
    near-antipodal points cannot push ``asin`` out of its domain.
    """
    p1 = F.radians(col(lat1).cast("double"))
    p2 = F.radians(col(lat2).cast("double"))
    dphi = F.radians((col(lat2) - col(lat1)).cast("double"))
    dlmb = F.radians((col(lon2) - col(lon1)).cast("double"))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def login_hour(ts: str | Column = "event_timestamp") -> Column:
    return F.hour(col(ts))


def day_of_week(ts: str | Column = "event_timestamp") -> Column:
    """Weekday 0..6 with Sunday = 0."""
    return F.dayofweek(col(ts)) - 1


def event_date(ts: str | Column = "event_timestamp") -> Column:
    """Calendar date of the stored clock."""
    return F.to_date(col(ts))


def location_label(city: str | Column = "city", country: str | Column = "country") -> Column:
    """'city, country'; NULL if either part is NULL. Padding and case are kept."""
    return F.concat(col(city), F.lit(", "), col(country))


def is_status(status: str, c: str | Column = "login_status") -> Column:
    """Exact, case-sensitive status match; NULL status never matches."""
    return F.coalesce(col(c) == F.lit(status), F.lit(False))
