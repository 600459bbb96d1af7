"""Derived model features shared by training, batch scoring and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    datediff,
    hour,
    nanvl,
    pi,
    radians,
    sin,
    sqrt,
    weekday,
)

from txn_risk.functions.times import truncate_to_day

EARTH_RADIUS_KM = 6371.0
DAYS_PER_YEAR = 365.25


def hour_of_day(timestamp: Column) -> Column:
    """Return the wall-clock hour, from 0 to 23."""
    return hour(timestamp)


def day_of_week_index(timestamp: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(truncate_to_day(timestamp))


def age_in_years(birth_date: Column, timestamp: Column) -> Column:
    """Return the age in years at `timestamp`, computed from whole days; negative if `birth_date` is later."""
    return datediff(truncate_to_day(timestamp), birth_date) / DAYS_PER_YEAR


def haversine_distance_km(
    start: tuple[Column, Column], end: tuple[Column, Column]
) -> Column:
    """Return the haversine distance in km between two (latitude, longitude) points given in degrees.

    The result is null if any coordinate is null. Near antipodes, floating-point error can push the
    haversine slightly above 1, making the arcsine NaN; that case returns half the Earth's circumference.
    """
    hav_lat, hav_lon = (_haversine(radians(b) - radians(a)) for a, b in zip(start, end))
    cos_lat_product = cos(radians(start[0])) * cos(radians(end[0]))
    half_angle = nanvl(asin(sqrt(hav_lat + cos_lat_product * hav_lon)), pi() / 2)
    return half_angle * (2 * EARTH_RADIUS_KM)


def _haversine(angle: Column) -> Column:
    half_chord = sin(angle / 2)
    return half_chord * half_chord
