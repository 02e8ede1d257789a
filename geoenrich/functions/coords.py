"""Coordinate parsing and great-circle distance as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoenrich.functions.geohash import valid_point

EARTH_RADIUS_KM = 6371.0

# A decimal number with optional sign, fraction and exponent, nothing else.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs and newlines too)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def parse_coordinate(text: Column | str) -> Column:
    """Read coordinate text as a double.

    Surrounding white space is removed; a decimal number with optional sign,
    fraction and exponent is read as such and the text ``NaN`` gives NaN.
    Anything else - null, empty, ``NA``, a decimal comma, hex or Java suffixes
    that a plain cast would accept - gives null.  Out-of-range values are kept.
    """
    col = _col(text)
    t = strip_space(col.cast("string"))
    return (
        F.when(t == F.lit("NaN"), F.lit(float("nan")))
        .when(t.rlike(_DECIMAL), t.try_cast("double"))
        .cast("double")
    )


def is_usable_point(lat: Column | str, lng: Column | str) -> Column:
    """Both coordinates non-null, not NaN and inside [-90, 90] x [-180, 180]."""
    return F.coalesce(valid_point(_col(lat), _col(lng)), F.lit(False))


def haversine_km(lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str) -> Column:
    """Great-circle distance in km on a sphere of radius 6371.0 km."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def km_to_lat_degrees(km: float) -> float:
    """Degrees of latitude covering ``km`` along a meridian."""
    return math.degrees(km / EARTH_RADIUS_KM)
