"""Column expressions for classifying flights by airport, distance and callsign."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, coalesce, cos, lit, radians, sin, sqrt, when

# Mean radius of the Earth, and the maximum distance of a short-haul flight.
EARTH_RADIUS_KM = 6371.009
SHORT_HAUL_KM = 1000

# An airline's callsign is its three-letter designator followed by a flight number.
AIRLINE_CALLSIGN_PATTERN = r"\A\p{L}{3}\p{Nd}"


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance between two points in degrees, or null if any coordinate is invalid.

    The haversines to the second point and to its antipode are both computed directly, which keeps
    the result accurate at every distance, symmetric, and exactly 0 for equal points.
    """
    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    half_delta_lon = radians(lon2 - lon1) / 2
    haversine = (
        sin(radians(lat2 - lat1) / 2) ** 2 + cos_lat_product * sin(half_delta_lon) ** 2
    )
    antipode_haversine = (
        sin(radians(lat2 + lat1) / 2) ** 2 + cos_lat_product * cos(half_delta_lon) ** 2
    )
    is_valid = (
        (F.abs(lat1) <= 90)
        & (F.abs(lat2) <= 90)
        & (F.abs(lon1) < math.inf)
        & (F.abs(lon2) < math.inf)
    )
    return when(
        is_valid,
        atan2(sqrt(haversine), sqrt(antipode_haversine)) * (2 * EARTH_RADIUS_KM),
    )


def flight_type(origin: Column, dest: Column, country_prefix: str) -> Column:
    """Return ``Domestic`` if both airport codes start with the prefix, else ``International``."""
    is_domestic = origin.startswith(country_prefix) & dest.startswith(country_prefix)
    return when(is_domestic, "Domestic").otherwise("International")


def haul_type(distance_km: Column) -> Column:
    """Return ``Short Haul`` or ``Long Haul``, or ``Unknown`` if the distance is null."""
    category = when(distance_km <= SHORT_HAUL_KM, "Short Haul").when(
        distance_km.isNotNull(), "Long Haul"
    )
    return category.otherwise("Unknown")


def is_airline_callsign(callsign: Column) -> Column:
    """Return whether a callsign starts with three letters and a digit, in any Unicode script. Never null."""
    return coalesce(callsign.rlike(AIRLINE_CALLSIGN_PATTERN), lit(False))


def callsign_prefix(callsign: Column) -> Column:
    """Return the first three characters, which identify the operator in an airline callsign."""
    return callsign.substr(1, 3)
