"""Cleaning, enrichment and classification of filed flight plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from groundtime.functions.aviation import (
    callsign_prefix,
    flight_type,
    great_circle_km,
    haul_type,
    is_airline_callsign,
)
from groundtime.functions.values import ensure_suffix, null_if_contains
from groundtime.operators.columns import without_nan
from groundtime.operators.lookup import LookupTable, build_deduplicated_lookup
from groundtime.session import run_concurrently

# ICAO code prefix of domestic airports.
HOME_COUNTRY_PREFIX = "EG"
# Status codes containing this sentinel are treated as missing.
MISSING_STATUS = "255"
# The value of ``milcivil`` for a civil flight.
CIVIL_CODE = "C"


def cleaned(plans: DataFrame) -> DataFrame:
    """Append the closing bracket to truncated routes and replace missing status codes with null."""
    return plans.withColumns(
        {
            "route_grex": ensure_suffix(col("route_grex"), "]"),
            "scs": null_if_contains(col("scs"), MISSING_STATUS),
        }
    )


def build_airport_lookup(airports: DataFrame) -> LookupTable:
    """Build a lookup of airport coordinates keyed by ICAO code, keeping the first entry for duplicate codes."""
    coordinates = without_nan(
        airports.select("row_id", "icao_code", "latitude_deg", "longitude_deg")
    )
    return build_deduplicated_lookup(coordinates, "icao_code", ["row_id"])


def with_distance(plans: DataFrame, airport_lookup: LookupTable) -> DataFrame:
    """Add ``origin_lat, origin_lon, dest_lat, dest_lon`` and the great-circle ``distance_km`` between them."""
    for endpoint in ("origin", "dest"):
        column_mapping = {
            f"{endpoint}_lat": "latitude_deg",
            f"{endpoint}_lon": "longitude_deg",
        }
        plans = airport_lookup.attach(
            plans, col(endpoint), column_mapping, spread_by=["row_id"]
        )
    distance = great_circle_km(
        *map(col, ("origin_lat", "origin_lon", "dest_lat", "dest_lon"))
    )
    return plans.withColumn("distance_km", distance)


def filter_civil(plans: DataFrame) -> DataFrame:
    """Keep plans that are marked civil or have an airline callsign."""
    return plans.filter(
        (col("milcivil") == CIVIL_CODE) | is_airline_callsign(col("callsign"))
    )


def classify_routes(
    plans: DataFrame,
    airport_lookup: LookupTable,
    country_prefix: str = HOME_COUNTRY_PREFIX,
) -> DataFrame:
    """Clean raw plans, filter to civil flights, and add ``flight_type`` and ``haul_type``. Supports streaming input."""
    return with_distance(filter_civil(cleaned(plans)), airport_lookup).select(
        *plans.columns,
        flight_type(col("origin"), col("dest"), country_prefix).alias("flight_type"),
        haul_type(col("distance_km")).alias("haul_type"),
    )


def build_airline_lookup(plans: DataFrame) -> LookupTable:
    """Build a lookup of the distinct prefixes of airline-style callsigns."""
    callsign = col("callsign")
    operator = callsign_prefix(callsign).alias("operator")
    return LookupTable.of(
        plans.filter(is_airline_callsign(callsign)).select(operator).distinct(),
        "operator",
    )


def with_operator_class(plans: DataFrame, airline_lookup: LookupTable) -> DataFrame:
    """Add ``flight_class``: ``Commercial`` if the callsign prefix matches an airline, else ``Non-Commercial``."""
    joined = airline_lookup.attach(
        plans,
        callsign_prefix(col("callsign")),
        {"_airline": "operator"},
        spread_by=["row_id"],
    )
    flight_class = when(col("_airline").isNotNull(), "Commercial").otherwise(
        "Non-Commercial"
    )
    return joined.withColumn("flight_class", flight_class).drop("_airline")


def enrich_flight_plans(
    plans: DataFrame, airports: DataFrame, country_prefix: str = HOME_COUNTRY_PREFIX
) -> DataFrame:
    """Return cleaned civil flight plans enriched with ``flight_type``, ``haul_type`` and ``flight_class``."""
    spark = plans.sparkSession
    airport_lookup, airline_lookup = run_concurrently(
        spark,
        lambda: build_airport_lookup(airports),
        lambda: build_airline_lookup(plans),
    )
    return with_operator_class(
        classify_routes(plans, airport_lookup, country_prefix), airline_lookup
    )
