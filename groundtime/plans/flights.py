"""Jobs that enrich flight plans and summarise their airports and callsigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from groundtime.feeds import flight_plans
from groundtime.feeds.flight_plans import HOME_COUNTRY_PREFIX
from groundtime.functions.aviation import callsign_prefix, is_airline_callsign
from groundtime.operators.ordering import with_row_number
from groundtime.operators.rows import distinct_keys, drop_null_rows
from groundtime.session import resolve_output_dir
from groundtime.sources.catalog import AIRPORTS, FLIGHT_PLANS, ROW_ID, read_all
from groundtime.sources.csv_tables import read_exported_csv, write_csv


def enriched_plans(
    spark: SparkSession, data_dir: str, *, country_prefix: str = HOME_COUNTRY_PREFIX
) -> DataFrame:
    """Classify civil flight plans as domestic or international, short or long haul, and commercial or not."""
    return flight_plans.enrich_flight_plans(
        *read_all(spark, data_dir, FLIGHT_PLANS, AIRPORTS), country_prefix
    )


def plan_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    country_prefix: str = HOME_COUNTRY_PREFIX,
) -> DataFrame:
    """Classify civil flight plans and export them as CSV."""
    plans_df = enriched_plans(spark, data_dir, country_prefix=country_prefix)
    write_csv(
        plans_df,
        f"{resolve_output_dir(spark, output_dir)}/plan_features.csv",
        index=ROW_ID,
    )
    return plans_df


def plan_features_literal(
    spark: SparkSession, data_dir: str, *, country_prefix: str = HOME_COUNTRY_PREFIX
) -> DataFrame:
    """Classify civil flight plans with the legacy operator rule, which marks every flight as non-commercial."""
    plans_df, airports_df = read_all(spark, data_dir, FLIGHT_PLANS, AIRPORTS)
    routes_df = flight_plans.classify_routes(
        plans_df, flight_plans.build_airport_lookup(airports_df), country_prefix
    )
    return routes_df.withColumn("flight_class", lit("Non-Commercial"))


def resume_plan_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    saved_path: str | None = None,
) -> DataFrame:
    """Load exported flight plan features instead of recomputing them.

    If ``saved_path`` is given, the input tables are not read. Otherwise :func:`plan_features` runs the export first.
    """
    if saved_path is None:
        export_dir = resolve_output_dir(spark, output_dir)
        plan_features(spark, data_dir, output_dir=export_dir)
        saved_path = f"{export_dir}/plan_features.csv"
    return read_exported_csv(spark, saved_path)


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance between each flight plan's origin and destination airports."""
    plans_df, airports_df = read_all(spark, data_dir, FLIGHT_PLANS, AIRPORTS)
    return flight_plans.with_distance(
        plans_df.select(ROW_ID, "origin", "dest"),
        flight_plans.build_airport_lookup(airports_df),
    )


def distinct_endpoints(
    spark: SparkSession, data_dir: str, *, country_prefix: str = HOME_COUNTRY_PREFIX
) -> DataFrame:
    """Return the distinct origin and destination airports, numbered in ICAO code order, with a domestic flag."""
    codes_df = distinct_keys(
        FLIGHT_PLANS.read(spark, data_dir), ["origin", "dest"], "icao_code"
    )
    flagged_df = codes_df.withColumn(
        "domestic", col("icao_code").startswith(country_prefix)
    )
    return with_row_number(flagged_df, ["icao_code"], "sort_pos", start=1)


def partition_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct callsign with an airline-style flag, its prefix and its flight plan count."""
    plans_df = drop_null_rows(FLIGHT_PLANS.read(spark, data_dir), ["callsign"])
    callsign = col("callsign")
    return plans_df.groupBy(callsign).agg(
        is_airline_callsign(callsign).alias("airline_style"),
        callsign_prefix(callsign).alias("prefix"),
        count("*").alias("n_plans"),
    )
