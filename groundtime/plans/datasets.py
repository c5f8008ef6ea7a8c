"""Jobs that build modelling and reporting tables from confirmed turnarounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, median, struct

from groundtime.feeds import merging, reconciliation, weather
from groundtime.feeds.flight_plans import HOME_COUNTRY_PREFIX
from groundtime.feeds.rules import DEFAULT_RULES, TurnaroundRules
from groundtime.functions.times import utc_month
from groundtime.operators.shuffling import DEFAULT_SEED, split_exact
from groundtime.plans.flights import enriched_plans
from groundtime.plans.turnarounds import load_sensor_episodes
from groundtime.session import resolve_output_dir
from groundtime.sources.catalog import ROW_ID, WEATHER_REPORTS
from groundtime.sources.stages import load_stage, save_stage

VISIT_KEY = ("mode_s_hex", "start_datetime")
TRAIN_TEST_SCHEMA = (
    "mode_s_hex string, start_datetime timestamp, end_datetime timestamp, turnaroundtime_s bigint, callsign string, "
    "flight_type string, haul_type string, flight_class string, datetime timestamp, windspeed_kts double, "
    "base_viz_m double, temp_c double, cloud_height_layer_0 double, cloud_quant_layer_0 string, split string"
)


def _load_visits_with_plans(
    spark: SparkSession, data_dir: str, rules: TurnaroundRules, country_prefix: str
) -> DataFrame:
    visits_df = merging.turnarounds_to_visits(
        reconciliation.get_confirmed_turnarounds(
            *load_sensor_episodes(spark, data_dir, rules), rules
        )
    )
    return merging.with_next_plan(
        visits_df, enriched_plans(spark, data_dir, country_prefix=country_prefix)
    )


def merge_datasets(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: TurnaroundRules = DEFAULT_RULES,
    country_prefix: str = HOME_COUNTRY_PREFIX,
) -> DataFrame:
    """Build and save the modelling table: confirmed turnarounds joined to the next flight plan and latest weather."""
    weather_df = weather.cleaned(WEATHER_REPORTS.read(spark, data_dir))
    merged_df = merging.with_latest_weather(
        _load_visits_with_plans(spark, data_dir, rules, country_prefix), weather_df
    )
    return save_stage(
        merged_df, f"{resolve_output_dir(spark, output_dir)}/merged_turnarounds"
    )


def create_train_test(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    train_share: float = 0.8,
    seed: int = DEFAULT_SEED,
    rules: TurnaroundRules = DEFAULT_RULES,
    country_prefix: str = HOME_COUNTRY_PREFIX,
) -> DataFrame:
    """Split the modelling table at random and save the sets as ``train_test/split=train`` and ``split=test``."""
    output_path = resolve_output_dir(spark, output_dir)
    merged_df = merge_datasets(
        spark,
        data_dir,
        output_dir=output_path,
        rules=rules,
        country_prefix=country_prefix,
    )
    split_df = split_exact(
        merged_df, VISIT_KEY, "split", ("train", "test"), share=train_share, seed=seed
    )
    return save_stage(split_df, f"{output_path}/train_test", partition_by=["split"])


def with_row_id(df: DataFrame) -> DataFrame:
    """Add the ``row_id`` column that the models expect, as a struct of the turnaround's composite key."""
    return df.withColumn(ROW_ID, struct(*VISIT_KEY))


def read_train_test(spark: SparkSession, sets_dir: str) -> DataFrame:
    """Read the train and test sets that :func:`create_train_test` wrote to the output directory ``sets_dir``."""
    return load_stage(spark, f"{sets_dir}/train_test", TRAIN_TEST_SCHEMA)


def turnaround_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: TurnaroundRules = DEFAULT_RULES,
    country_prefix: str = HOME_COUNTRY_PREFIX,
) -> DataFrame:
    """Aggregate confirmed turnaround times by month and by the next flight's type and haul.

    The exact median keeps one counter per distinct duration. This state is bounded, because
    durations are whole seconds and the rules cap them at one day.
    """
    visits_df = _load_visits_with_plans(spark, data_dir, rules, country_prefix).fillna(
        "No plan", ["flight_type", "haul_type"]
    )
    duration = col("turnaroundtime_s")
    return visits_df.groupBy(
        utc_month(col("start_datetime")).alias("start_month"),
        "flight_type",
        "haul_type",
    ).agg(
        count("*").alias("n_turnarounds"),
        count_distinct("mode_s_hex").alias("n_aircraft"),
        avg(duration).alias("mean_s"),
        median(duration).alias("median_s"),
        F.max(duration).alias("max_s"),
    )
