"""Jobs that load, clean and validate the raw feeds."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, timestamp_seconds

from groundtime.feeds import adsb, flight_plans, radar, weather
from groundtime.functions.times import parse_positional_timestamp, utc_month
from groundtime.operators.columns import find_empty_columns, union_with_source_label
from groundtime.operators.summaries import approx_distinct_counts
from groundtime.session import checkpoint, run_concurrently, resolve_output_dir
from groundtime.sources.catalog import (
    ADSB_MESSAGES,
    FEATURE_FILES,
    FLIGHT_PLANS,
    RADAR_FILES,
    RADAR_PLOTS,
    ROW_ID,
    WEATHER_REPORTS,
    read_all,
)
from groundtime.sources.csv_records import MAX_COLUMNS
from groundtime.sources.deliveries import ParsedBatch
from groundtime.sources.stages import load_stage, save_stage


@dataclass(frozen=True)
class Feeds:
    """The five raw feeds, with their cleaned DataFrames exposed as properties."""

    radar_plots: DataFrame
    adsb_messages: DataFrame
    weather_reports: DataFrame
    flight_plans: DataFrame
    feature_files: ParsedBatch
    saved_pings: DataFrame | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, pings_path: str | None = None
    ) -> Feeds:
        """Load all feeds, failing if one is missing or lacks a required column.

        If ``pings_path`` is set, reuse the cleaned pings saved there by an earlier run.
        """
        sources = (
            RADAR_PLOTS,
            ADSB_MESSAGES,
            WEATHER_REPORTS,
            FLIGHT_PLANS,
            FEATURE_FILES,
        )
        saved_pings = (
            load_stage(spark, pings_path, adsb.PING_SCHEMA) if pings_path else None
        )
        return cls(*read_all(spark, data_dir, *sources), saved_pings)

    def with_pings_saved(self, path: str) -> Feeds:
        """Save the cleaned pings to ``path`` and return a new instance that reads them from there."""
        return replace(self, saved_pings=save_stage(self.adsb, path))

    @cached_property
    def radar(self) -> DataFrame:
        """The numbered radar tracks. Computed on first access, because numbering triggers a Spark job."""
        return radar.tracks(radar.with_parsed_time(self.radar_plots))

    @property
    def adsb(self) -> DataFrame:
        """The ground pings, read from the saved copy if available."""
        return (
            adsb.ground_pings(self.adsb_messages)
            if self.saved_pings is None
            else self.saved_pings
        )

    @property
    def weather(self) -> DataFrame:
        """The parsed, valid weather reports."""
        return weather.cleaned(self.weather_reports)

    @property
    def plans(self) -> DataFrame:
        """The cleaned flight plans."""
        return flight_plans.cleaned(self.flight_plans)

    @property
    def features(self) -> DataFrame:
        """The valid records from the monthly feature files."""
        return self.feature_files.accepted

    def row_counts(self) -> DataFrame:
        """Return each feed's row count before and after cleaning as ``feed, rows_in, rows_out``."""
        feeds = {
            "radar": (self.radar_plots, self.radar),
            "adsb": (self.adsb_messages, self.adsb),
            "weather": (self.weather_reports, self.weather),
            "plans": (self.flight_plans, self.plans),
            "features": (self.feature_files.lines, self.features),
        }

        def count_rows(raw_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
            combined_df = raw_df.selectExpr("true AS is_raw").union(
                cleaned_df.selectExpr("false")
            )
            return combined_df.selectExpr(
                "count_if(is_raw) AS rows_in", "count_if(NOT is_raw) AS rows_out"
            )

        return union_with_source_label(
            {feed: count_rows(*dfs) for feed, dfs in feeds.items()}, "feed"
        )


def save_with_quarantine(
    batch: ParsedBatch, name: str, output_dir: str | None = None
) -> DataFrame:
    """Save a batch's valid rows as table ``name`` and its malformed lines as ``quarantine/<name>``.

    The saved table includes every named column; the result has only ``file_name`` and the declared columns.
    """
    spark = batch.parsed.sparkSession
    output_path, batch = resolve_output_dir(spark, output_dir), batch.saved(
        resolve_output_dir(spark)
    )
    saved_df, _ = run_concurrently(
        spark,
        lambda: save_stage(batch.accepted, f"{output_path}/{name}"),
        lambda: save_stage(batch.rejected, f"{output_path}/quarantine/{name}"),
    )
    return saved_df.select("file_name", *batch.declared)


def ingest_radar_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Parse a batch of radar CSV files, keeping addresses as strings and quarantining malformed lines."""
    return save_with_quarantine(
        RADAR_FILES.read(spark, data_dir, max_columns), "radar_delivery", output_dir
    )


def ingest_plans_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV file or folder ``flight_plans.csv``, whose records may span lines, into a typed table.

    No plan is lost or merged with another: a quote inside a bare field is text, and an enclosed field that never
    closes is an error. Text comes back as written, and unknown columns are kept as text. The table is saved as
    ``flight_plans.parquet``, so that ``output_dir`` can serve other jobs as their data folder.
    """
    plans_df = FLIGHT_PLANS.read_csv(
        spark, f"{data_dir}/{FLIGHT_PLANS.name}.csv", infer_numbers=False
    )
    return save_stage(
        plans_df, f"{resolve_output_dir(spark, output_dir)}/{FLIGHT_PLANS.name}.parquet"
    )


def load_monthly_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Union the monthly ground-movement files by column name, quarantining malformed lines."""
    return save_with_quarantine(
        FEATURE_FILES.read(spark, data_dir, max_columns), "monthly_features", output_dir
    )


def clean_radar(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Number each aircraft's climbing and descending plots in time order, quarantining those with invalid timestamps."""
    plots_df = checkpoint(radar.with_parsed_time(RADAR_PLOTS.read(spark, data_dir)))
    quarantine_path = f"{resolve_output_dir(spark, output_dir)}/quarantine/radar_plots"
    tracks_df, _ = run_concurrently(
        spark,
        lambda: radar.tracks(plots_df),
        lambda: save_stage(radar.get_invalid_time_plots(plots_df), quarantine_path),
    )
    return tracks_df


def clean_adsb(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Extract ground pings from ADS-B messages and save them, so later runs can skip this step."""
    pings_df = adsb.ground_pings(ADSB_MESSAGES.read(spark, data_dir))
    return save_stage(pings_df, f"{resolve_output_dir(spark, output_dir)}/clean_adsb")


def clean_weather(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the weather reports, drop wind outliers and quarantine unparseable reports.

    Empty columns are dropped from the saved table but kept in the returned DataFrame, so its
    schema doesn't depend on the data.
    """
    reports_df = WEATHER_REPORTS.read(spark, data_dir)
    cleaned_df = weather.cleaned(reports_df)
    output_path = resolve_output_dir(spark, output_dir)
    run_concurrently(
        spark,
        lambda: save_stage(
            cleaned_df.drop(*find_empty_columns(reports_df.drop(ROW_ID))),
            f"{output_path}/clean_weather",
        ),
        lambda: save_stage(
            weather.rejected(reports_df), f"{output_path}/quarantine/weather_reports"
        ),
    )
    return cleaned_df


def clean_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair truncated routes and set missing status codes to null in the flight plans."""
    return flight_plans.cleaned(FLIGHT_PLANS.read(spark, data_dir))


def clean_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pings_path: str | None = None,
) -> DataFrame:
    """Clean all five feeds and return their row counts before and after. Use :class:`Feeds` for the data itself.

    The cleaned pings are saved, unless ``pings_path`` points to an existing copy to reuse.
    """
    feeds = Feeds.load(spark, data_dir, pings_path)
    if pings_path is None:
        feeds = feeds.with_pings_saved(
            f"{resolve_output_dir(spark, output_dir)}/clean_adsb"
        )
    return feeds.row_counts()


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the radar, ADS-B and weather rows by validation outcome (usable or the rejection reason)."""
    plots_df, messages_df, reports_df = read_all(
        spark, data_dir, RADAR_PLOTS, ADSB_MESSAGES, WEATHER_REPORTS
    )
    outcomes_by_feed = {
        "radar": radar.outcomes(plots_df),
        "adsb": adsb.add_validation_outcome(messages_df),
        "weather": weather.outcomes(reports_df),
    }
    outcomes_df = union_with_source_label(
        {feed: df.select("outcome") for feed, df in outcomes_by_feed.items()}, "feed"
    )
    counts_df = outcomes_df.groupBy("feed", "outcome").agg(count("*").alias("n_rows"))
    return counts_df.withColumn(
        "share", expr("n_rows / sum(n_rows) OVER (PARTITION BY feed)")
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft and callsigns in the ADS-B feed, per month and overall."""
    month = utc_month(timestamp_seconds(parse_positional_timestamp(col("frn73_time"))))
    messages_df = ADSB_MESSAGES.read(spark, data_dir).withColumn(
        "period", coalesce(month, lit("unknown"))
    )
    key_columns = {"n_aircraft": "frn80_address", "n_callsigns": "frn170_target_id"}
    return approx_distinct_counts(
        messages_df, "period", key_columns, total="all"
    ).withColumnRenamed("n_rows", "n_messages")
