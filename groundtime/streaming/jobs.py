"""Structured Streaming jobs that ingest Parquet files from input directories.

Each function starts its queries and returns immediately. Tables and checkpoints are stored under ``output_dir``;
restarting a job with the same directory resumes from its checkpoint without losing or duplicating data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from groundtime.feeds import adsb, flight_plans
from groundtime.feeds.flight_plans import HOME_COUNTRY_PREFIX
from groundtime.feeds.rules import DEFAULT_RULES, TurnaroundRules
from groundtime.functions.times import parse_timestamp, utc_month
from groundtime.functions.values import nan_to_null
from groundtime.ml import FEATURES_COL
from groundtime.ml.forest import BROADCAST_BYTES, Forest
from groundtime.ml.network import Network
from groundtime.ml.preparation import TARGET, FittedTransforms
from groundtime.operators.metrics import PREDICTED, TRUE
from groundtime.sources.catalog import (
    ADSB_MESSAGES,
    AIRPORTS,
    FLIGHT_PLANS,
    MODEL_TEST,
    RADAR_PLOTS,
    ROW_ID,
    SAVED_NETWORKS,
)
from groundtime.streaming.live_tables import (
    LiveConfirmedTurnarounds,
    LiveRadarTurnarounds,
    LiveTable,
    LiveTransponderTurnarounds,
    union_observations,
    to_radar_observations,
    to_transponder_observations,
)
from groundtime.streaming.monitoring import PredictionLog


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming job.

    With an ``interval`` such as ``"1 minute"``, the job runs until stopped. Without one, it processes
    the available files and terminates (``availableNow``), which suits scheduled runs.
    """

    max_files_per_batch: int | None = None
    interval: str | None = None


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.read()


def _start(
    writer: DataStreamWriter, output_dir: str, name: str, pace: TriggerConfig
) -> StreamingQuery:
    trigger_options = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output_dir}/progress/{name}")
        .trigger(**trigger_options)
        .start()
    )


def _start_append_job(
    stream_df: DataFrame, output_dir: str, name: str, pace: TriggerConfig
) -> RunningJob:
    path = f"{output_dir}/{name}"
    query = _start(
        stream_df.writeStream.format("parquet").option("path", path),
        output_dir,
        name,
        pace,
    )
    return RunningJob(
        query,
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
    )


def _start_live_table_job(
    kind: type[LiveTable],
    stream_df: DataFrame,
    output_dir: str,
    name: str,
    rules: TurnaroundRules,
    pace: TriggerConfig,
) -> RunningJob:
    table = kind(stream_df.sparkSession, f"{output_dir}/{name}", rules)
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: table.apply(batch_df)
    )
    return RunningJob(_start(writer, output_dir, name, pace), table.read)


def _start_month() -> Column:
    return coalesce(
        utc_month(parse_timestamp(col("start_datetime"))), lit("unknown")
    ).alias("start_month")


def stream_clean_adsb(
    spark: SparkSession,
    adsb_dir: str,
    output_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Clean incoming transponder messages and append the ground pings to a table."""
    messages = ADSB_MESSAGES.stream(spark, adsb_dir, pace.max_files_per_batch)
    return _start_append_job(
        adsb.ground_pings(messages), output_dir, "live_pings", pace
    )


def stream_plan_features(
    spark: SparkSession,
    plans_dir: str,
    data_dir: str,
    output_dir: str,
    *,
    country_prefix: str = HOME_COUNTRY_PREFIX,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Clean, filter and classify incoming flight plans using the airports table in ``data_dir``.

    ``flight_class`` depends on other plans, so only the batch job computes it.
    """
    plans = FLIGHT_PLANS.stream(spark, plans_dir, pace.max_files_per_batch)
    airport_lookup = flight_plans.build_airport_lookup(AIRPORTS.read(spark, data_dir))
    return _start_append_job(
        flight_plans.classify_routes(plans, airport_lookup, country_prefix),
        output_dir,
        "live_plans",
        pace,
    )


def stream_adsb_turnarounds(
    spark: SparkSession,
    adsb_dir: str,
    output_dir: str,
    *,
    rules: TurnaroundRules = DEFAULT_RULES,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Incrementally update transponder turnarounds. A late ping may extend, merge or invalidate sessions."""
    stream_df = to_transponder_observations(
        ADSB_MESSAGES.stream(spark, adsb_dir, pace.max_files_per_batch)
    )
    return _start_live_table_job(
        LiveTransponderTurnarounds,
        stream_df,
        output_dir,
        "live_adsb_turnarounds",
        rules,
        pace,
    )


def stream_radar_turnarounds(
    spark: SparkSession,
    radar_dir: str,
    output_dir: str,
    *,
    rules: TurnaroundRules = DEFAULT_RULES,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Incrementally update radar turnarounds. A late plot may shorten or remove an episode."""
    stream_df = to_radar_observations(
        RADAR_PLOTS.stream(spark, radar_dir, pace.max_files_per_batch)
    )
    return _start_live_table_job(
        LiveRadarTurnarounds,
        stream_df,
        output_dir,
        "live_radar_turnarounds",
        rules,
        pace,
    )


def stream_turnarounds(
    spark: SparkSession,
    adsb_dir: str,
    radar_dir: str,
    output_dir: str,
    *,
    rules: TurnaroundRules = DEFAULT_RULES,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Incrementally update the turnarounds confirmed by both sensors. Either feed may lag behind the other."""
    messages = ADSB_MESSAGES.stream(spark, adsb_dir, pace.max_files_per_batch)
    stream_df = union_observations(
        messages, RADAR_PLOTS.stream(spark, radar_dir, pace.max_files_per_batch)
    )
    return _start_live_table_job(
        LiveConfirmedTurnarounds, stream_df, output_dir, "live_turnarounds", rules, pace
    )


def stream_scoring(
    spark: SparkSession,
    rows_dir: str,
    data_dir: str,
    output_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Score incoming rows with the latest network in ``data_dir`` and update its monthly error metrics."""
    network = Network.newest(SAVED_NETWORKS.read(spark, data_dir))
    source_table = MODEL_TEST.with_numbers(network.feature_names)
    scored_df = network.transform(
        source_table.stream(spark, rows_dir, pace.max_files_per_batch)
    ).select(ROW_ID, _start_month(), nan_to_null(col(TARGET)).alias(TRUE), PREDICTED)
    prediction_log = PredictionLog(spark, f"{output_dir}/live_predictions")
    query = _start(
        scored_df.writeStream.foreachBatch(prediction_log.add),
        output_dir,
        "live_predictions",
        pace,
    )
    return RunningJob(query, prediction_log.errors)


def stream_forest_scoring(
    spark: SparkSession,
    rows_dir: str,
    model_dir: str,
    output_dir: str,
    *,
    broadcast_bytes: int = BROADCAST_BYTES,
    pace: TriggerConfig = TriggerConfig(),
) -> RunningJob:
    """Score incoming raw rows with the latest forest in ``model_dir`` and update its monthly error metrics.

    A forest that fits in ``broadcast_bytes`` is broadcast once. A larger one is reloaded for every micro-batch, so
    prefer fewer, larger batches. A restart picks up the latest forest but does not rescore earlier rows.
    """
    forest = Forest.load_newest(spark, model_dir)
    transforms = FittedTransforms.load_newest(spark, forest.path)

    def score(df: DataFrame) -> DataFrame:
        features_df = transforms.features.transform(df, pass_through=["start_datetime"])
        columns = (
            ROW_ID,
            _start_month(),
            nan_to_null(col(TARGET)).alias(TRUE),
            FEATURES_COL,
        )
        return forest.predict(
            transforms.assemble(transforms.scale(features_df)).select(*columns),
            broadcast_bytes,
        )

    source_table = MODEL_TEST.with_numbers(transforms.features.recipe.measures.values())
    stream_df = source_table.stream(spark, rows_dir, pace.max_files_per_batch)
    prediction_log = PredictionLog(spark, f"{output_dir}/live_forest_predictions")
    if forest.is_one_projection(broadcast_bytes):
        writer = score(stream_df).writeStream.foreachBatch(prediction_log.add)
    else:
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: prediction_log.add(score(batch_df), batch_id)
        )
    return RunningJob(
        _start(writer, output_dir, "live_forest_predictions", pace),
        prediction_log.errors,
    )
