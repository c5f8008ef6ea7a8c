"""Streaming and incremental results match the batch result, regardless of arrival order and restarts."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from groundtime.feeds.rules import TurnaroundRules
from groundtime.operators import lookup
from groundtime.plans import cleaning_sql, evaluation_sql, flights_sql, turnarounds_sql
from groundtime.session import create_small_dataframe
from groundtime.sources.catalog import ADSB_MESSAGES, RADAR_PLOTS
from groundtime.sources.changelog import KeyedTable
from groundtime.streaming import jobs, monitoring_sql
from groundtime.streaming.live_tables import (
    OBSERVATION_SCHEMA,
    LiveConfirmedTurnarounds,
    union_observations,
)
from groundtime.streaming.monitoring import PredictionLog
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    measured,
    reference_matches,
    reference_sessions,
    reference_sign_changes,
)
from tests.odd_rows import BASE_TIME, make_adsb_message, make_radar_plot


class StreamInputDir:
    """A streaming source directory. Each `arrive` call writes one of two random halves of a table to it."""

    def __init__(self, data_dir, name, tmp_path):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        self.folder = tmp_path / name
        self.halves = [
            table.take(indices)
            for indices in np.array_split(
                np.random.default_rng(1).permutation(len(table)), 2
            )
        ]
        self.folder.mkdir()

    def arrive(self) -> str:
        half = self.halves.pop()
        pq.write_table(half, self.folder / f"{len(self.halves)}.parquet")
        return str(self.folder)


@pytest.mark.parametrize(
    ("job", "table", "needs_tables", "sql"),
    [
        (jobs.stream_clean_adsb, "adsb_messages", False, cleaning_sql.CLEAN_ADSB),
        (
            jobs.stream_adsb_turnarounds,
            "adsb_messages",
            False,
            turnarounds_sql.ADSB_TURNAROUNDS,
        ),
        (
            jobs.stream_radar_turnarounds,
            "radar_plots",
            False,
            turnarounds_sql.RADAR_TURNAROUNDS,
        ),
        (
            jobs.stream_plan_features,
            "flight_plans",
            True,
            flights_sql.CLASSIFIED_ROUTES,
        ),
    ],
    ids=["pings", "transponder", "radar", "plans"],
)
def test_restarted_stream_matches_batch_result(
    spark, odd_tables, tmp_path, job, table, needs_tables, sql
):
    source = StreamInputDir(odd_tables, table, tmp_path)
    dirs = [odd_tables] * needs_tables + [str(tmp_path / "out")]
    job(spark, source.arrive(), *dirs).result()
    assert_matches_sql(job(spark, source.arrive(), *dirs).result(), sql, odd_tables)


def test_streaming_airport_lookup_works_without_broadcast(
    spark, tiny_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    source = StreamInputDir(tiny_tables, "flight_plans", tmp_path)
    source.arrive()
    plans_df = jobs.stream_plan_features(
        spark, source.arrive(), tiny_tables, str(tmp_path / "out")
    ).result()
    assert_matches_sql(plans_df, flights_sql.CLASSIFIED_ROUTES, tiny_tables)


def test_stream_recovers_from_mid_batch_failure_with_lagging_source(
    spark, odd_tables, tmp_path, monkeypatch
):
    adsb_source, radar_source = (
        StreamInputDir(odd_tables, name, tmp_path)
        for name in ("adsb_messages", "radar_plots")
    )
    dirs = (adsb_source.arrive(), radar_source.arrive(), str(tmp_path / "out"))
    trigger = jobs.TriggerConfig(max_files_per_batch=1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(KeyedTable, "commit")
        jobs.stream_turnarounds(spark, *dirs, pace=trigger).result()
    radar_source.arrive()
    jobs.stream_turnarounds(spark, *dirs, pace=trigger).result()
    adsb_source.arrive()
    assert_matches_sql(
        jobs.stream_turnarounds(spark, *dirs).result(),
        turnarounds_sql.TURNAROUNDS,
        odd_tables,
    )


def test_replaying_scored_batch_is_idempotent(spark, odd_tables, tmp_path):
    source = StreamInputDir(odd_tables, "model_test", tmp_path)
    output_dir = str(tmp_path / "out")
    jobs.stream_scoring(spark, source.arrive(), odd_tables, output_dir).result()
    stream = jobs.stream_scoring(
        spark,
        source.arrive(),
        odd_tables,
        output_dir,
        pace=jobs.TriggerConfig(interval="1 second"),
    )
    stream.query.processAllAvailable()
    stream.query.stop()
    log = PredictionLog(spark, f"{output_dir}/live_predictions")
    log.add(log.predictions(), batch_id=1)
    assert_matches_sql(stream.read(), monitoring_sql.MONTHLY_ERRORS, odd_tables)
    assert_matches_sql(
        log.predictions().select("row_id", "predicted_s"),
        evaluation_sql.TEST_PREDICTIONS,
        odd_tables,
    )


def test_table_matches_reference_after_each_batch_even_when_match_chains_span_batches(
    spark, tmp_path
):
    """Tight thresholds create chains of competing episodes much longer than the range each batch recomputes."""
    rules = TurnaroundRules(
        2,
        max_duration_s=12,
        max_silence_s=3,
        start_tolerance_s=25,
        duration_tolerance_s=4,
    )
    rng = random.Random(0)
    keys = [f"K{i}" for i in range(12)]
    pings = [(rng.choice(keys), rng.randrange(1000)) for _ in range(6000)]
    samples = [
        (rng.choice(keys), rng.randrange(2000) / 2, i, rng.choice([-1.0, 1.0]))
        for i in range(6000)
    ]

    def get_batch_id(row):
        return (
            3
            if 400 <= row[1] < 450 or (row[0] == "K0" and row[1] % 7 == 0)
            else int(row[1] // 334)
        )

    def filter_by_duration(episodes):
        return [episode for episode in episodes if 2 <= episode[2] <= 12]

    table = LiveConfirmedTurnarounds(spark, str(tmp_path), rules)
    base_epoch_s = int(BASE_TIME.timestamp())
    for batch_id in range(4):
        messages = [
            make_adsb_message(*row) for row in pings if get_batch_id(row) == batch_id
        ]
        plots = [
            make_radar_plot(*row[:2], row[3]) | {"row_id": row[2]}
            for row in samples
            if get_batch_id(row) == batch_id
        ]
        batch_df = union_observations(
            spark.createDataFrame(messages, ADSB_MESSAGES.schema),
            spark.createDataFrame(plots, RADAR_PLOTS.schema),
        )
        assert table.deliver(f"delivery/{batch_id}", batch_df)
        adsb_episodes = filter_by_duration(
            reference_sessions(
                [row for row in pings if get_batch_id(row) <= batch_id], 3
            )
        )
        radar_episodes = filter_by_duration(
            reference_sign_changes(
                [row for row in samples if get_batch_id(row) <= batch_id]
            )
        )
        expected = [
            (k, a + base_epoch_s, b + base_epoch_s)
            for k, a, x, b, y in reference_matches(adsb_episodes, radar_episodes, 25)
            if abs(x - y) <= 4
        ]
        assert_rows(
            table.read().select("hex_code", "adsb_start_time", "radar_start_time"),
            expected,
        )

    assert not table.deliver("delivery/3", batch_df)
    table.apply(batch_df)
    assert table.rows.changes.version() == 5 and not list(
        tmp_path.glob("rows/commit-0000000005/**/*.parquet")
    )
    with pytest.raises(ValueError, match="other settings"):
        LiveConfirmedTurnarounds(spark, str(tmp_path)).apply(batch_df)


def make_turnaround_observations(address, start_s, duration_s, *, radar_delay=0):
    """Return the ADS-B and radar observations for one turnaround. Time arguments are in seconds."""
    pings = [
        (address, time_s * 10**6, 0, 0.0, "adsb")
        for time_s in (start_s, start_s + duration_s)
    ]
    return pings + [
        (address, ping[1] + radar_delay * 10**6, 0, rate, "radar")
        for ping, rate in zip(pings, (-1.0, 1.0))
    ]


def test_rows_read_for_late_ping_do_not_grow_with_history(spark, tmp_path):
    def measure_rows_read(n_days):
        table = LiveConfirmedTurnarounds(spark, str(tmp_path / str(n_days)))
        history = [
            row
            for day in range(n_days)
            for n in range(10)
            for row in make_turnaround_observations(f"K{n}", day * 86_400, 1800)
        ]
        table.apply(create_small_dataframe(spark, history, OBSERVATION_SCHEMA))
        with measured(spark) as metrics:
            table.apply(
                create_small_dataframe(
                    spark,
                    [("K0", (9 * 86_400 + 2000) * 10**6, 0, 0.0, "adsb")],
                    OBSERVATION_SCHEMA,
                )
            )
        assert_rows(
            table.read().groupBy("adsb_time_diff").count(),
            [(1800, 10 * n_days - 1), (2000, 1)],
        )
        return sum(metrics.read)

    assert 0 < measure_rows_read(365) <= 1.1 * measure_rows_read(30)


def test_late_turnaround_rematches_entire_chain(spark, tmp_path):
    """Each ADS-B episode lies between two radar episodes and matches the earlier one unless it is already matched."""
    rules = TurnaroundRules(2, max_duration_s=5, max_silence_s=3, start_tolerance_s=6)
    first, *others = (
        make_turnaround_observations("K", start_s, 3, radar_delay=5)
        for start_s in range(0, 900, 10)
    )
    table = LiveConfirmedTurnarounds(spark, str(tmp_path), rules)
    for batch, expected in (
        ([*first[2:], *sum(others, [])], (-5.0, 89)),
        (first[:2], (5.0, 90)),
    ):
        table.apply(create_small_dataframe(spark, batch, OBSERVATION_SCHEMA))
        assert_rows(
            table.read()
            .selectExpr("radar_start_time - adsb_start_time AS lag")
            .groupBy("lag")
            .count(),
            [expected],
        )
