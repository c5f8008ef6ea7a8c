"""Tests for point-in-time aggregates against a brute-force scan of all earlier events."""

import random
from statistics import fmean

from groundtime.operators import history
from groundtime.operators.history import with_history
from groundtime.plans.history import with_aircraft_history
from groundtime.session import checkpoint, create_small_dataframe
from tests.helpers import assert_rows


def reference_history(rows, events):
    for row_id, key, time in rows:
        past = sorted(
            e[1:]
            for e in events
            if None not in (key, time, e[1]) and e[0] == key and e[1] < time
        )
        yield (
            (row_id, len(past), fmean(e[2] for e in past), past[-1][2])
            if past
            else (row_id, 0, None, None)
        )


def test_running_totals_span_range_partitions_with_skewed_key_and_timestamp(
    spark, many_partitions, monkeypatch
):
    rng, partition_sizes = random.Random(0), []

    def sample_key_and_time():
        return rng.choice(["hot", "hot", "hot", "a", "b", None]), rng.choice(
            [50, 50, None, *rng.sample(range(99), 2)]
        )

    def checkpoint_and_record_sizes(partitioned_df):
        checkpointed_df = checkpoint(partitioned_df)
        partition_sizes.extend(
            size for _, size in checkpointed_df.groupBy("cell").count().collect()
        )
        return checkpointed_df

    events = [(*sample_key_and_time(), n, rng.random()) for n in range(900)]
    rows = [(n, *sample_key_and_time()) for n in range(900)]
    monkeypatch.setattr(history, "checkpoint", checkpoint_and_record_sizes)
    query_df = create_small_dataframe(spark, rows, "n int, key string, time int")
    events_df = create_small_dataframe(
        spark, events, "key string, time int, tiebreak int, value double"
    )
    result_df = with_history(query_df, "time", events_df, "past", key=["key"])
    assert_rows(
        result_df.select("n", "past.count", "past.mean", "past.last.value"),
        reference_history(rows, events),
    )
    assert max(partition_sizes) < sum(partition_sizes) / 6


def test_aircraft_history_matches_hand_computed_values(spark):
    def with_date(time_of_day):
        return time_of_day and f"2021-03-01 {time_of_day}"

    events = [
        (1, "A", "08:00:00", "09:00:00", 100.0),
        (3, "A", "08:30:00", "10:00:00", 200.0),
        (2, "A", "10:00:00", "10:00:00", 600.0),
        (4, None, "08:00:00", "09:30:00", 700.0),
        (5, "A", "09:10:00", "09:05:00", 9e9),
        (6, "A", "junk", "09:00:00", 9e9),
        *[
            (7, "A", "08:00:00", "09:00:00", invalid)
            for invalid in (None, float("nan"), float("-inf"))
        ],
    ]
    queries = [
        ("A", "10:00:00"),
        ("A", "10:00:01.5"),
        ("a", "11:00:00"),
        (None, "11:00:00"),
    ]
    queries += [("A", None), ("A", "09:00:00")]
    schema = "row_id long, mode_s_hex string, start_datetime string, end_datetime string, turnaroundtime_s double"
    result_df = with_aircraft_history(
        create_small_dataframe(
            spark,
            [
                (n, key, with_date(start), None, None)
                for n, (key, start) in enumerate(queries)
            ],
            schema,
        ),
        create_small_dataframe(
            spark,
            [
                (n, key, with_date(start), with_date(end), target)
                for n, key, start, end, target in events
            ],
            schema,
        ),
    )
    assert_rows(
        result_df.select("row_id", *result_df.columns[5:]),
        [(0, 1, 100.0, 100.0, 3600.0, 400.0), (1, 3, 300.0, 200.0, 1.5, 400.0)]
        + [
            (n, 0, None, None, None, fleet_mean)
            for n, fleet_mean in ((2, 400.0), (3, 400.0), (4, None), (5, None))
        ],
    )
