"""Test episodes, gaps, matching and temporal joins against Python references on dense random data with many ties."""

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, timestamp_seconds

from groundtime.operators import gaps, rows
from groundtime.operators.episodes import sessionize, sign_change_episodes
from groundtime.operators.joins import asof_join, band_join
from groundtime.operators.matching import classify_match_outcomes, greedy_match
from groundtime.session import create_small_dataframe
from tests.helpers import (
    assert_rows,
    group_by_key,
    reference_matches,
    reference_sessions,
    reference_sign_changes,
)

KEYS = ["hot"] * 4 + ["", "a", "A", " a", None]
EPISODES_SCHEMA = "key string, start bigint, duration bigint"


def random_pings(n, span):
    rng = random.Random(n)
    return [
        (rng.choice(KEYS), rng.randrange(-span, span) if rng.random() > 0.05 else None)
        for _ in range(n)
    ]


def random_episodes(seed):
    rng = random.Random(seed)
    return [
        (key, start, rng.randrange(5))
        for key in ("a", "b", "")
        for start in rng.sample(range(-300, 300), 90)
    ]


@pytest.mark.parametrize("max_gap", [1, 7, 60])
def test_sessionize_matches_reference(spark, max_gap):
    pings = random_pings(900, 1000)
    actual = sessionize(
        create_small_dataframe(spark, pings, "key string, t bigint"),
        "key",
        "t",
        max_gap,
    )
    assert_rows(actual, reference_sessions(pings, max_gap))


@pytest.mark.parametrize("min_duration", [0, 3, 10])
def test_detects_sign_changes_within_and_across_time_slices(spark, min_duration):
    rng = random.Random(1)
    samples = [
        (*ping, -i, rng.choice([-2.5, 0.0, 1e-9]))
        for i, ping in enumerate(random_pings(1500, 900))
    ]
    df = create_small_dataframe(
        spark, samples, "key string, t bigint, seq bigint, rate double"
    )
    actual = sign_change_episodes(
        df, "key", "t", "seq", "rate", slice_width=10, min_duration=min_duration
    )
    assert_rows(
        actual,
        [
            episode
            for episode in reference_sign_changes(samples)
            if episode[2] >= min_duration
        ],
    )


def test_lag_gaps_handles_day_boundaries_and_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(rows, "MAX_COPIES_PER_CHUNK", 4)
    pings = (
        random_pings(200, 900_000) + [("hot", 86_400)] * 13 + [("copies only", 5)] * 6
    )
    expected = []
    for key, times in group_by_key(pings).items():
        first = times[0][0]
        expected.append((key, first, None, None, None))
        expected += [
            (key, curr, prev, curr - prev, curr - first)
            for (prev,), (curr,) in pairwise(times)
        ]
    assert_rows(
        gaps.lag_gaps(
            create_small_dataframe(spark, pings, "key string, t bigint"), "key", "t"
        ),
        expected,
    )


def test_cumulative_elapsed_time_never_resets(spark):
    pings = create_small_dataframe(
        spark,
        [("a", t) for t in (0, 600, 1200, 1200, 3600, 3601, 20_000)],
        "key string, t bigint",
    )
    episodes = gaps.elapsed_episodes(pings, "key", "t", 900, 3600)
    assert_rows(
        episodes,
        [("a", 600, 1200, 1200), ("a", 1200, 1200, 1200), ("a", 1200, 3600, 3600)],
    )


@pytest.mark.parametrize("tolerance", [1, 6, 40])
def test_greedy_match_handles_long_candidate_chains(spark, tolerance):
    left = random_episodes(1)
    right = random_episodes(2)
    pairs = greedy_match(
        create_small_dataframe(spark, left, EPISODES_SCHEMA),
        create_small_dataframe(spark, right, EPISODES_SCHEMA),
        "key",
        tolerance,
    )
    assert_rows(pairs, reference_matches(left, right, tolerance))


def test_greedy_match_handles_year_long_candidate_chain(spark):
    left = [("busy", start, 900) for start in range(0, 365 * 86_400, 4501)]
    right = [
        ("busy", start + 2250, 4000 - i % 3000) for i, (_, start, _) in enumerate(left)
    ]
    pairs = greedy_match(
        create_small_dataframe(spark, left, EPISODES_SCHEMA),
        create_small_dataframe(spark, right, EPISODES_SCHEMA),
        "key",
        3600,
    )
    assert_rows(
        pairs, [(*left_row, *right_row[1:]) for left_row, right_row in zip(left, right)]
    )


def test_greedy_match_prefers_shortest_and_does_not_rematch_rejected_pairs(spark):
    left = [
        ("a", 10_000, 3000),
        ("a", 10_500, 2000),
        ("b", 0, 900),
        ("b", 100, 3000),
        ("c", 0, 1000),
        ("d", 0, 1000),
    ]
    right = [
        ("a", 10_010, 5000),
        ("a", 13_000, 2500),
        ("b", 50, 7000),
        ("c", 3600, 1000),
    ]
    dfs = create_small_dataframe(spark, left, EPISODES_SCHEMA), create_small_dataframe(
        spark, right, EPISODES_SCHEMA
    )
    pairs = greedy_match(*dfs, "key", 3600).select("left_start", "right_start")
    assert_rows(pairs, [(10_000, 13_000), (10_500, 10_010), (0, 50)])
    outcomes = (
        classify_match_outcomes(*dfs, "key", 3600, 6000)
        .filter("is_left")
        .orderBy("key", "start")
        .collect()
    )
    expected = [
        "confirmed",
        "confirmed",
        "duration_mismatch",
        "not_chosen",
        "no_candidate",
        "key_unseen",
    ]
    assert [episode.outcome for episode in outcomes] == expected


def test_band_join(spark):
    left = [row[:2] for row in random_episodes(3)]
    right = [row[:2] for row in random_episodes(4)]
    dfs = create_small_dataframe(
        spark, left, "key string, l bigint"
    ), create_small_dataframe(spark, right, "key string, r bigint")
    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key == right_key and abs(a - b) < 7
    ]
    assert_rows(band_join(*dfs, ["key"], "l", "r", 7), expected)


@pytest.mark.parametrize(
    ("direction", "key"),
    [("forward", ["key"]), ("backward", ["key"]), ("backward", [])],
)
def test_asof_join(spark, direction, key):
    sign = 1 if direction == "forward" else -1
    left = random_pings(400, 150)
    right = [
        (key_value, time and time / 2, seq)
        for seq, (key_value, time) in enumerate(random_pings(150, 250))
    ]

    def find_match(key_value, time):
        non_null_rows = [row for row in right if None not in (time, row[1])]
        candidates = (
            [
                row
                for row in non_null_rows
                if key_value is not None and row[0] == key_value
            ]
            if key
            else non_null_rows
        )
        in_tolerance = [
            (sign * (t - time), -seq)
            for _, t, seq in candidates
            if 0 <= sign * (t - time) <= 5
        ]
        return -min(in_tolerance)[1] if in_tolerance else None

    joined = asof_join(
        create_small_dataframe(spark, left, "key string, t bigint"),
        create_small_dataframe(
            spark, right, "key string, s double, seq bigint"
        ).withColumn("at", timestamp_seconds("s")),
        key=key,
        left_seconds=col("t"),
        right_timestamp="at",
        tiebreak="seq",
        columns=["seq"],
        direction=direction,
        tolerance_s=5,
    )
    assert_rows(
        joined,
        [(key_value, time, find_match(key_value, time)) for key_value, time in left],
    )
