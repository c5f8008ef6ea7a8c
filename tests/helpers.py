"""Assertion helpers and pure-Python reference implementations of the rules."""

import math
import pickletools
from collections import defaultdict
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so that floating-point error cannot reorder rows."""
    exact_values = [
        "" if isinstance(value, float | tuple) else repr(value) for value in row
    ]
    return exact_values, [
        float(f"{value:.12g}") for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        # Epoch timestamps must match to the microsecond; other floats to nine significant digits.
        return math.isclose(
            actual,
            expected,
            rel_tol=0 if 1.6e9 < expected < 1.7e9 else 1e-9,
            abs_tol=1e-9,
        )
    return actual == expected


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps normalized to UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(
            *(
                map(_normalize_value, column.to_pylist())
                for column in arrow_table.columns
            )
        ),
        key=_sort_key,
    )


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order."""
    actual = to_sorted_rows(df)
    expected = (
        to_sorted_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sorted(expected, key=_sort_key)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert len(actual) == len(expected) and not mismatches, (
        len(actual),
        len(expected),
        mismatches[:2],
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match a DuckDB query over the same tables."""
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type.id) for f in to_arrow_schema(df.schema)] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert_rows(df, expected)


def write_rows(path: Path, rows: list[dict], schema: str) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema))), path
    )


def link_tables(
    source_dir: str, target_dir: Path, without: tuple[str, ...] = ()
) -> str:
    """Create ``target_dir`` with symlinks to the tables in ``source_dir``, excluding those in ``without``."""
    target_dir.mkdir(parents=True)
    for path in Path(source_dir).glob("*.parquet"):
        if path.stem not in without:
            (target_dir / path.name).symlink_to(path)
    return str(target_dir)


@contextmanager
def configured(spark, settings: dict):
    """Temporarily override Spark session configs, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def measured(spark):
    """Collect Spark metrics for the block: the number of ``jobs`` and the records ``read`` and ``shuffled`` per stage."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    scheduler = jvm_context.dagScheduler()
    first_job_id = scheduler.numTotalJobs()
    first_stage_id = scheduler.nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, scheduler.nextStageId())
    metrics.jobs = scheduler.numTotalJobs() - first_job_id
    attempts = []
    for stage_id in stage_ids:
        # In a long session Spark soon evicts skipped stages from the status store. They did no work, so ignore them.
        with suppress(Py4JJavaError):
            attempts.append(jvm_context.statusStore().lastStageAttempt(stage_id))
    assert attempts
    metrics.stages = [attempt.stageId() for attempt in attempts]
    metrics.read = [attempt.inputRecords() for attempt in attempts]
    metrics.shuffled = [attempt.shuffleWriteRecords() for attempt in attempts]
    metrics.shuffled_bytes = sum(attempt.shuffleWriteBytes() for attempt in attempts)


def list_pickle_imports(pickled: bytes) -> list[str]:
    """Return the fully qualified names that unpickling would import."""
    stack, memo, names = [], [], []
    for opcode, argument, _ in pickletools.genops(pickled):
        if opcode.name == "STACK_GLOBAL":
            names.append(".".join(stack[-2:]))
        if opcode.name == "MEMOIZE":
            memo.append(stack[-1])
        elif opcode.name != "FRAME":
            stack.append(memo[argument] if opcode.name.endswith("BINGET") else argument)
    return names


def r2(predictions: pd.DataFrame) -> float:
    return 1 - np.mean((predictions.true_s - predictions.predicted_s) ** 2) / np.var(
        predictions.true_s
    )


def group_by_key(rows) -> dict:
    """Group ``(key, *values)`` rows into sorted value tuples per key, dropping rows that contain nulls."""
    groups = defaultdict(list)
    for key, *values in sorted(row for row in rows if None not in row):
        groups[key].append(tuple(values))
    return groups


def reference_sessions(pings, max_gap):
    for key, times in group_by_key(pings).items():
        (start,) = (last,) = times[0]
        for (time,) in times:
            if time - last > max_gap:
                yield key, start, last - start
                start = time
            last = time
        yield key, start, last - start


def reference_sign_changes(samples):
    for key, track in group_by_key(samples).items():
        for (start, _, start_value), (end, _, end_value) in pairwise(track):
            if start_value < 0 < end_value and end > start:
                yield key, start, end - start


def reference_matches(left, right, tolerance):
    unmatched_right = group_by_key(right)
    for key, left_episodes in group_by_key(left).items():
        for start, duration in left_episodes:
            candidates = [
                episode
                for episode in unmatched_right[key]
                if abs(episode[0] - start) < tolerance
            ]
            if candidates:
                best_match = min(candidates, key=lambda episode: episode[::-1])
                unmatched_right[key].remove(best_match)
                yield key, start, duration, *best_match
