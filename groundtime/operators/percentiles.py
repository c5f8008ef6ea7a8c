"""Exact percentiles over any number of rows, in bounded memory.

Spark's ``percentile`` collects every distinct value in one task. This module refines a histogram instead:
each pass subdivides the bins that contain a target rank, until each of those holds one distinct value.
A pass is one aggregation returning at most :data:`BINS_PER_PASS` rows, and three or four passes are typical.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, percentile_approx, posexplode

from groundtime.functions.values import named
from groundtime.operators.rows import filter_target

BINS_PER_PASS = 2**17
SKETCH_ACCURACY = 10_000


def unpivot_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to ``column, value`` rows, dropping null and NaN. ``column`` is an index into ``columns``."""
    values = array(*map(named, columns)).cast("array<double>")
    return df.select(posexplode(values).alias("column", "value")).dropna()


class OrderStatistics:
    """Order statistics of numeric columns, computed on demand. Null and NaN are ignored."""

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._index = {name: index for index, name in enumerate(columns)}
        self._values = unpivot_numeric_columns(df, columns)
        # Start with a separate bin for each sign and infinity, so that bin widths are always finite.
        self._bins = self._histogram(
            expr("int(signum(value)) * if(abs(value) = double('inf'), 2, 1)")
        )

    def count(self, column: str, below: float | None = None) -> int:
        """Count a column's values, or only those strictly below a previously computed percentile."""
        bins = self._bins_of(column)
        return int((bins if below is None else bins[bins.high < below]).rows.sum())

    def percentiles(
        self, percents: Sequence[float], lowest: int | None = None
    ) -> dict[str, list[float | None]]:
        """Return each column's percentiles, over all values or only the ``lowest`` smallest ones.

        Percentile p of n values lies at position ``(n - 1) * p / 100`` and is linearly interpolated.
        It is None if there are no values.
        """
        if not all(0 <= percent <= 100 for percent in percents):
            raise ValueError(
                f"Percentiles must lie between 0 and 100, not {list(percents)}"
            )
        counts = {
            column: self.count(column) if lowest is None else lowest
            for column in self._index
        }
        positions_by_column = {
            column: [(count - 1) * Fraction(str(percent)) / 100 for percent in percents]
            for column, count in counts.items()
            if count
        }
        self._resolve(
            {
                column: [*map(math.floor, positions), *map(math.ceil, positions)]
                for column, positions in positions_by_column.items()
            }
        )
        results = {
            column: [self._value_at(column, position) for position in positions]
            for column, positions in positions_by_column.items()
        }
        return {
            column: results.get(column, [None] * len(percents))
            for column in self._index
        }

    def _bins_of(self, column: str) -> pd.DataFrame:
        return self._bins[self._bins.column == self._index[column]]

    def _holding(self, column: str, ranks: Iterable[int]) -> pd.DataFrame:
        bins = self._bins_of(column)
        return bins.iloc[bins.rows.cumsum().searchsorted(list(ranks), side="right")]

    def _value_at(self, column: str, position: Fraction) -> float:
        lower, upper = self._holding(
            column, (math.floor(position), math.ceil(position))
        ).low
        return (
            lower
            if lower == upper or math.isinf(lower)
            else lower + (upper - lower) * float(position % 1)
        )

    def _histogram(self, bin_id: Column) -> pd.DataFrame:
        grouped = (
            self._values.withColumn("bin", bin_id)
            .where("bin IS NOT NULL")
            .groupBy("column", "bin")
        )
        bins_df = grouped.agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("rows"),
        )
        return (
            bins_df.drop("bin")
            .toArrow()
            .to_pandas()
            .sort_values("low", ignore_index=True)
        )

    def _resolve(self, ranks_by_column: Mapping[str, Sequence[int]]) -> None:
        while ranks_by_column:
            target_bins = pd.concat(
                self._holding(column, ranks)
                for column, ranks in ranks_by_column.items()
            )
            unresolved_bins = target_bins[
                target_bins.low < target_bins.high
            ].drop_duplicates()
            if unresolved_bins.empty:
                return
            # Splitting a bin into a small multiple of sqrt(rows) sub-bins lets two passes reach single values.
            n_sub_bins = max(
                min(
                    8 * math.isqrt(int(unresolved_bins.rows.max())) + 256,
                    BINS_PER_PASS // len(unresolved_bins),
                ),
                2,
            )
            when_clauses = " ".join(
                f"WHEN column = {column} AND value BETWEEN {low!r}D AND {high!r}D "
                f"THEN {bin_index * n_sub_bins} + floor((value - ({low!r}D)) / {high - low!r}D * {n_sub_bins - 1})"
                for bin_index, (column, low, high) in enumerate(
                    zip(
                        unresolved_bins.column,
                        unresolved_bins.low,
                        unresolved_bins.high,
                    )
                )
            )
            refined_bins = self._histogram(expr(f"CASE {when_clauses} END"))
            self._bins = pd.concat(
                [self._bins.drop(unresolved_bins.index), refined_bins]
            ).sort_values("low", ignore_index=True)


def exact_percentiles(
    df: DataFrame, column: str, percents: Sequence[float]
) -> list[float | None]:
    """Return exact, linearly interpolated percentiles (0 to 100) of one column."""
    return OrderStatistics(df, [column]).percentiles(percents)[column]


def approx_percentiles(value: Column | str, percents: Sequence[float]) -> Column:
    """Aggregate to an array of approximate percentiles in a single pass, with a rank error of at most 0.01%."""
    return percentile_approx(
        value, [percent / 100 for percent in percents], SKETCH_ACCURACY
    )


def trim_percentiles(df: DataFrame, column: str, percent: float) -> DataFrame:
    """Drop rows in the top and bottom ``percent`` of ``column``, and rows where it is missing.

    The upper tail is trimmed first, and the lower bound is computed from the rest. Rows equal to a bound are dropped.
    """
    stats = OrderStatistics(df, [column])
    # The second percentile is close to the lower bound, so both bounds are refined in the same passes.
    upper, _ = stats.percentiles([100 - percent, percent * (100 - percent) / 100])[
        column
    ]
    [lower] = stats.percentiles([percent], lowest=stats.count(column, below=upper))[
        column
    ]
    if lower is None:
        return df.where(lit(False))
    return filter_target(filter_target(df, column, "<", upper), column, ">", lower)
