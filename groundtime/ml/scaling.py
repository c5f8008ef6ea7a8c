"""Column scalers. Each maps a value to ``(value - centre) / divisor``.

MLlib's scalers would give different results: they use the sample standard deviation, approximate the
quartiles, and map a constant column to 0.5.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, zeroifnull

from groundtime.functions.values import named, nan_to_null, quoted
from groundtime.operators.columns import fill_missing, fraction_to_row_count
from groundtime.operators.percentiles import (
    OrderStatistics,
    approx_percentiles,
    unpivot_numeric_columns,
)

SCALERS = ("minmax", "maxabs", "robust", "standard")

_QUARTILES = (25, 50, 75)
_MOMENTS = (
    "min(value) low",
    "max(value) high",
    "avg(value) mean",
    "stddev_pop(value) deviation",
)


class ScaleParams(NamedTuple):
    """The fitted scaling parameters for one column."""

    centre: float = 0.0
    divisor: float = 1.0

    def sql(self, expr: str) -> str:
        """Scale a SQL expression. For dozens of columns, SQL strings are much faster to build than Columns."""
        return f"({expr} - double('{self.centre}')) / double('{self.divisor}')"

    def invert(self, scaled: Column) -> Column:
        """Convert scaled values back to the original unit."""
        return scaled * self.divisor + self.centre

    def rounded(self) -> ScaleParams:
        """Round to nine significant digits, since the last digits of a mean depend on summation order."""
        return ScaleParams(*(float(f"{value:.9g}") for value in self))


Scaler = dict[str, ScaleParams]


def parse_scaler_name(name: str) -> str:
    """Match ``name`` to exactly one scaler by case-insensitive substring, e.g. ``MinMaxScaler`` to ``minmax``."""
    matches = [scaler for scaler in SCALERS if scaler in name.lower()]
    if len(matches) != 1:
        raise ValueError(f"Unknown scaler {name!r}; choose from {', '.join(SCALERS)}")
    return matches[0]


def _scale_params_from_moments(method: str, stats: Row) -> tuple[float, float]:
    if method == "maxabs":
        return 0.0, max(abs(stats.low), abs(stats.high))
    # Use the range for constant columns too, as floating-point error can make their standard deviation non-zero.
    if method == "minmax" or stats.low == stats.high:
        return stats.low, stats.high - stats.low
    return stats.mean, stats.deviation


def fit_scalers(
    df: DataFrame, columns: Sequence[str], methods: Sequence[str] = SCALERS
) -> dict[str, Scaler]:
    """Fit several scalers to the columns, ignoring missing values. A divisor of 0 is replaced with 1.

    ``minmax`` uses the minimum and range, ``maxabs`` 0 and the maximum absolute value, and ``standard``
    the mean and population standard deviation, all computed in one pass. ``robust`` uses the exact median
    and interquartile range. Columns with only missing values are omitted.
    """
    params_by_method: dict[str, dict[str, tuple[float, float]]] = {
        parse_scaler_name(method): {} for method in methods
    }
    if moment_methods := [method for method in params_by_method if method != "robust"]:
        column_stats = sorted(
            unpivot_numeric_columns(df, columns)
            .groupBy("column")
            .agg(*map(F.expr, _MOMENTS))
            .collect()
        )
        for method in moment_methods:
            params_by_method[method] = {
                columns[row.column]: _scale_params_from_moments(method, row)
                for row in column_stats
            }
    if "robust" in params_by_method:
        quartiles = OrderStatistics(df, columns).percentiles(_QUARTILES)
        params_by_method["robust"] = {
            name: (q2, q3 - q1)
            for name, (q1, q2, q3) in quartiles.items()
            if q2 is not None
        }
    return {
        method: {
            name: ScaleParams(centre, divisor or 1.0)
            for name, (centre, divisor) in scales.items()
        }
        for method, scales in params_by_method.items()
    }


def fit_scaler(df: DataFrame, columns: Sequence[str], method: str) -> Scaler:
    """Fit one scaler. Columns with only missing values get identity scaling."""
    scaler = fit_scalers(df, columns, [method])[parse_scaler_name(method)]
    return {name: scaler.get(name, ScaleParams()) for name in columns}


def fit_dense_scaler(
    df: DataFrame, columns: Sequence[str], method: str, min_fill_rate: float
) -> Scaler:
    """Fit one scaler to the columns with values in at least a ``min_fill_rate`` fraction of the rows.

    Missing values count as 0. Moments and non-null counts share one pass, so only ``robust`` needs extra passes.
    """
    long_df = df.select(
        posexplode(array(*map(named, columns)).cast("array<double>")).alias(
            "column", "cell"
        )
    )
    long_df = long_df.withColumn("cell", nan_to_null(col("cell"))).withColumn(
        "value", zeroifnull("cell")
    )
    column_stats = sorted(
        long_df.groupBy("column")
        .agg(*map(F.expr, (*_MOMENTS, "count(*) n", "count(cell) filled")))
        .collect()
    )
    if not column_stats:
        return dict.fromkeys(columns, ScaleParams())
    dense_stats = {
        columns[row.column]: row
        for row in column_stats
        if row.filled >= fraction_to_row_count(row.n, min_fill_rate)
    }
    if (method := parse_scaler_name(method)) == "robust":
        return fit_scaler(
            fill_missing(df, list(dense_stats)), list(dense_stats), method
        )
    scales = {
        name: _scale_params_from_moments(method, row)
        for name, row in dense_stats.items()
    }
    return {
        name: ScaleParams(centre, divisor or 1.0)
        for name, (centre, divisor) in scales.items()
    }


def scale_columns(df: DataFrame, scaler: Mapping[str, ScaleParams]) -> DataFrame:
    """Replace each column in ``scaler`` with its scaled values, without clipping."""
    return df.withColumns(
        {name: F.expr(scale.sql(quoted(name))) for name, scale in scaler.items()}
    )


def approx_robust_scale_params(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, q1, centre, q3, divisor`` from approximate quartiles, in a single pass."""
    quartiles_df = (
        unpivot_numeric_columns(df, columns)
        .groupBy("column")
        .agg(approx_percentiles("value", _QUARTILES).alias("q"))
    )
    return quartiles_df.withColumn(
        "column_name", lit(list(columns))[col("column")]
    ).selectExpr(
        "column_name",
        "q[0] AS q1",
        "q[1] AS centre",
        "q[2] AS q3",
        "if(q[2] = q[0], 1D, q[2] - q[0]) AS divisor",
    )
