"""Validation and cleaning of airport weather reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from groundtime.functions.times import parse_timestamp
from groundtime.functions.values import replace_and_cast
from groundtime.operators.columns import drop_columns, without_nan
from groundtime.operators.rows import is_at_or_above, drop_at_or_above
from groundtime.sources.catalog import find_export_index_columns

# Wind speeds at or above this threshold are treated as sensor faults.
WIND_FAULT_KTS = 50
# Sentinel for unlimited visibility in the reports, and its replacement value in metres.
UNLIMITED_VISIBILITY = "> 10k"
UNLIMITED_VISIBILITY_M = 9999


def _build_typed_columns() -> dict[str, Column]:
    return {
        "datetime": parse_timestamp(col("datetime")),
        "base_viz_m": replace_and_cast(
            col("base_viz_m"), UNLIMITED_VISIBILITY, UNLIMITED_VISIBILITY_M
        ),
    }


def _rejection_reason() -> Column:
    parse_failed = {
        name: col(name).isNotNull() & value.isNull()
        for name, value in _build_typed_columns().items()
    }
    return when(parse_failed["datetime"], "bad_time").when(
        parse_failed["base_viz_m"], "bad_visibility"
    )


def _validate_reports(reports: DataFrame) -> DataFrame:
    return drop_at_or_above(reports, "windspeed_kts", WIND_FAULT_KTS).withColumn(
        "reason", _rejection_reason()
    )


def outcomes(reports: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with each report's first rejection reason, or ``usable`` if there is none."""
    outlier_reason = when(
        is_at_or_above("windspeed_kts", WIND_FAULT_KTS), "wind_outlier"
    )
    return reports.withColumn(
        "outcome", coalesce(outlier_reason, _rejection_reason(), lit("usable"))
    )


def rejected(reports: DataFrame) -> DataFrame:
    """Return raw reports whose time or visibility is non-null but unparseable, with a ``reason`` column."""
    return _validate_reports(reports).filter("reason IS NOT NULL")


def cleaned(reports: DataFrame) -> DataFrame:
    """Parse the time and visibility columns, and drop wind speed outliers and rejected reports.

    Also drops exported index columns and ``wind_rose_dir``, which duplicates the wind direction in degrees.
    """
    valid_reports = _validate_reports(reports).filter("reason IS NULL")
    projected = drop_columns(
        valid_reports,
        ["reason", "wind_rose_dir", *find_export_index_columns(reports)],
        strict=False,
    )
    return without_nan(projected).withColumns(_build_typed_columns())
