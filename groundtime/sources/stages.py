"""Persisted pipeline stages: Parquet tables that a job writes and a later run can resume from."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from groundtime.sources.files import exists, list_names, read_file, write_new_file
from groundtime.sources.versions import (
    list_previous_versions,
    replacing,
    require_complete_path,
    resolve_complete_path,
)

log = logging.getLogger(__name__)


def write_stage(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    settings: Mapping[str, Any] | None = None,
    rows_per_file: int | None = None,
) -> None:
    """Write ``df``, replacing the previous version, which stays readable until the new one is complete.

    The ``settings`` used to produce it are stored in the schema metadata, where :func:`load_stage` can validate them.
    """
    annotated_df = (
        df.withMetadata(df.columns[0], {"settings": dict(settings)}) if settings else df
    )
    writer = annotated_df.write.mode("append").partitionBy(*partition_by)
    with replacing(df.sparkSession, path, partition_by) as folder:
        (
            writer.option("maxRecordsPerFile", rows_per_file)
            if rows_per_file
            else writer
        ).parquet(folder)
    log.info("Saved %s", path)


def save_stage(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: Any
) -> DataFrame:
    """Write ``df`` with :func:`write_stage` and return it as read back from storage."""
    write_stage(df, path, partition_by, **options)
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def load_stage(
    spark: SparkSession,
    path: str,
    schema: str,
    settings: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Read a saved stage. Raise if it is missing or incomplete, or if its schema or ``settings`` do not match."""
    expected_schema, path = StructType.fromDDL(schema), require_complete_path(
        spark, path
    )
    # An empty partitioned table has no data files to infer the schema from.
    has_files = any(not name.startswith(("_", ".")) for name in list_names(spark, path))
    actual_schema = spark.read.parquet(path).schema if has_files else expected_schema
    if {field.simpleString() for field in actual_schema} != {
        field.simpleString() for field in expected_schema
    }:
        raise ValueError(
            f"The stage at {path} has columns {actual_schema.simpleString()}, expected {schema}"
        )
    if (
        settings
        and (stored_settings := actual_schema[0].metadata.get("settings", settings))
        != settings
    ):
        raise ValueError(
            f"The stage at {path} was made with other settings: {stored_settings}"
        )
    return spark.read.schema(expected_schema).parquet(path)


def load_or_compute_stage(
    spark: SparkSession,
    path: str,
    schema: str,
    compute: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
    settings: Mapping[str, Any] | None = None,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Read the stage at ``path`` if it is complete. Otherwise compute and save it."""
    if resolve_complete_path(spark, path):
        log.info("Reusing %s", path)
        return load_stage(spark, path, schema, settings)
    return save_stage(
        compute(), path, partition_by, settings=settings, rows_per_file=rows_per_file
    )


def load_previous_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read the previous version of a stage. Saving it back to ``path`` rolls back the last run."""
    if not (versions := list_previous_versions(spark, path)):
        raise FileNotFoundError(f"The stage at {path} has no earlier copy")
    return spark.read.parquet(versions[-1])


def pin_settings(spark: SparkSession, folder: str, settings: Mapping[str, Any]) -> None:
    """Record the settings used to produce a directory's contents, and raise if a later run's settings differ.

    Resuming from saved output with different settings would silently mix incompatible results.
    """
    path = f"{folder}/_settings.json"
    requested = json.dumps(settings, sort_keys=True).encode()
    if not exists(spark, path):
        write_new_file(spark, path, requested)
    elif (pinned := read_file(spark, path)) != requested:
        raise ValueError(f"{folder} was made with other settings: {pinned.decode()}")
