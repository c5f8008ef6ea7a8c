"""Catalog of input tables: their names, declared schemas, and batch and streaming readers."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from groundtime.functions.values import quoted
from groundtime.operators.columns import require_columns
from groundtime.session import run_concurrently, resolve_output_dir
from groundtime.sources.csv_records import MAX_COLUMNS
from groundtime.sources.csv_tables import scan_csv
from groundtime.sources.deliveries import ParsedBatch, parse_lines, scan_csv_dir
from groundtime.sources.files import exists, require_path
from groundtime.sources.stages import save_stage

ROW_ID = "row_id"

# Maps headers in raw CSV exports to their normalized column names.
CSV_HEADER_NAMES = {
    "FRN73TMRPDateTimeOfMessageRec": "frn73_time",
    "FRN80TATargetAddress": "frn80_address",
    "FRN131HRPWCFloatingPointLat": "frn131_lat",
    "FRN131HRPWCFloatingPointLong": "frn131_long",
    "FRN140GHGeometricHeight": "frn140_height",
    "FRN145FLFlightLevel": "frn145_flight_level",
    "FRN170TITargetId": "frn170_target_id",
    "Class": "flight_class",
}


def column_name(header: str) -> str:
    """Return the snake_case column name for a CSV header. A blank header is treated as an exported index column."""
    if re.fullmatch(r"_c\d+", header):
        return f"unnamed{header}"
    return (
        CSV_HEADER_NAMES.get(header) or re.sub(r"\W+", "_", header).strip("_").lower()
    )


def find_export_index_columns(df: DataFrame) -> list[str]:
    """Return the names of the row index columns left over from earlier exports."""
    return [name for name in df.columns if name.startswith("unnamed_")]


@dataclass(frozen=True)
class Table:
    """An input table. Declared columns are required unless listed in ``optional``; extra columns pass through."""

    name: str
    schema: str
    optional: tuple[str, ...] = ()
    multi_line: bool | None = None

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``<name>.parquet`` from ``data_dir``, falling back to ``<name>.csv``, and validate its columns."""
        base_path = f"{data_dir}/{self.name}"
        if exists(spark, f"{base_path}.parquet"):
            return self._checked(spark.read.parquet(f"{base_path}.parquet"))
        if exists(spark, f"{base_path}.csv"):
            return self.read_csv(spark, f"{base_path}.csv")
        raise FileNotFoundError(
            f"Neither {self.name}.parquet nor {self.name}.csv is in {data_dir}"
        )

    def read_csv(
        self, spark: SparkSession, path: str, *, infer_numbers: bool = True
    ) -> DataFrame:
        """Read the table from a CSV file or directory and validate its columns.

        If a required ``row_id`` is missing, IDs are generated in file order. For files read line by line, the IDs
        depend on Spark's input splits, so the table is materialized as Parquet in the shared directory to keep them
        stable for this run.
        """
        options = {
            "multi_line": self.multi_line,
            "index": ROW_ID,
            "infer_numbers": infer_numbers,
        }
        df = scan_csv(spark, path, self.schema, rename=column_name, **options)
        if ROW_ID not in (*df.columns, *self.optional):
            indexed_df = df.select(monotonically_increasing_id().alias(ROW_ID), "*")
            df = save_stage(indexed_df, f"{resolve_output_dir(spark)}/{self.name}")
        return self._checked(df)

    def _checked(self, df: DataFrame) -> DataFrame:
        required_cols = [
            name
            for name in StructType.fromDDL(self.schema).names
            if name not in self.optional
        ]
        return require_columns(df, required_cols, self.name)

    def with_numbers(self, names: Iterable[str]) -> Table:
        """Return a copy with extra ``double`` columns in its schema, such as a model's numeric features."""
        declared_cols = StructType.fromDDL(self.schema).names
        extra_fields = (
            f"{quoted(name)} double"
            for name in dict.fromkeys(names)
            if name not in declared_cols
        )
        return replace(self, schema=", ".join([self.schema, *extra_fields]))

    def stream(
        self, spark: SparkSession, folder: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the Parquet files that arrive in ``folder`` as a stream with the declared schema.

        ``maxFileAge`` is raised because, by default, Spark skips files over a week older than the newest one.
        """
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "36500d")
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(require_path(spark, folder))


@dataclass(frozen=True)
class FileFeed:
    """An input feed of CSV files that may contain malformed lines."""

    name: str
    schema: str

    def read(
        self, spark: SparkSession, data_dir: str, max_columns: int = MAX_COLUMNS
    ) -> ParsedBatch:
        """Parse the directory ``<name>_files``, the single file ``<name>_files.csv``, or an archive of their lines.

        The archive is the table ``<name>_file_lines.parquet``, with columns ``file_name, row_id, line_text``.
        """
        for path in (
            f"{data_dir}/{self.name}_files",
            f"{data_dir}/{self.name}_files.csv",
        ):
            if exists(spark, path):
                return scan_csv_dir(spark, path, self.schema, max_columns)
        archive_path = f"{data_dir}/{self.name}_file_lines.parquet"
        if not exists(spark, archive_path):
            raise FileNotFoundError(
                f"Neither {self.name}_files nor {self.name}_file_lines.parquet is in {data_dir}"
            )
        return parse_lines(
            spark.read.parquet(archive_path), self.schema, max_columns=max_columns
        )


def read_all(spark: SparkSession, data_dir: str, *inputs: Table | FileFeed) -> list:
    """Read several inputs concurrently, since listing and validating each one triggers a Spark job."""
    return run_concurrently(
        spark, *(partial(source.read, spark, data_dir) for source in inputs)
    )


RADAR_FILES = FileFeed(
    "radar",
    "mode_s_hex string, datetime_utc string, climb_rate_calc double, flight_level double, callsign string, site string",
)
FEATURE_FILES = FileFeed(
    "feature",
    "mode_s_hex string, movement_utc string, stand string, taxi_s double, pax double, deice_s double, remark string",
)

ADSB_MESSAGES = Table(
    "adsb_messages",
    "row_id bigint, frn73_time string, frn80_address string, frn170_target_id string, "
    "frn131_lat double, frn131_long double, frn140_height double, frn145_flight_level double",
    optional=("row_id", "frn170_target_id", "frn131_lat", "frn131_long"),
)
RADAR_PLOTS = Table(
    "radar_plots",
    "row_id bigint, mode_s_hex string, datetime_utc string, climb_rate_calc double, "
    "callsign string, flight_level double, ground_speed_kts double",
    optional=("callsign", "flight_level", "ground_speed_kts"),
)
FLIGHT_PLANS = Table(
    "flight_plans",
    "row_id bigint, callsign string, mode_s_hex string, off_block_utc string, origin string, dest string, "
    "milcivil string, route_grex string, scs string",
    optional=("mode_s_hex", "off_block_utc"),
    multi_line=True,
)
AIRPORTS = Table(
    "airports",
    "row_id bigint, icao_code string, latitude_deg double, longitude_deg double",
)
WEATHER_REPORTS = Table(
    "weather_reports",
    "row_id bigint, datetime string, windspeed_kts double, base_viz_m string",
)

# Any additional numeric column in the train and test tables is a candidate model feature.
_MODEL_TABLE_SCHEMA = (
    "row_id bigint, mode_s_hex string, callsign string, start_datetime string, end_datetime string, "
    "turnaroundtime_s double, flight_type string, haul_type string, flight_class string, cloud_quant_layer_0 string"
)
MODEL_TRAIN = Table("model_train", _MODEL_TABLE_SCHEMA)
MODEL_TEST = Table(
    "model_test", _MODEL_TABLE_SCHEMA, optional=("end_datetime", "turnaroundtime_s")
)

SAVED_NETWORKS = Table(
    "saved_networks",
    "network_id bigint, saved_at timestamp, "
    "inputs array<struct<feature: string, centre: double, divisor: double>>, "
    "layers array<struct<weight: array<array<double>>, bias: array<double>, norm_mean: array<double>, "
    "norm_var: array<double>, norm_gain: array<double>, norm_shift: array<double>, slope: double>>, "
    "out_weight array<double>, out_bias double, label_centre double, label_divisor double",
)
