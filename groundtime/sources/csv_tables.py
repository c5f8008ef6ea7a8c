"""Read and write well-formed CSV tables. For input that may contain malformed lines, see ``deliveries``."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, count, lit, raise_error, when
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from groundtime.functions.values import named, null_if_missing, parse_number
from groundtime.sources.csv_records import is_line_delimited, read_table
from groundtime.sources.files import read_file, require_path, write_new_file
from groundtime.sources.versions import replacing, require_complete_path

# RFC 4180 quoting, with whitespace preserved as part of a field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SCHEMA_FILE = "_schema.json"
_POSITION_COLUMN = "_position_in_files"


def _has_string_columns(schema: StructType) -> bool:
    return any(field.dataType == StringType() for field in schema)


def _nullify_missing_tokens(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: null_if_missing(named(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def _cast_or_raise(name: str, data_type: DataType) -> Column:
    raw_value = named(name)
    cast_error = raise_error(
        concat(lit(f"Column {name} holds no {data_type.simpleString()}: "), raw_value)
    )
    return coalesce(
        raw_value.try_cast(data_type), when(raw_value.isNotNull(), cast_error)
    )


def _read_multi_line(
    spark: SparkSession, path: str, rename: Callable[[str], str], index: str | None
) -> DataFrame:
    df = read_table(spark, path, _POSITION_COLUMN)
    if index is None:
        return df.orderBy(_POSITION_COLUMN).drop(_POSITION_COLUMN)
    if index in map(rename, df.columns):
        return df.drop(_POSITION_COLUMN)
    return df.withColumnRenamed(_POSITION_COLUMN, index)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    rename: Callable[[str], str] = str,
    multi_line: bool | None = None,
    index: str | None = None,
    infer_numbers: bool = True,
) -> DataFrame:
    """Read a CSV file or a directory of CSV files, resolving columns by name.

    ``rename`` is applied to the header names first. Columns in ``schema`` are cast to their declared type,
    so an address like ``300E17`` stays a string, and a value that cannot be cast fails the job. With
    ``infer_numbers``, any other column is cast to double if all its values are numeric, which costs an extra pass.
    Missing-value tokens such as ``NA`` become null.

    Files with embedded line breaks, stray quotes or differing headers require the ``multi_line`` reader in
    ``csv_records``. Its rows are sorted into file order, unless an ``index`` column records that order. If the files
    lack that column, it is generated as a zero-based row number. By default an initial pass selects the reader.
    Passing True or False skips that pass, but with False such files are silently misparsed.
    """
    path = require_path(spark, path)
    if multi_line is None:
        multi_line = not is_line_delimited(spark, path)
    raw_df = (
        _read_multi_line(spark, path, rename, index)
        if multi_line
        else spark.read.csv(path, **_CSV_OPTIONS)
    )
    df = _nullify_missing_tokens(raw_df).toDF(*map(rename, raw_df.columns))
    types = (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )
    undeclared = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in types
    ]
    if undeclared and infer_numbers:
        numeric_checks = [
            count(named(name)) == count(parse_number(named(name)))
            for name in undeclared
        ]
        types |= {
            name: DoubleType()
            for name, is_numeric in zip(undeclared, df.agg(*numeric_checks).first())
            if is_numeric
        }
    return df.withColumns(
        {
            name: _cast_or_raise(name, types[name])
            for name in df.columns
            if types.get(name, StringType()) != StringType()
        }
    )


def write_csv(df: DataFrame, path: str, index: str | None = None) -> None:
    """Export ``df`` as a directory of CSV files with headers, replacing the previous version.

    The ``index`` column is written first. The schema is saved alongside the files for later reads.
    """
    spark = df.sparkSession
    ordered_df = df.select(
        *map(named, sorted(df.columns, key=lambda name: name != index))
    )
    with replacing(spark, path) as folder:
        write_new_file(
            spark, f"{folder}/{_SCHEMA_FILE}", ordered_df.schema.json().encode()
        )
        ordered_df.write.csv(
            folder,
            mode="append",
            quoteAll=_has_string_columns(df.schema),
            lineSep="\n",
            **_CSV_OPTIONS,
        )


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a :func:`write_csv` export using its saved schema. Raise if the export is missing or incomplete.

    Numbers and strings round-trip unchanged, except that empty strings and tokens such as ``NA`` become null.
    """
    folder = require_complete_path(spark, path)
    schema = StructType.fromJson(
        json.loads(read_file(spark, f"{folder}/{_SCHEMA_FILE}"))
    )
    df = spark.read.csv(
        folder,
        schema,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=_has_string_columns(schema),
        lineSep="\n",
        **_CSV_OPTIONS,
    )
    return _nullify_missing_tokens(df)
