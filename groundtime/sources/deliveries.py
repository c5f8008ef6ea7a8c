"""Ingest batches of CSV files that may have differing headers and malformed lines.

Spark's CSV reader aligns columns by position and does not report why it rejected a line. Here the files
are read as text, each line is joined to its file's header, and a single pass unions them by column
name, regardless of the number of distinct headers. Multi-line records are not supported.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_overlap,
    col,
    concat,
    exists,
    explode,
    expr,
    get,
    instr,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import NumericType, StructType

from groundtime.functions.values import null_if_missing, parse_number
from groundtime.operators.columns import with_pushdown_barrier
from groundtime.operators.lookup import LookupTable
from groundtime.operators.rows import deduplicate_by_key, repeat_rows, select_subset
from groundtime.session import checkpoint
from groundtime.sources.csv_records import MAX_COLUMNS
from groundtime.sources.files import absolute_path, require_path
from groundtime.sources.stages import save_stage

_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"[^,]*+|[^,]*+),'


@dataclass(frozen=True)
class ParsedBatch:
    """Parsed lines with ``file_name``, the typed ``record`` and, for rejected lines, ``line_text`` and ``reason``.

    ``kind`` is ``accepted``, ``rejected``, or ``header`` for each line that equals its file's header.
    Headers are identified by content rather than position, because line numbers from a text scan
    change when Spark recomputes the input splits, as it may after executor loss.
    """

    parsed: DataFrame
    declared: tuple[str, ...]

    def saved(self, path: str) -> ParsedBatch:
        """Materialize the parsed lines in a table partitioned by ``kind``, so that they are parsed only once."""
        return replace(
            self, parsed=save_stage(self.parsed, path, partition_by=["kind"])
        )

    @property
    def lines(self) -> DataFrame:
        """All lines except each file's header."""
        return self._lines("kind != 'header'")

    @property
    def accepted(self) -> DataFrame:
        """Valid records: the file name, the declared columns, then any extra named columns as strings."""
        return (
            self._lines("kind = 'accepted'")
            .filter("reason IS NULL")
            .select("file_name", "record.*")
        )

    @property
    def rejected(self) -> DataFrame:
        """Rejected lines, with reason ``no_header``, ``unclosed_quote``, ``too_many_fields`` or ``bad_number``."""
        return (
            self._lines("kind = 'rejected'")
            .filter("reason IS NOT NULL")
            .select("file_name", "line_text", "reason")
        )

    def _lines(self, condition: str) -> DataFrame:
        header_counts = (
            self.parsed.filter("kind = 'header'").groupBy(*self.parsed.columns).count()
        )
        return self.parsed.filter(condition).unionByName(
            repeat_rows(header_counts, col("count") - 1).drop("count")
        )


def _split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes. The fields keep their quotes."""
    matched_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), matched_fields).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)


def _map_extra_columns(
    headers: DataFrame, declared_names: list[str], max_columns: int
) -> dict[str, str]:
    """Map undeclared header names to column names that are unique case-insensitively."""
    name_rows = (
        headers.select(explode("header").alias("name"))
        .distinct()
        .limit(max_columns + 1)
        .collect()
    )
    if len(name_rows) > max_columns:
        raise ValueError(
            f"The headers name more than {max_columns} columns; raise max_columns if they are right"
        )
    used_names = {"file_name", *map(str.lower, declared_names)}
    extra_columns = {}
    for name in sorted({row.name for row in name_rows} - {"", *declared_names}):
        column = name
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        extra_columns[name] = column
    return extra_columns


def _parse_header(first_line: Column, declared_names: list[str]) -> Column:
    """Return the names in a file's first line, or null if it has no declared column and contains numbers or dates."""
    fields = transform(_split_fields(first_line), _unquote)
    looks_like_data = exists(fields, lambda field: field.rlike(r"\A[-+.]?\d"))
    return when(arrays_overlap(fields, lit(declared_names)) | ~looks_like_data, fields)


def _parse_fields(
    df: DataFrame, declared_schema: StructType, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Add ``record`` and ``reason``, given each line's header ``width`` and the field indices in ``places``."""
    numeric_types = {
        field.name: field.dataType
        for field in declared_schema
        if isinstance(field.dataType, NumericType)
    }
    line = col("line_text")
    # Use an array transform, because per-column expressions generate more code than the JVM can compile.
    ordered_fields = transform(
        transform("places", lambda index: get("fields", index)), _unquote
    )
    raw_values = {
        name: col("texts")[index] for index, name in enumerate(column_mapping)
    }
    values = raw_values | {
        name: parse_number(raw_values[name]).try_cast(data_type)
        for name, data_type in numeric_types.items()
    }

    n_quotes = octet_length(line) - octet_length(F.replace(line, lit('"')))
    reason = when(isnull("header_text"), "no_header").when(
        n_quotes % 2 == 1, "unclosed_quote"
    )
    reason = reason.when(expr("size(fields) > width"), "too_many_fields")
    for name in numeric_types:
        reason = reason.when(
            col("record")[name].isNull() & raw_values[name].isNotNull(), "bad_number"
        )

    df = with_pushdown_barrier(df, fields=_split_fields(line))
    df = with_pushdown_barrier(df, texts=transform(ordered_fields, null_if_missing))
    df = with_pushdown_barrier(
        df,
        record=struct(
            *(values[name].alias(column) for name, column in column_mapping.items())
        ),
    )
    return df.withColumn("reason", reason)


def parse_lines(
    lines: DataFrame,
    schema: str,
    display_name: Column | None = None,
    max_columns: int = MAX_COLUMNS,
) -> ParsedBatch:
    """Parse ``file_name, row_id, line_text`` rows against a schema of string and numeric columns.

    Empty lines are skipped and each file's first line is its header. Missing columns, missing trailing
    fields and tokens such as ``NA`` become null. Unnamed columns are ignored. All lines of a file without
    a header are rejected. ``display_name`` is evaluated once per file and replaces ``file_name`` in the
    result. More than ``max_columns`` distinct column names raises an error.
    """
    declared_schema = StructType.fromDDL(schema)
    line = col("line_text")
    lines = select_subset(lines, ["file_name", "row_id", "line_text"]).filter(
        line != ""
    )

    first_lines = deduplicate_by_key(lines, ["file_name"], ["row_id"])
    headers = checkpoint(
        first_lines.withColumn("header", _parse_header(line, declared_schema.names))
    )
    column_mapping = {
        name: name for name in declared_schema.names
    } | _map_extra_columns(headers, declared_schema.names, max_columns)
    layout_cols = {
        "shown_name": col("file_name") if display_name is None else display_name,
        "header_text": when(isnotnull("header"), line),
        "width": size("header"),
        "places": array(
            *(array_position("header", name).cast("int") - 1 for name in column_mapping)
        ),
    }
    layouts = LookupTable.of(
        headers.withColumns(layout_cols).select("file_name", *layout_cols), "file_name"
    )
    joined_df = layouts.attach(
        lines, col("file_name"), {name: name for name in layout_cols}, ["row_id"]
    )
    is_rejected = isnotnull("reason")
    kind = (
        when(line == col("header_text"), "header")
        .when(is_rejected, "rejected")
        .otherwise("accepted")
    )
    parsed_df = _parse_fields(joined_df, declared_schema, column_mapping).select(
        col("shown_name").alias("file_name"),
        "record",
        when(is_rejected, line).alias("line_text"),
        "reason",
        kind.alias("kind"),
    )
    return ParsedBatch(parsed_df, tuple(declared_schema.names))


def scan_csv_dir(
    spark: SparkSession, path: str, schema: str, max_columns: int = MAX_COLUMNS
) -> ParsedBatch:
    """Read and parse one CSV file, or a directory recursively. File names are relative to the directory."""
    text_df = spark.read.text(require_path(spark, path), recursiveFileLookup=True)
    row_id = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("serial")
    )
    lines = text_df.select("_metadata.file_path", row_id, "value").toDF(
        "file_name", "row_id", "line_text"
    )

    base_dir = absolute_path(spark, path) + "/"
    full_path = url_decode(F.replace("file_name", lit("+"), lit("%2B")))
    subpath = substr(full_path, instr(full_path, base_dir) + len(base_dir))
    relative_path = when(full_path.contains(base_dir), subpath).otherwise(
        substring_index(full_path, "/", -1)
    )
    return parse_lines(lines, schema, relative_path, max_columns)
