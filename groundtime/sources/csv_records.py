"""Parallel reader for CSV files with multi-line records, using one task per input split.

Spark's built-in reader uses a single task per multi-line file, because parsing a line depends on all preceding
quotes. Here each split is scanned once for both possible initial quote states. This makes each split a state
transition function, and composing these functions in file order determines which scan result is correct. Only
the split summaries and the records at the boundaries of each block of lines are shuffled.

The dialect matches Python's ``csv`` module. A double quote opens a quoted field only as its first character, and
is escaped by doubling inside it. Elsewhere it is literal. LF, CR LF and CR end a record, but files split only at LF.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    concat,
    expr,
    inline,
    isnull,
    lag,
    lead,
    length,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from groundtime.operators.lookup import LookupTable
from groundtime.session import checkpoint
from groundtime.sources.quote_states import BLOCK_SCHEMA, ParsedRecords, read_both_ways

MAX_COLUMNS = 2000

_QUOTED_FIELD_PATTERN = r'"(?<![^,]")(?:[^"]++|"")*+"(?![^,])'


def is_line_delimited(spark: SparkSession, path: str) -> bool:
    """Return whether the files can be parsed correctly line by line, as Spark's built-in reader does.

    This requires identical headers in all files, no line with more fields than the header, and quotes only around
    whole fields that close on the same line. The check is one JVM-only pass that shuffles one row per split.
    """
    line = col("value")
    stripped_line = col("bare")
    lines = spark.read.text(path).selectExpr(
        "value", "_metadata.file_path AS file", "_metadata.file_block_start split"
    )
    unquoted = when(
        line.contains('"'), regexp_replace(line, _QUOTED_FIELD_PATTERN, "")
    ).otherwise(line)
    lines = lines.where(trim(line) != "").withColumns(
        {"bare": unquoted, "serial": monotonically_increasing_id()}
    )
    lines = lines.withColumn(
        "commas",
        octet_length(stripped_line) - octet_length(replace(stripped_line, lit(","))),
    )
    split_stats = lines.groupBy("file", "split").agg(
        struct(
            *(min_by(value, "serial") for value in (xxhash64(line), "commas"))
        ).alias("first"),
        F.max("commas").alias("widest"),
        bool_or(stripped_line.contains('"')).alias("has_loose_quote"),
    )
    file_stats = split_stats.groupBy("file").agg(
        min_by("first", "split")
        .cast("struct<hash: long, commas: int>")
        .alias("header"),
        *(F.max(name).alias(name) for name in ("widest", "has_loose_quote")),
    )
    is_irregular = "min(header.hash) != max(header.hash) OR bool_or(has_loose_quote OR widest > header.commas)"
    return not file_stats.selectExpr(is_irregular).first()[0]


def read_table(spark: SparkSession, path: str, position_col: str) -> DataFrame:
    """Read CSV files as string columns, with a zero-based row index in ``position_col`` across files in name order.

    Each file has its own header. Missing columns and missing trailing fields are null, and blank lines are
    skipped. An unterminated quoted field raises an error, and a record with more fields than its header fails
    the job. Blank and duplicate column names are suffixed with their index, as in Spark's built-in reader.
    """
    boundary_df, interior_df = _reassemble_records(spark, path)

    def parse_header(texts: pa.Array) -> pa.Array:
        parsed = (ParsedRecords.parse(text.as_py()) for text in texts)
        return pa.array(
            [record.values[: record.size[0]].to_pylist() for record in parsed],
            pa.list_(pa.string()),
        )

    headers = boundary_df.where("number = 0").select(
        "file", arrow_udf(parse_header, "array<string>")("text").alias("names")
    )
    headers = checkpoint(
        headers.withColumn("names", _deduplicate_header_names(col("names")))
    )
    names = _merge_header_names(headers, path)
    field_indices = transform(
        lit(names), lambda name: array_position("names", name) - 1
    )
    layouts = LookupTable.of(
        headers.select(
            "file", field_indices.alias("places"), size("names").alias("width")
        ),
        "file",
    )
    data_df = interior_df.union(boundary_df.where("number > 0"))
    lookup_cols = {name: name for name in ("places", "width")}
    return _parse_records(
        layouts.attach(data_df, col("file"), lookup_cols, ["number"]), len(names)
    ).toDF(position_col, *names)


def _reassemble_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the reassembled block-boundary records, one per row, and the chunks of complete records between them.

    Both have ``file``, ``text``, ``number`` (the first record's index in its file) and ``rows_before`` (the number
    of rows in preceding files).
    """
    text_df = spark.read.text(path, lineSep="\n")
    lines = text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "binary(value) line",
    )
    # Checkpoint because a second scan could produce different splits, for example after executor loss.
    blocks = checkpoint(
        lines.mapInArrow(read_both_ways, from_arrow_schema(BLOCK_SCHEMA))
    )
    split_states = LookupTable.of(_resolve_split_states(blocks), "key")
    if (
        unclosed := split_states.table.where("unclosed IS NOT NULL")
        .orderBy("key")
        .first()
    ):
        raise ValueError(
            f"An enclosed field in record {unclosed.unclosed} of {unclosed.key.file} never closes"
        )

    lookup_cols = {
        name: name for name in ("starts_inside", "records_before", "rows_before")
    }
    blocks = split_states.attach(
        blocks, struct("file", "split"), lookup_cols, ["block"]
    )
    scan_result = _select_scan_result()
    first_number = col("records_before") + scan_result["n_before"]
    offsets = [scan_result["cuts"][i] for i in range(3)]
    record_numbers = (
        first_number - 1,
        first_number,
        first_number + 1,
        first_number + scan_result["n_records"] - 1,
    )
    continuation, first_record, interior, last_record = (
        struct(
            number.alias("number"),
            substring("text", start + 1, stop - start).alias("text"),
        )
        for number, (start, stop) in zip(
            record_numbers, pairwise([lit(0), *offsets, length("text")]), strict=True
        )
    )
    fragments = blocks.select(
        "file",
        "rows_before",
        "split",
        "block",
        inline(array(continuation, first_record, last_record)),
    )
    sorted_fragments = sort_array(
        collect_list(struct("split", "block", col("text").cast("string").alias("part")))
    )
    by_record = fragments.where("length(text) > 0").groupBy(
        "file", "rows_before", "number"
    )
    boundary_df = checkpoint(
        by_record.agg(
            array_join(sorted_fragments["part"], "").cast("binary").alias("text")
        )
    )
    return boundary_df, blocks.select("file", "rows_before", inline(array(interior)))


def _select_scan_result() -> Column:
    return when(col("starts_inside"), col("from_inside")).otherwise(col("from_outside"))


def _resolve_split_states(blocks: DataFrame) -> DataFrame:
    """Compute each split's initial quote state and the number of records that precede it.

    A split whose two scans end in the same state resets the state; any other preserves or toggles it. The state after
    a split is therefore the parity of the toggles since the last reset. The windows process only one row per split.
    """
    last_blocks = (
        max_by(name, "block").alias(name) for name in ("from_outside", "from_inside")
    )
    splits = blocks.groupBy("file", "split").agg(*last_blocks)
    file_window = Window.partitionBy("file").orderBy("split")
    toggle = expr("int(from_outside.ends_inside)")
    is_reset = expr("from_outside.ends_inside = from_inside.ends_inside")
    splits = splits.withColumn("flips", F.sum(toggle).over(file_window))
    toggles_before_reset = zeroifnull(
        F.max(when(is_reset, col("flips") - toggle)).over(file_window)
    )
    splits = splits.withColumn(
        "ends_inside", (col("flips") - toggles_before_reset) % 2 == 1
    )
    splits = splits.withColumn(
        "starts_inside", lag("ends_inside", default=False).over(file_window)
    )

    n_records = _select_scan_result()["n_before"] + _select_scan_result()["n_records"]
    running_total = F.sum(n_records).over(file_window)
    is_last = isnull(lead("split").over(file_window))
    splits = splits.withColumns(
        {
            "records_before": running_total - n_records,
            "file_records": when(is_last, running_total),
        }
    )
    preceding_window = Window.orderBy("file", "split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return splits.select(
        struct("file", "split").alias("key"),
        "starts_inside",
        "records_before",
        zeroifnull(
            expr("sum(greatest(file_records - 1, 0))").over(preceding_window)
        ).alias("rows_before"),
        expr("if(ends_inside, file_records, NULL) AS unclosed"),
    )


def _parse_records(chunks_df: DataFrame, n_columns: int) -> DataFrame:
    """Parse chunks of records into rows of a position followed by the fields at the file's ``places`` indices."""
    field_names = [f"field_{i}" for i in range(n_columns)]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for [chunk] in (
            batch[i : i + 1].to_pylist() for batch in batches for i in range(len(batch))
        ):
            records = ParsedRecords.parse(chunk["text"])
            record_numbers = chunk["number"] + np.arange(len(records.size))
            if len(too_wide := record_numbers[records.size > chunk["width"]]):
                raise ValueError(
                    f"Record {too_wide[0] + 1} of {chunk['file']} has more fields than the header"
                )
            columns = [
                chunk["rows_before"] + record_numbers - 1,
                *map(records.column, chunk["places"]),
            ]
            yield pa.record_batch(columns, ["position", *field_names])

    return chunks_df.mapInArrow(
        parse_batches,
        ", ".join(["position long", *(f"{name} string" for name in field_names)]),
    )


def _deduplicate_header_names(header: Column) -> Column:
    def make_unique(name: Column, index: Column) -> Column:
        is_duplicate = (
            size(F.filter(header, lambda other: lower(other) == lower(name))) > 1
        )
        return (
            when(name == "", concat(lit("_c"), index))
            .when(is_duplicate, concat(name, index))
            .otherwise(name)
        )

    return transform(header, make_unique)


def _merge_header_names(headers: DataFrame, path: str) -> list[str]:
    """Return the distinct column names across all headers, in order of first appearance."""
    exploded_df = headers.select("file", posexplode("names").alias("place", "name"))
    first_seen = exploded_df.groupBy("name").agg(
        F.min(struct("file", "place")).alias("first")
    )
    names = [
        row.name for row in first_seen.orderBy("first").limit(MAX_COLUMNS + 1).collect()
    ]
    if not 0 < len(names) <= MAX_COLUMNS:
        raise ValueError(
            f"The files at {path} must have headers, which name at most {MAX_COLUMNS} columns"
        )
    return names
