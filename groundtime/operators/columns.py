"""Column selection, validation, profiling and null handling."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from groundtime.functions.values import named, nan_to_null, quoted

UNKNOWN = "Unknown"
FLOAT_TYPES = ("double", "float")


def fraction_to_row_count(n_rows: int, fraction: float) -> int:
    """Return ``floor(fraction * n_rows)``, treating ``fraction`` as an exact decimal to avoid float error."""
    return int(Fraction(str(fraction)) * n_rows)


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "The table"
) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing the missing columns."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"{table_name} lacks required columns: {', '.join(missing)}")
    return df


def drop_columns(
    df: DataFrame, names: Sequence[str], *, strict: bool = True
) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise on a missing column if ``strict`` is true."""
    return (require_columns(df, names) if strict else df).drop(*names)


def rename_columns(
    df: DataFrame, new_names: Mapping[str, str], *, strict: bool = True
) -> DataFrame:
    """Rename columns. Raise on a missing column if ``strict`` is true."""
    return (require_columns(df, new_names) if strict else df).withColumnsRenamed(
        dict(new_names)
    )


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a barrier that blocks predicate pushdown.

    Spark inlines a column's expression into every filter that references it. It doesn't do so across
    a generator, so the columns are produced by a single-row generator.
    """
    return df.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, recording each row's source name in a leading ``label_col`` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            name: nan_to_null(named(name))
            for name, dtype in df.dtypes
            if dtype in FLOAT_TYPES
        }
    )


def fill_missing(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Fill missing values in the given columns (default: all) with ``Unknown`` for strings and 0 for numbers."""
    subset = None if names is None else list(map(quoted, names))
    return df.fillna(UNKNOWN, subset).fillna(0, subset)


def _is_type_compatible(value: object, data_type: DataType) -> bool:
    if isinstance(value, bool):
        return isinstance(data_type, BooleanType)
    if isinstance(value, str):
        return isinstance(data_type, StringType)
    if isinstance(value, int | float):
        return isinstance(data_type, NumericType)
    return not isinstance(data_type, BooleanType | StringType | NumericType)


def mask_isin(
    df: DataFrame,
    allowed: Mapping[str, Collection] | Collection,
    *,
    keep: Collection[str] = (),
) -> DataFrame:
    """Replace values that are not in ``allowed`` with null, except in the ``keep`` columns. No rows are dropped.

    ``allowed`` is either one collection for all columns or a per-column mapping; a column without an
    entry is set entirely to null. Values are compared only with columns of a compatible type.
    """

    def mask_column(name: str, data_type: DataType) -> Column:
        values = allowed.get(name, ()) if isinstance(allowed, Mapping) else allowed
        return when(
            named(name).isin(
                [value for value in values if _is_type_compatible(value, data_type)]
            ),
            named(name),
        )

    return df.withColumns(
        {
            f.name: mask_column(f.name, f.dataType)
            for f in df.schema
            if f.name not in keep
        }
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``column_name, data_type, n_rows, n_filled`` for each column, in a single pass.

    ``n_filled`` excludes null and NaN but includes empty strings.
    """
    filled_counts = [
        count(nan_to_null(named(name)) if dtype in FLOAT_TYPES else named(name))
        for name, dtype in df.dtypes
    ]
    names, dtypes = (lit(list(values)) for values in zip(*df.dtypes))
    counts_df = df.agg(
        count("*").alias("n_rows"), array(*filled_counts).alias("filled")
    )
    return counts_df.select(
        "n_rows", posexplode("filled").alias("index", "n_filled")
    ).select(
        names[col("index")].alias("column_name"),
        dtypes[col("index")].alias("data_type"),
        "n_rows",
        "n_filled",
    )


def find_empty_columns(df: DataFrame) -> list[str]:
    """Return the names of columns that contain only null or NaN."""
    return [
        row.column_name for row in profile_columns(df).collect() if row.n_filled == 0
    ]


def find_sparse_columns(df: DataFrame, min_fill_rate: float) -> list[str]:
    """Return the names of columns with fewer than ``floor(min_fill_rate * n_rows)`` non-missing values."""
    profile = profile_columns(df).collect()
    return [
        row.column_name
        for row in profile
        if row.n_filled < fraction_to_row_count(row.n_rows, min_fill_rate)
    ]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop the columns returned by :func:`find_empty_columns`."""
    return df.drop(*find_empty_columns(df))


def drop_sparse_columns(df: DataFrame, min_fill_rate: float) -> DataFrame:
    """Drop the columns returned by :func:`find_sparse_columns`."""
    return df.drop(*find_sparse_columns(df, min_fill_rate))
