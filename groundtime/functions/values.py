"""Column expressions for cleaning missing-value markers, numeric strings and truncated text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, expr, lit, nanvl, raise_error, when

# CSV field values treated as missing. The entire field must match.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that it can contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with exactly this name."""
    return expr(quoted(name))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null. Spark would otherwise treat it as larger than every number."""
    return nanvl(number, lit(None))


def null_if_missing(text: Column) -> Column:
    """Replace values listed in :data:`MISSING_TOKENS` with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number. Returns null for padded strings, ``inf``, hexadecimal and type suffixes."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_number_strict(text: Column) -> Column:
    """Like :func:`parse_number`, but fail the job on non-null input that cannot be parsed."""
    parse_error = raise_error(concat(lit("Not a number: "), text))
    return coalesce(parse_number(text), when(text.isNotNull(), parse_error))


def replace_and_cast(
    text: Column, token: str, value: float, *, strict: bool = False
) -> Column:
    """Parse a number, mapping ``token`` to ``value``. Other non-numeric text returns null, or fails if ``strict``."""
    number = parse_number_strict(text) if strict else parse_number(text)
    return when(text == token, float(value)).otherwise(number)


def ensure_suffix(text: Column, suffix: str) -> Column:
    """Append ``suffix`` unless the text already ends with it. Nulls are preserved."""
    return when(text.endswith(suffix), text).otherwise(concat(text, lit(suffix)))


def null_if_contains(value: Column, marker: str) -> Column:
    """Replace a value with null if its string representation contains ``marker``."""
    return when(~value.cast("string").contains(marker), value)


def equals_flag(value: Column, expected: object) -> Column:
    """Compare a value to ``expected`` with null-safe equality. A missing value returns false, never null."""
    return value.eqNullSafe(expected)
