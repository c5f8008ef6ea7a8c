"""Label encoding for string columns.

MLlib's ``StringIndexer`` holds every label in one process. The cardinality of callsigns and addresses
grows with the data, so the vocabulary is kept as a DataFrame and encoding is a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when

from groundtime.functions.values import named
from groundtime.operators.columns import UNKNOWN
from groundtime.operators.lookup import LookupTable, can_broadcast, estimate_row_bytes
from groundtime.operators.ordering import with_row_number
from groundtime.session import create_small_dataframe

VOCABULARY_SCHEMA = "feature string, label string, code int"
UNSEEN_CODE = -1


def _label(column: str) -> Column:
    return coalesce(named(column).cast("string"), lit(UNKNOWN))


def unpivot_labels(
    df: DataFrame, columns: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns into ``feature, label`` rows, replacing nulls with ``Unknown``."""
    return df.unpivot(
        list(carried),
        [_label(name).alias(name) for name in columns],
        "feature",
        "label",
    )


@dataclass(frozen=True)
class Vocabulary:
    """A ``feature, label, code`` lookup table and its estimated size in bytes per feature."""

    table: DataFrame
    n_bytes: Mapping[str, int]

    @classmethod
    def of(cls, table: DataFrame) -> Vocabulary:
        """Build a vocabulary from a stored code table, estimating its size per feature."""
        return cls(
            table,
            dict(
                table.groupBy("feature").agg(F.sum(estimate_row_bytes(table))).collect()
            ),
        )

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Assign zero-based codes to each column's distinct labels, in code point order."""
        if not columns:
            return cls(
                create_small_dataframe(df.sparkSession, [], VOCABULARY_SCHEMA), {}
            )
        numbered_df = with_row_number(
            unpivot_labels(df, columns).distinct(), ["feature", "label"], "position"
        )
        stats = (
            numbered_df.groupBy("feature")
            .agg(F.min("position"), F.sum(estimate_row_bytes(numbered_df)))
            .collect()
        )
        offsets = (
            when(col("feature") == feature, min_position)
            for feature, min_position, _ in stats
        )
        code = (col("position") - coalesce(*offsets, lit(0))).cast("int").alias("code")
        return cls(
            numbered_df.select("feature", "label", code),
            {feature: size for feature, _, size in stats},
        )

    def encode(
        self, df: DataFrame, codes: Mapping[str, str], id_cols: Sequence[str]
    ) -> DataFrame:
        """Add a code column for each ``output column: label column`` entry in ``codes``. Unseen labels get -1."""
        for name, feature in codes.items():
            df = self._attach(
                df, feature, "label", _label(feature), {f"_{name}": "code"}, id_cols
            )
        encoded_df = df.withColumns(
            {name: coalesce(named(f"_{name}"), lit(UNSEEN_CODE)) for name in codes}
        )
        return encoded_df.drop(*(f"_{name}" for name in codes))

    def decode(
        self,
        df: DataFrame,
        feature: str,
        code_col: str,
        output_col: str,
        id_cols: Sequence[str],
    ) -> DataFrame:
        """Decode ``code_col`` to the labels of ``feature`` and add them as ``output_col``. -1 decodes to null."""
        return self._attach(
            df,
            feature,
            "code",
            named(code_col).cast("int"),
            {output_col: "label"},
            id_cols,
        )

    def _attach(
        self,
        df: DataFrame,
        feature: str,
        key_col: str,
        value: Column,
        columns: Mapping[str, str],
        id_cols: Sequence[str],
    ) -> DataFrame:
        # If the whole vocabulary is small, all features join the same table and Spark broadcasts it once.
        table = self.table
        n_bytes = sum(self.n_bytes.values())
        if not can_broadcast(n_bytes):
            table = table.filter(col("feature") == feature)
            n_bytes = self.n_bytes.get(feature, 0)
        lookup_df = table.withColumn("key", expr(f"concat(feature, ':', {key_col})"))
        return LookupTable(lookup_df, "key", n_bytes).attach(
            df, concat(lit(f"{feature}:"), value), columns, id_cols
        )
